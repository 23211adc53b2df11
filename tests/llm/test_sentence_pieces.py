"""Test streaming Viterbi segmentation against exhaustive search and the SentencePiece library."""

import struct
from itertools import cycle, islice
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from claimloom.llm.queries import SENTENCE_PIECE_MODEL, get_tokenizer_path
from claimloom.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from claimloom.llm.viterbi import StreamingViterbi
from tests.compare import to_multiset, get_physical_plan
from tests.llm.corpora import corpus, generate_text, table, with_edge_case_rows

PIECE_SCORES = {"▁": -3.1, "a": -2.3, "b": -2.9, "ab": -3.7, "ba": -4.3, "▁a": -4.01}
PIECE_SCORES |= {"aba": -5.13, "bab": -6.7, "abbab": -7.07}
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "the",
    "ing",
    "=",
    "====",
    "\n",
    "\r",
    "é",
    "漢",
    "😀",
    "▁",
    "<s>",
    "<0x41>",
    "1",
    "aaa",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def model_path() -> str:
    return get_tokenizer_path(SENTENCE_PIECE_MODEL)


@pytest.fixture(scope="module")
def codecs(model_path):
    return PieceCodec(Path(model_path).read_bytes()), SentencePieceProcessor(
        model_file=model_path
    )


def build_unigram_model() -> bytes:
    """Serialize ``PIECE_SCORES`` as a protobuf model with each piece's text, score and type (2 = unknown)."""
    entries = [
        ("<unk>", 0.0, 2),
        *((piece, score, 1) for piece, score in PIECE_SCORES.items()),
    ]
    messages = [
        b"\x0a%c%b\x15%b\x18%c"
        % (len(piece.encode()), piece.encode(), struct.pack("<f", score), piece_type)
        for piece, score, piece_type in entries
    ]
    return b"".join(b"\x0a%c%b" % (len(message), message) for message in messages)


def best_segmentation_score(text: str) -> float:
    return (
        max(
            s + best_segmentation_score(text[len(p) :])
            for p, s in PIECE_SCORES.items()
            if text.startswith(p)
        )
        if text
        else 0.0
    )


@given(st.text("ab▁", max_size=14))
def test_streaming_segmentation_is_optimal(text):
    pieces = list(StreamingViterbi(PIECE_SCORES, merges=False).segment(text))
    assert "".join(pieces) == text and sum(
        map(PIECE_SCORES.get, pieces)
    ) == pytest.approx(best_segmentation_score(text))


def test_emits_pieces_incrementally_from_unbounded_stream():
    characters = enumerate(cycle("abbababaab"))
    pieces = islice(
        StreamingViterbi(PIECE_SCORES, merges=False).segment(
            character for _, character in characters
        ),
        1_000,
    )
    n_emitted_chars = len("".join(pieces))
    assert next(characters)[0] - n_emitted_chars <= 15


def test_resolves_non_converging_paths_at_end_of_input():
    pieces = list(
        StreamingViterbi({"a": -5.0, "aa": -1.0}, merges=False).segment("a" * 100_001)
    )
    assert sorted(pieces) == ["a"] + ["aa"] * 50_000


def test_unigram_encoding_matches_sentencepiece():
    texts = ["abbab a  baba", "xyz abxxb", "", "bab", "x", "漢字"]
    expected = SentencePieceProcessor(model_proto=build_unigram_model()).encode(texts)
    assert (
        PieceCodec(build_unigram_model()).encode(pa.array(texts)).to_pylist()
        == expected
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_bpe_encoding_and_decoding_match_sentencepiece(codecs, texts):
    codec, processor = codecs
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == processor.encode(texts)
    assert codec.decode(ids).to_pylist() == [
        processor.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_encode_decode_round_trip(spark, model_path, codecs):
    rows = with_edge_case_rows(
        [generate_text(40), generate_text(50_000), "漢字" * 20_000, " " * 999]
    )
    encoded = encode_pieces(corpus(spark, [*rows, (1, "a▁b")]), model_path)
    assert (
        "Exchange" not in get_physical_plan(encoded)
        and get_physical_plan(encoded).count("ArrowEvalPython") == 1
    )
    for row in encoded.collect():
        assert row.ids == codecs[1].encode(row.text or "") and row.lossless == (
            row.doc_id != 1
        )
    decoded = decode_pieces(encoded, model_path).select("doc_id", "text")
    assert to_multiset(decoded) == to_multiset(
        [*((doc_id, text or "") for doc_id, text in rows), (1, "a b")]
    )


def test_handles_edge_case_ids_and_empty_input(spark, model_path):
    edge_case_ids = table(
        spark, zip([None, [1, 2], [None], [10**6], [258]]), ids=pa.list_(pa.int32())
    )
    assert [row.text for row in decode_pieces(edge_case_ids, model_path).collect()] == [
        "",
        "",
        " ⁇ ",
        " ⁇ ",
        "�",
    ]
    assert encode_pieces(corpus(spark, []), model_path).collect() == []
