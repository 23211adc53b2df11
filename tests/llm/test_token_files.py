"""Tests for token files: parity with the tokenizers library, round trips and random access."""

import shutil
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimloom.llm import direct_codes
from claimloom.llm.byte_pairs import TextEncoder
from claimloom.llm.queries import BYTE_PAIR_TOKENIZER, get_tokenizer_path
from claimloom.llm.shards import open_shard, write_shard
from claimloom.llm.token_files import read_token_files, lookup_tokens, write_token_files
from claimloom.llm.word_cache import TOKEN_IDS_TYPE, WordCache
from tests.compare import to_multiset
from tests.llm.corpora import corpus, generate_text, table, with_edge_case_rows

TEXT_FRAGMENTS = [
    *" \n\u00a0\u2003\u3000\x85\x1f",
    "  ",
    "'s",
    "'",
    "s",
    "the",
    "12",
    "é",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@cache
def encoders(name: str = BYTE_PAIR_TOKENIZER) -> tuple[TextEncoder, Tokenizer]:
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    reference_tokenizer.encode_special_tokens = True
    return (
        TextEncoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8")),
        reference_tokenizer,
    )


def reference_token_ids(text: str | None, name: str = BYTE_PAIR_TOKENIZER) -> list[int]:
    return encoders(name)[1].encode(text or "", add_special_tokens=False).ids


def open_direct_codes(
    encoded: bytes, read_sizes: list[int] | None = None
) -> direct_codes.DirectCodes:
    def read(offset: int, size: int) -> bytes:
        if read_sizes is not None:
            read_sizes.append(size)
        return encoded[offset : offset + size]

    return direct_codes.DirectCodes(read)


@pytest.mark.parametrize("name", [BYTE_PAIR_TOKENIZER, "word_bpe_49k.json"])
@settings(max_examples=150, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_token_ids_match_reference_tokenizer(name, texts):
    assert encoders(name)[0].encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(text, name) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids():
    cache_misses = []

    def encode_as_lengths(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array([[len(word)] for word in words.to_pylist()], TOKEN_IDS_TYPE)

    word_cache = WordCache(
        lambda data: data == ord(" "), encode_as_lengths, capacity=200
    )
    for n in [*range(1, 40), 30]:
        assert word_cache.encode(pa.array([f"the {'x' * n}", ""])).to_pylist() == [
            [3, n + 1],
            [],
        ]
    assert cache_misses.count("the") == 1 and cache_misses.count(" " + "x" * 30) == 2


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
        max_size=40,
    ),
    st.integers(1, 30),
)
def test_direct_codes_round_trip_in_bulk_and_by_index(numbers, repeats):
    codes = open_direct_codes(
        direct_codes.encode(np.array(numbers * repeats, np.uint32))
    )
    assert codes.decode().tolist() == list(codes) == numbers * repeats


def test_direct_codes_compress_small_values_and_read_few_bytes_per_lookup():
    numbers = (
        np.random.default_rng(9).zipf(1.3, 200_000).clip(max=50_000).astype(np.uint32)
    )
    read_sizes = []
    encoded = direct_codes.encode(numbers)
    assert (
        open_direct_codes(encoded, read_sizes)[
            int(np.flatnonzero(numbers == 50_000)[-1])
        ]
        == 50_000
    )
    assert (
        len(direct_codes.optimal_chunk_widths(numbers)) > 2
        and len(encoded) < len(numbers)
        and sum(read_sizes) < 700
    )


def test_token_files_store_documents_in_id_order_and_support_random_access(
    spark, tmp_path, spread_out
):
    rows = with_edge_case_rows(
        [*(generate_text(n, seed=n) for n in range(1, 120)), generate_text(40_000)]
    )
    docs = corpus(spark, rows[::-1])
    write_token_files(
        docs,
        str(tmp_path),
        get_tokenizer_path(BYTE_PAIR_TOKENIZER),
        end_id=7,
        shard_tokens=500,
    )
    shards = list((tmp_path / "shards").iterdir())
    shutil.copy(shards[0], tmp_path / "shards" / "left-by-a-lost-executor.dac")

    token_stream, expected = [], []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        ids = [*reference_token_ids(text), 7]
        expected.append(
            (doc_id, len(token_stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        token_stream += ids
    assert len(shards) > 8 and to_multiset(
        read_token_files(spark, str(tmp_path))
    ) == to_multiset(expected)

    valid_positions = [*range(0, len(token_stream), 97), len(token_stream) - 1, 0]
    positions_df = table(
        spark, zip([*valid_positions, -1, len(token_stream), None]), position=pa.int64()
    )
    assert to_multiset(lookup_tokens(positions_df, str(tmp_path))) == to_multiset(
        (position, token_stream[position]) for position in valid_positions
    )


def test_incomplete_output_raises_and_empty_corpus_has_no_tokens(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(
        corpus(spark, []), str(tmp_path), get_tokenizer_path(BYTE_PAIR_TOKENIZER), 0
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_truncated_shard_raises_eof_error(tmp_path):
    path = tmp_path / "shard.dac"
    write_shard(
        str(path), pa.array([1]), np.array([999]), np.arange(999, dtype=np.uint32)
    )
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(EOFError), open_shard(str(path)) as shard:
        shard.tokens.decode()
