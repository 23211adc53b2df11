"""Encode documents to SentencePiece ids and decode ids back to text."""

from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from claimloom.llm.batches import (
    BATCH_BYTES,
    get_bytes_and_offsets,
    map_text_batches,
    configure_workers,
)
from claimloom.llm.corpus import text_or_empty
from claimloom.llm.viterbi import StreamingViterbi
from claimloom.llm.word_cache import TOKEN_IDS_TYPE, WordCache
from claimloom.llm.worker_state import cache_per_worker

SPACE_MARK = "▁"


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add each text's piece ``ids`` and a ``lossless`` flag, which is true if they decode to exactly that text.

    The model file (unigram or BPE) supplies the vocabulary and normalization. It is read on the driver and sent to
    the tasks. Segmentation uses :class:`~claimloom.llm.viterbi.StreamingViterbi` and needs no shuffle. Encoding is
    lossy if normalization changes the text, a character is out of vocabulary, or the text contains ``▁`` itself.

    Rows are encoded independently and without truncation, regardless of length, id or duplicates. Null and empty texts
    have no ids and are lossless. Other columns are preserved, but existing ``ids`` and ``lossless`` are overwritten.
    """
    shared_codec = _get_shared_codec(model_path)

    def encode(batch: pa.Array) -> pa.Array:
        with shared_codec() as codec:
            ids = codec.encode(batch)
            return pa.StructArray.from_arrays(
                [ids, pc.equal(codec.decode(ids), batch)], ["ids", "lossless"]
            )

    encoded = map_text_batches(
        docs.sparkSession,
        text_or_empty(),
        encode,
        "ids array<int>, lossless boolean",
        BATCH_BYTES // 2,
    )
    return docs.withColumn("ids", encoded).withColumns(
        {"lossless": F.col("ids.lossless"), "ids": F.col("ids.ids")}
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add a ``text`` column decoded from ``ids``.

    A null list decodes to an empty string. Control ids produce no output, null or out-of-vocabulary ids decode to the
    model's unknown token, and invalid UTF-8 bytes decode to the replacement character.
    """
    configure_workers(encoded.sparkSession)
    shared_codec = _get_shared_codec(model_path)

    def decode(ids: pa.Array) -> pa.Array:
        with shared_codec() as codec:
            return codec.decode(ids)

    return encoded.withColumn(
        "text", F.arrow_udf(decode, "string")(F.coalesce("ids", F.array()))
    )


class PieceCodec:
    """Encodes and decodes Arrow arrays with a serialized SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self._model = processor = SentencePieceProcessor(model_proto=model)
        self._ids_of = {}
        self._byte_ids = {}
        surfaces = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
                self._ids_of[piece] = piece_id
        self._surfaces = pa.array(surfaces, pa.large_binary())
        adds_space = processor.normalize("a").startswith(SPACE_MARK)
        self._added_space = {
            piece_id
            for piece, piece_id in self._ids_of.items()
            if adds_space and piece[0] == SPACE_MARK
        }

        scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids_of.items()
        }
        self._viterbi = StreamingViterbi(scores, merges=not _is_unigram(processor))
        self._cache = WordCache(
            partial(_word_starts, joinable=_build_joinable_byte_table(scores)),
            self._encode_words,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts to ids. Consecutive unknown characters collapse into a single unknown id."""
        ids = self._cache.encode(
            pa.array(map(self._model.normalize, texts.to_pylist()), pa.string())
        )
        if self._byte_ids:
            return ids
        offsets = ids.offsets.to_numpy()
        is_unk = np.append(ids.values.to_numpy() == self._model.unk_id(), False)
        is_repeated_unk = is_unk & np.roll(is_unk, 1)
        is_repeated_unk[offsets] = False
        return pa.ListArray.from_arrays(
            offsets - is_repeated_unk.cumsum()[offsets],
            ids.values.filter(~is_repeated_unk[:-1]),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode non-null id lists to text, stripping the prefix space added during encoding."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        list_offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._model.unk_id(),
        )
        data, offsets = get_bytes_and_offsets(self._surfaces.take(flat_ids))
        texts = []
        for start, stop in pairwise(list_offsets.tolist()):
            has_prefix_space = start < stop and flat_ids[start] in self._added_space
            texts.append(
                data[offsets[start] + has_prefix_space : offsets[stop]]
                .tobytes()
                .decode(errors="replace")
            )
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids, offsets = [], [0]
        for word in words.to_pylist():
            for piece in self._viterbi.segment(word):
                if piece in self._ids_of:
                    ids.append(self._ids_of[piece])
                elif self._byte_ids:
                    ids += [self._byte_ids[byte] for byte in piece.encode()]
                else:
                    ids.append(self._model.unk_id())
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            offsets, pa.array(ids, TOKEN_IDS_TYPE.value_type)
        )


def _get_shared_codec(
    model_path: str,
) -> Callable[[], AbstractContextManager[PieceCodec]]:
    """Return an accessor for a codec that is built once per worker, so this job's tasks share its word cache."""
    return cache_per_worker(partial(PieceCodec, Path(model_path).read_bytes()))


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its support for n-best encoding, since the library does not expose the model type."""
    try:
        processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True


def _build_joinable_byte_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table, indexed by 16-bit byte pair, of the pairs that can occur within a character or piece."""
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        joinable[pair] = True
    return joinable.ravel()


def _word_starts(data: np.ndarray, joinable: np.ndarray) -> np.ndarray:
    """Mark the boundaries no piece spans. All Viterbi paths converge there, so words can be segmented independently."""
    return ~joinable[np.roll(data, 1).astype(np.uint16) << 8 | data]
