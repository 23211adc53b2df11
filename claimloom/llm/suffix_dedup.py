"""Exact substring deduplication (Lee et al., ACL 2022) without a global sort.

Suffixes only need to be compared on their first ``window`` bytes, and only matching ones need to be co-located. They
are therefore hash-partitioned into buckets by content, as :mod:`~claimloom.llm.segments`, and each bucket is processed
with the depth-limited radix sort in :mod:`~claimloom.llm.radix`. Two measures limit bucket size and skew: segments are
deduplicated before the shuffle, and windows with a hot anchor are reassigned a longer one, up to the whole window.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.batches import (
    SLICE_BYTES,
    get_bytes_and_offsets,
    lengths_to_offsets,
    configure_workers,
    concat_ranges,
    run_start_mask,
    runs,
    iter_slices,
)
from claimloom.llm.corpus import texts
from claimloom.llm.hashing import mix
from claimloom.llm.radix import non_singleton_mask, find_repeated_suffixes
from claimloom.llm.segments import Segments, unpack_locations
from claimloom.operators.joins import lookup_join
from claimloom.scratch import materialize_to_table
from claimloom.session import get_shuffle_partitions

WINDOW = 100
# Long texts are processed in overlapping chunks of this many windows.
WINDOWS_PER_CHUNK = 1 << 16
BUCKET_TEXT_BYTES = 4 << 20
TASK_TEXT_BYTES = 128 << 20
# A task deduplicates its buffered segments whenever they reach this size.
MAX_BUFFERED_BYTES = 24 << 20
WINDOWS_PER_SORT = 1 << 18
# An anchor is hot at this many distinct segments. Sampling is safe: hot anchors affect partitioning, not the result.
HOT_SEGMENTS = 1 << 14
SAMPLE_INTERVAL = 32
# Caps the size of the broadcast list. Any anchor cut off by the cap covers less than a millionth of the segments.
MAX_HOT_ANCHORS = 1 << 20

_SPAN_SCHEMA = "doc_id long, start long, end long"
_PACK_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "places": pa.binary(), "texts": pa.binary()}
)


class _AnchorLevel(NamedTuple):
    """An anchor length and the sorted hot anchors whose windows are re-segmented at the next level."""

    anchor_bytes: int
    hot: np.ndarray = np.empty(0, np.uint64)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW, hot_segments: int = HOT_SEGMENTS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_bytes``, the ``removed`` spans, and the remaining bytes as ``kept``.

    Texts are treated as UTF-8 bytes. A byte is removed if it lies in a ``window``-byte substring that also occurs
    earlier, either in a document with a smaller id or in the same document. Substrings never cross documents, may
    overlap, and are matched against the original input. ``removed`` lists the maximal spans by ``start`` and exclusive
    ``end``. A span boundary can split a character, so ``kept`` is binary; use ``make_valid_utf8`` to convert it to
    text. ``hot_segments`` affects performance only, not the result.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Every input row produces one
    output row. Rows that share an id are treated as one document: they are not duplicates of each other, and the same
    spans are removed from all of them. Rows with a null id cannot be ordered, so they are left unchanged and do not
    affect other rows. Other columns are ignored.
    """
    if not 2 <= window <= WINDOWS_PER_CHUNK:
        raise ValueError(f"the window must be from 2 to {WINDOWS_PER_CHUNK} bytes")
    configure_workers(docs.sparkSession)
    binary_docs = texts(docs).withColumn("text", F.col("text").cast("binary"))
    chunks = _split_into_chunks(binary_docs, window)
    n_bytes = binary_docs.agg(F.sum(F.length("text"))).first()[0] or 0
    n_tasks = max(
        math.ceil(n_bytes / TASK_TEXT_BYTES), get_shuffle_partitions(docs.sparkSession)
    )
    n_buckets = n_tasks * (n_bytes // (n_tasks * BUCKET_TEXT_BYTES) + 1)
    partition_fn = partial(
        _partition_segments,
        window=window,
        levels=_levels(chunks, window, hot_segments),
        n_buckets=n_buckets,
    )

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _find_duplicates_in_bucket(batches, window)

    # Map-side deduplication depends on row order, so sort to keep the partitioning deterministic across task retries.
    sorted_chunks = chunks.sortWithinPartitions("doc_id", "start", "text")
    packed = sorted_chunks.mapInArrow(
        partition_fn, "bucket int, places binary, texts binary"
    ).repartitionById(n_tasks, "bucket")
    spans = materialize_to_table(
        packed.groupBy("bucket").applyInArrow(process_bucket, _SPAN_SCHEMA),
        "repeated-spans",
    )
    return _remove_spans(
        lookup_join(binary_docs, _merge_overlapping_spans(spans), ["doc_id"])
    )


def _split_into_chunks(docs: DataFrame, window: int) -> DataFrame:
    start = F.explode(
        F.sequence(F.lit(0), F.length("text") - window, F.lit(WINDOWS_PER_CHUNK))
    )
    eligible_docs = docs.where(
        F.col("doc_id").isNotNull() & (F.length("text") >= window)
    )
    chunk = F.substring(
        "text", F.col("start") + 1, F.lit(WINDOWS_PER_CHUNK + window - 1)
    )
    return eligible_docs.withColumn("start", start).withColumn("text", chunk)


def _levels(chunks: DataFrame, window: int, hot_segments: int) -> list[_AnchorLevel]:
    anchor_lengths = sorted({math.ceil(window / 6), window // 2})

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length in anchor_lengths:
                for segments in _iter_segments(
                    _chunks_to_segments(batch), window, [_AnchorLevel(length)]
                ):
                    columns = [
                        segments.anchors.view(np.int64),
                        segments.texts.cast(pa.binary()),
                    ]
                    yield pa.record_batch(columns, ["anchor", "text"])

    top_anchors = (
        chunks.where(F.xxhash64("doc_id", "start") % SAMPLE_INTERVAL == 0)
        .mapInArrow(extract_anchors, "anchor long, text binary")
        .groupBy("anchor")
        .agg(F.count_distinct(F.xxhash64("text")).alias("n"))
        .where(F.col("n") * SAMPLE_INTERVAL >= hot_segments)
        .orderBy(F.desc("n"), "anchor")
        .limit(MAX_HOT_ANCHORS)
    )
    hot_anchors = np.sort(top_anchors.toArrow()["anchor"].to_numpy().view(np.uint64))
    return [
        *(_AnchorLevel(length, hot_anchors) for length in anchor_lengths),
        _AnchorLevel(window),
    ]


def _chunks_to_segments(chunks: pa.RecordBatch) -> Segments:
    starts = chunks["start"].to_numpy().astype(np.int64)
    return Segments(
        chunks["doc_id"].to_numpy(),
        starts,
        chunks["text"],
        np.zeros(len(chunks), np.uint64),
    )


def _iter_segments(
    chunks: Segments, window: int, levels: Sequence[_AnchorLevel]
) -> Iterator[Segments]:
    """Yield segments covering every window of ``chunks``, each at the first level where its anchor is not hot."""
    level, *remaining_levels = levels
    for rows in iter_slices(lengths_to_offsets(chunks.lengths()), SLICE_BYTES):
        segments = chunks.take(np.r_[rows]).cut(window, level.anchor_bytes)
        is_hot = level.hot.searchsorted(segments.anchors) != level.hot.searchsorted(
            segments.anchors, side="right"
        )
        yield segments.take(np.flatnonzero(~is_hot))
        if is_hot.any():
            yield from _iter_segments(
                segments.take(np.flatnonzero(is_hot)), window, remaining_levels
            )


def _coalesce_segments(parts: Iterable[Segments]) -> Iterator[Segments]:
    buffer, buffered_bytes = [], 0
    for part in parts:
        buffer.append(part)
        buffered_bytes += part.texts.nbytes
        if buffered_bytes >= MAX_BUFFERED_BYTES:
            combined = Segments.concat(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield Segments.concat(buffer)


def _partition_segments(
    batches: Iterator[pa.RecordBatch],
    window: int,
    levels: Sequence[_AnchorLevel],
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Partition segments into buckets and yield them as compressed records.

    Duplicates need no sorting, so they are shuffled without text and bucketed by document to avoid skew on common passages.
    """

    def split_by_bucket(
        segments: Segments, hashes: np.ndarray
    ) -> Iterator[tuple[int, Segments]]:
        buckets = hashes % n_buckets
        order = buckets.argsort(kind="stable")
        return (
            (int(buckets[order[rows.start]]), segments.take(order[rows]))
            for rows in runs(buckets[order])
        )

    for buffered in _coalesce_segments(
        part
        for batch in batches
        for part in _iter_segments(_chunks_to_segments(batch), window, levels)
    ):
        distinct, duplicates = buffered.split_off_copies()
        records = [
            (bucket, part.packed_places(), part.packed_texts())
            for bucket, part in split_by_bucket(distinct, distinct.anchors)
        ]
        records += [
            (bucket, part.packed_places(), None)
            for bucket, part in split_by_bucket(
                duplicates, mix(duplicates.doc_ids.view("u8"))
            )
        ]
        yield pa.record_batch(list(zip(*records)), schema=_PACK_SCHEMA)


def _find_duplicates_in_bucket(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    duplicate_spans, distinct = [], []

    def to_record_batch(spans: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(list(spans.T), ["doc_id", "start", "end"])

    def unpack_batches() -> Iterator[Segments]:
        for batch in batches:
            for packed_locations, packed_texts in zip(batch["places"], batch["texts"]):
                if packed_texts.is_valid:
                    yield Segments.unpack(
                        packed_locations.as_py(), packed_texts.as_py()
                    )
                else:
                    locations = unpack_locations(packed_locations.as_py())
                    duplicate_spans.append(
                        _merge_adjacent_spans(
                            locations["doc_id"],
                            locations["start"],
                            locations["start"] + locations["length"],
                        )
                    )

    for buffered in _coalesce_segments(unpack_batches()):
        segments, duplicates = Segments.concat([*distinct, buffered]).split_off_copies()
        distinct = [segments]
        yield to_record_batch(
            _merge_adjacent_spans(
                duplicates.doc_ids,
                duplicates.starts,
                duplicates.starts + duplicates.lengths(),
            )
        )
    for segments in distinct:
        duplicate_spans.extend(_find_duplicate_spans(segments, window))
    if duplicate_spans:
        yield to_record_batch(_merge_adjacent_spans(*np.concatenate(duplicate_spans).T))


def _find_duplicate_spans(segments: Segments, window: int) -> Iterator[np.ndarray]:
    """Yield the spans of duplicate windows. ``segments`` must be in corpus order. The anchor is the first radix digit."""
    order = segments.anchors.argsort(kind="stable")
    order = order[non_singleton_mask(run_start_mask(segments.anchors[order]))]
    n_windows = segments.lengths()[order] - window + 1
    is_group_start = run_start_mask(segments.anchors[order])
    windows_before_group = np.maximum.accumulate(
        lengths_to_offsets(n_windows)[:-1] * is_group_start
    )
    for rows in runs(windows_before_group // WINDOWS_PER_SORT):
        part = segments.take(order[rows])
        data, offsets = get_bytes_and_offsets(part.texts)
        group_ids = np.repeat(is_group_start[rows].cumsum(), n_windows[rows])
        duplicate_offsets = find_repeated_suffixes(
            data, concat_ranges(offsets[:-1], n_windows[rows]), group_ids, window
        )
        segment_indices = offsets.searchsorted(duplicate_offsets, side="right") - 1
        starts = (
            part.starts[segment_indices] + duplicate_offsets - offsets[segment_indices]
        )
        yield _merge_adjacent_spans(
            part.doc_ids[segment_indices], starts, starts + window
        )


def _merge_adjacent_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge each document's overlapping or adjacent spans, and return rows of ``(doc_id, start, end)``."""
    start_order = np.lexsort([starts, doc_ids])
    doc_ids, starts, ends = (
        doc_ids[start_order],
        starts[start_order],
        ends[np.lexsort([ends, doc_ids])],
    )
    is_span_start = run_start_mask(doc_ids) | (starts > np.roll(ends, 1))
    return np.stack(
        [
            doc_ids[is_span_start],
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
        ],
        axis=1,
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's spans by sorting starts and ends separately and splitting where the next start exceeds an end."""
    starts, ends = F.col("start"), F.col("end")
    bounds = spans.groupBy("doc_id").agg(
        *[F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end")]
    )
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == F.size(ends) - 1) | (F.get(starts, i + 1) > end)
    )
    return bounds.select(
        "doc_id",
        F.arrays_zip(merged_starts.alias("start"), merged_ends.alias("end")).alias(
            "removed"
        ),
    )


def _remove_spans(docs: DataFrame) -> DataFrame:
    n_bytes = F.length("text").cast("bigint")
    kept_parts = F.zip_with(
        F.array_prepend("removed.end", F.lit(0).cast("bigint")),
        F.array_append("removed.start", n_bytes),
        lambda start, end: F.substring(
            "text", (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string"),
    )
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        F.coalesce("removed", F.array()).alias("removed"),
        F.coalesce(F.array_join(kept_parts, "").cast("binary"), "text").alias("kept"),
    )
