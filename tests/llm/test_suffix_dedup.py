"""Test substring deduplication against a brute-force reference that tracks every byte window."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm import suffix_dedup
from claimloom.llm.radix import find_repeated_suffixes
from claimloom.llm.segments import unpack_locations
from claimloom.llm.suffix_dedup import remove_duplicate_substrings
from tests.compare import to_multiset
from tests.llm.corpora import corpus, generate_text, with_edge_case_rows


def reference_suffix_dedup(rows: list[tuple], window: int) -> list[tuple]:
    """Return the id, byte length, removed spans and remaining bytes of each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(0 if doc_id is None else len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = True
            seen.add(data[start : start + window])
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(data),
            tuple(zip(boundaries[::2], boundaries[1::2])),
            kept_bytes,
        )
    return [results[row] for row in rows]


def assert_matches_reference(spark, rows: list[tuple], window: int, **options) -> None:
    result = remove_duplicate_substrings(
        corpus(spark, rows), window, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    ]
    assert to_multiset(actual) == to_multiset(reference_suffix_dedup(rows, window))


@settings(max_examples=200, deadline=None)
@given(
    values=st.lists(st.sampled_from([0, 1, 255]), min_size=20, max_size=150),
    depth=st.integers(1, 20),
    group=st.sampled_from([1, 2**50]),
)
def test_radix_sort_finds_duplicate_windows_after_first_occurrence(
    values, depth, group
):
    starts = np.arange(len(values) - depth + 1)
    windows = [values[start : start + depth] for start in starts]
    duplicate_starts = find_repeated_suffixes(
        np.array(values, np.uint8), starts, np.full(len(starts), group), depth
    )
    assert sorted(duplicate_starts) == [
        start for start in starts if windows.index(windows[start]) < start
    ]


def test_deduplicates_shared_passages_exact_copies_and_periodic_texts(spark):
    digits = "".join(map(str, range(100, 200)))
    long_text = generate_text(30_000, seed=1)
    texts = [
        generate_text(200),
        digits,
        f"<{digits[:100]}>",
        f"[{digits[150:249]}]",
        "é" * 500,
        "ab" * 40_000,
        long_text,
    ]
    texts += [
        digits[:60],
        digits[60:120],
        long_text[60_000:140_000] + long_text[:300],
        generate_text(200),
        "x" * 100,
        "y" * 101,
    ]
    assert_matches_reference(spark, with_edge_case_rows(texts), 100)
    removed_spans = [
        row[2] for row in reference_suffix_dedup(list(enumerate(texts[1:5])), 100)
    ]
    assert removed_spans == [(), ((1, 101),), (), ((2, 1_000),)]


@pytest.mark.parametrize("window", [2, 13, 30])
def test_hot_anchor_handling_preserves_results(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices(["a", "b", "é", "abababab", "c" * 9], k=rng.randrange(60)))
        for _ in range(400)
    ]
    assert_matches_reference(spark, with_edge_case_rows(texts), window, hot_segments=40)


def test_phrase_shared_by_all_documents_does_not_skew_anchor_groups(spark):
    phrase = generate_text(20, seed=-1)
    docs = corpus(
        spark,
        [
            (n, f"{generate_text(15, n)} {phrase} {generate_text(15, n + 9_000)}")
            for n in range(2, 3_000)
        ],
    )
    chunks = suffix_dedup._split_into_chunks(
        docs.select("doc_id", docs["text"].cast("binary")), 100
    )
    (batch,) = chunks.toArrow().combine_chunks().to_batches()

    def get_max_group_size(hot_segments: int) -> int:
        levels = suffix_dedup._levels(chunks, 100, hot_segments)
        segment_batches = suffix_dedup._iter_segments(
            suffix_dedup._chunks_to_segments(batch), 100, levels
        )
        distinct_segments = {
            pair
            for segments in segment_batches
            for pair in zip(segments.anchors, segments.texts.to_pylist())
        }
        return max(Counter(anchor for anchor, _ in distinct_segments).values())

    assert (
        get_max_group_size(hot_segments=10**9) > 2_000
        and get_max_group_size(hot_segments=100) < 400
    )


def test_duplicate_texts_are_distributed_evenly_across_buckets():
    chunks = pa.record_batch(
        {
            "doc_id": np.arange(8000) * 16,
            "start": [0] * 8000,
            "text": [bytes(range(100))] * 8000,
        }
    )
    (packed_batch,) = suffix_dedup._partition_segments(
        iter([chunks]), 100, [suffix_dedup._AnchorLevel(17)], n_buckets=16
    )
    bucket_sizes = [
        len(unpack_locations(locations))
        for locations in packed_batch["places"].to_pylist()
    ]
    assert (
        sum(bucket_sizes) == 8_000
        and max(bucket_sizes) < 600
        and len(packed_batch["texts"].drop_null()) == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, [], 100)
