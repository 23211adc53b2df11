"""Test containment search against exact shingle set intersections."""

import random

import pyarrow as pa
import pytest

from claimloom.llm.containment import ContainmentIndex, shingle_set
from claimloom.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    table,
    with_edge_case_rows,
)

BENCHMARK_ITEMS = [
    generate_text(length, seed=1_000 + length)
    for length in (5, 6, 9, 14, 19, 20, 35, 36, 67, 68, 300)
]


def items(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string(), block=pa.string())


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_search_has_full_recall_and_few_false_positive_candidates(threshold):
    rng = random.Random(8)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    for n in range(400):
        words = [
            word if rng.random() > 0.03 else "changed"
            for word in rng.choice(BENCHMARK_ITEMS).split()
        ]
        split_idx = rng.randrange(len(words))
        texts.append(
            " ".join(
                [
                    *words[max(split_idx - 4, 0) :],
                    generate_text(100, n),
                    *words[:split_idx],
                ]
            )
        )
    item_shingles, text_shingles = (
        [shingle_set(text, 5) for text in collection]
        for collection in (BENCHMARK_ITEMS, texts)
    )
    expected = [
        (text_idx, item_idx, len(item & text), len(item))
        for text_idx, text in enumerate(text_shingles)
        for item_idx, item in enumerate(item_shingles)
        if len(item & text) / len(item) >= threshold
    ]
    index = ContainmentIndex([*BENCHMARK_ITEMS, "", "too few words"], 5, threshold)
    assert list(index.search(texts)) == expected
    assert 50 < len(expected) <= len(index.candidates(texts)) <= 400


def test_finds_contamination_in_full_text_ignoring_case_and_punctuation(spark):
    nine_words = "one two three four five six seven eight nine"
    texts = [
        f"{generate_text(60_000)} {BENCHMARK_ITEMS[3].upper().replace(' ', ', ')}!",
        nine_words[:-5],
        nine_words[:-11],
        generate_text(500),
    ]
    docs = corpus(spark, with_edge_case_rows(texts))
    benchmark = items(
        spark,
        [
            (1, BENCHMARK_ITEMS[3]),
            (1, BENCHMARK_ITEMS[3]),
            (None, nine_words),
            (3, None),
            (4, "two words"),
            (5, BENCHMARK_ITEMS[4]),
        ],
    )
    matches = find_contamination(docs, benchmark, block_bytes=150).select(
        "doc_id", "item_id", "containment"
    )
    assert to_multiset(matches) == to_multiset(
        [(-100, 1, 1.0), (-100, 1, 1.0), (None, 1, 1.0), (-63, None, 0.8)]
    )
    assert to_multiset(drop_contaminated(docs, benchmark)) == to_multiset(
        docs.where("doc_id > -63")
    )


def test_empty_inputs_have_no_contamination(spark):
    assert (
        find_contamination(
            corpus(spark, []), items(spark, enumerate(BENCHMARK_ITEMS))
        ).collect()
        == []
    )
    assert (
        find_contamination(
            corpus(spark, enumerate(BENCHMARK_ITEMS)), items(spark, [])
        ).collect()
        == []
    )
