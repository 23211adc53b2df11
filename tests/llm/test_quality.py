"""Test text statistics against a pure Python reference, and rule learning against known ground-truth rules."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from claimloom.llm.decision_list import Condition, DecisionList, learn_decision_list
from claimloom.llm.quality import classify_quality
from claimloom.llm.text_statistics import text_statistics
from tests.compare import to_multiset, get_physical_plan
from tests.llm.corpora import corpus, labels, generate_text, table, with_edge_case_rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text: str | None) -> tuple[int, ...]:
    word_pattern, text = re.compile(r"[^ \t-\r]+"), text or ""
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(3)
    fragments = [
        "a",
        "b",
        "é#",
        "😀",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "<|>",
        "\u00a0",
    ]
    texts = [
        "a b c x a b c\n \n \nq\nq",
        "a a a a",
        generate_text(60_000),
        "spam " * 50_000,
    ]
    rows = with_edge_case_rows(
        [*texts, *("".join(rng.choices(fragments, k=120)) for _ in range(200))]
    )
    result = text_statistics(corpus(spark, rows).repartition(4)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert to_multiset(result) == to_multiset(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert (
        reference_counts(texts[0]) == (9, 9, 0, 1, 6)
        and reference_counts(texts[1])[-1] == 4
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_recovers_ground_truth_rules_despite_label_noise():
    rng = np.random.default_rng(4)
    features = {name: rng.random(6_000) for name in "xyzw"}
    y_true = (features["x"] > 0.6) & (features["y"] < 0.5) | (features["z"] > 0.9)
    model = learn_decision_list(features, y_true ^ (rng.random(6_000) < 0.02))
    y_pred = np.any(
        [
            np.all([c.holds(features[c.statistic]) for c in rule], axis=0)
            for rule in model.rules
        ],
        axis=0,
    )
    assert (y_pred == y_true).mean() > 0.99
    assert len(model.rules) <= 3 and sum(map(len, model.rules)) <= 7


def test_learns_no_rules_from_noise_constant_feature_or_single_class():
    rng = np.random.default_rng(5)
    noise = rng.random(2_000) < 0.1
    for values, targets in [
        (rng.random(2_000), noise),
        (np.ones(2_000), noise),
        (np.arange(9.0), np.ones(9, bool)),
    ]:
        assert learn_decision_list({"x": values}, targets) == DecisionList()


def test_first_match_returns_first_matching_rule(spark):
    rules = DecisionList(
        ((Condition("x", ">", 5), Condition("y", "<", 1)), (Condition("x", ">", 2),))
    )
    points = table(
        spark, [(9, 0), (9, 1), (2, 0), (None, 0)], x=pa.int32(), y=pa.int32()
    )
    assert [row[0] for row in points.select(rules.first_match()).collect()] == [
        "x > 5 AND y < 1",
        "x > 2",
        None,
        None,
    ]


def test_learned_rules_generalize_to_unlabelled_documents(spark):
    # Every third text is deliberately corrupted, in one of two ways.
    transforms = [str.upper, str, str, lambda text: text.replace(" ", "### "), str, str]
    rows = [(n, transforms[n % 6](generate_text(80, seed=n))) for n in range(180)] + [
        (181, "too short"),
        (182, "a b c " * 40),
    ]
    training_labels = labels(
        spark,
        "quality",
        [*((n, int(n % 3 > 0)) for n in range(120)), (130, None), (None, 0), (0, 0)],
    )
    classified = classify_quality(
        corpus(spark, [*rows, (184, None)]), training_labels
    ).collect()
    assert {row.doc_id for row in classified if row.kept} == {
        n for n in range(180) if n % 3
    }
    assert {row.doc_id for row in classified if row.base_failed} == {181, 182, 184}
    assert all(
        (row.rejecting_rule is None) == (row.kept or row.base_failed)
        for row in classified
    )


def test_only_base_filter_applies_without_labels(spark):
    empty_labels = labels(spark, "quality", [])
    classified = classify_quality(
        corpus(spark, [(1, generate_text(50)), (2, generate_text(49))]), empty_labels
    )
    assert to_multiset(classified.select("doc_id", "kept")) == to_multiset(
        [(1, True), (2, False)]
    )
    assert classify_quality(corpus(spark, []), empty_labels).collect() == []
