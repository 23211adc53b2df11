"""Filter documents by quality using interpretable rules learned from labelled examples.

Statistics and predictions are DataFrame expressions; no Python runs on the executors.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.corpus import sample_labels
from claimloom.llm.decision_list import DecisionList, learn_decision_list
from claimloom.llm.text_statistics import RATIOS, text_statistics
from claimloom.scratch import materialize_to_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FEATURES = (*RATIOS, "n_words")
MAX_EXAMPLES = 50_000


def base_failed() -> Column:
    """Return the base filter predicate: true for texts that are too short or too repetitive, regardless of labels."""
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def learn_quality_rules(
    statistics: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn rules that reject documents that pass the base filter but whose ``quality`` label is not 1.

    The rules are fitted to the :func:`text_statistics` of at most ``max_examples`` labelled documents. Null labels
    are skipped and documents are deduplicated by id. The list is empty unless both classes have examples.
    """
    labelled = statistics.where(~base_failed()).join(
        sample_labels(labels, "quality", max_examples), "doc_id"
    )
    deduplicated = labelled.groupBy("doc_id").agg(
        F.min(F.struct("positive", *FEATURES)).alias("example")
    )
    rows = sorted(deduplicated.select(F.xxhash64("doc_id"), "example.*").collect())
    is_positive, *features = (
        np.array([row[1:] for row in rows], float).reshape(-1, 1 + len(FEATURES)).T
    )
    return learn_decision_list(dict(zip(FEATURES, features)), is_positive == 0)


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``rejecting_rule``, which is null unless a learned rule rejected the row."""
    rejecting_rule = F.when(~base_failed(), rules.first_match())
    return statistics.withColumns(
        {
            "base_failed": base_failed(),
            "kept": ~base_failed() & rejecting_rule.isNull(),
            "rejecting_rule": rejecting_rule,
        }
    )


def classify_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Compute text statistics once, learn rules from labelled rows, and return each row's statistics and prediction.

    Each input row produces one output row, including duplicates and rows with a null id. Texts are never truncated;
    null and empty texts fail the base filter. Other columns are ignored.
    """
    statistics = materialize_to_table(text_statistics(docs), "text-statistics")
    return apply_quality_rules(
        statistics, learn_quality_rules(statistics, labels, max_examples)
    )
