"""Tests for boilerplate removal."""

from pyspark.sql import functions as F

from claimloom.llm.line_dedup import remove_boilerplate, find_boilerplate_lines
from tests.compare import to_multiset
from tests.llm.corpora import corpus

ROWS = [
    (1, "Menu\nfirst\n\nMenu", "a"),
    (2, "second\n  Menu \r\n\nlocal\nlocal", "b"),
    (2, "second\n  Menu \r\n\nlocal\nlocal", "b"),
    (3, "Menu", None),
    (4, "local\n\nmenu", "a"),
    (5, None, "c"),
    (6, "", "c"),
    (None, "Menu\nunnamed", "a"),
]
EXPECTED_WITHOUT_MENU = [
    (2, "second\n\nlocal\nlocal", 1),
    (2, "second\n\nlocal\nlocal", 1),
    (3, "", 1),
    (4, "local\n\nmenu", 0),
    (5, None, 0),
    (6, "", 0),
    (None, "unnamed", 1),
]


def test_removes_lines_by_distinct_site_count_not_occurrence_count(spark):
    docs = corpus(spark, ROWS)
    result = remove_boilerplate(docs, min_sites=3)
    assert to_multiset(
        result.select("doc_id", "text", "n_lines_removed")
    ) == to_multiset([(1, "first\n", 2), *EXPECTED_WITHOUT_MENU])
    assert to_multiset(result.drop("text", "n_lines_removed")) == to_multiset(
        docs.drop("text")
    )


def test_keep_first_preserves_first_occurrence(spark):
    result = remove_boilerplate(corpus(spark, ROWS), min_sites=3, keep_first=True)
    assert to_multiset(
        result.select("doc_id", "text", "n_lines_removed")
    ) == to_multiset([(1, "Menu\nfirst\n", 1), *EXPECTED_WITHOUT_MENU])


def test_threshold_is_exact_with_low_precision_sketch(spark):
    sites = F.explode(F.sequence(F.col("id") * 1_000 + 1, F.col("id") * 1_001))
    lines = spark.range(1, 700).select(
        F.col("id").alias("line_hash"), sites.alias("site")
    )
    n_sites = dict(
        find_boilerplate_lines(
            lines.union(lines), min_sites=300, sketch_bits=7
        ).collect()
    )
    assert sorted(n_sites) == list(range(300, 700))
    assert all(n_sites[line] == line for line in range(300, 330))
    assert any(n_sites[line] != line for line in range(650, 700))


def test_handles_long_text_and_empty_input(spark):
    unique_lines = [f"line {n}" for n in range(50_000)]
    docs = corpus(spark, [(1, "\nMenu\n".join(unique_lines), "a"), (2, "Menu", "b")])
    assert dict(
        remove_boilerplate(docs, min_sites=2).select("doc_id", "text").collect()
    ) == {1: "\n".join(unique_lines), 2: ""}
    assert remove_boilerplate(corpus(spark, [])).collect() == []
