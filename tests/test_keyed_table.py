"""Tests for KeyedTable, a Parquet table that supports upserts."""

import pytest
from pyspark.sql import functions as F

from claimloom.sources.keyed_table import KeyedTable
from tests.compare import to_multiset, get_physical_plan
from tests.made_up import table


@pytest.fixture
def rows(spark):
    return lambda *records: table(spark, "key, value int", records)


def test_batch_replaces_all_rows_with_matching_keys(spark, tmp_path, rows):
    initial_rows = [("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4)]
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"]).create(rows(*initial_rows))
    keyed_table.upsert(rows(("a", 5), (None, 6), (None, 7)))
    keyed_table.replace(
        rows(("a", 0), ("absent", 0), (None, 0)), rows((None, 8), ("new", 9))
    )

    assert to_multiset(keyed_table.read()) == to_multiset(
        [("b", 3), ("b", 3), (None, 8), ("new", 9)]
    )
    assert to_multiset(keyed_table.read(through=1)) == to_multiset(
        [("a", 5), ("b", 3), ("b", 3), (None, 6), (None, 7)]
    )
    assert to_multiset(keyed_table.create(rows()).read(through=0)) == to_multiset(
        initial_rows
    )


def test_keeps_highest_version_across_compactions(spark, tmp_path, rows):
    keyed_table = KeyedTable(
        spark, str(tmp_path), ["key"], versions=["value"], compact_every=2
    )
    keyed_table.create(rows(("kept", None), ("changed", None), ("removed", None)))
    keyed_table.upsert(rows(("changed", 5)))
    keyed_table.upsert(rows(("removed", 5)), removes=F.lit(True))
    assert all("snapshot-2" in file for file in keyed_table.read().inputFiles())

    keyed_table.upsert(rows(("changed", 5), ("removed", 4)))
    assert to_multiset(keyed_table.read()) == to_multiset(
        [("kept", None), ("changed", 5)]
    )
    keyed_table.upsert(rows(("changed", 4), ("removed", 6)))
    assert to_multiset(keyed_table.read()) == to_multiset(
        [("kept", None), ("changed", 5), ("removed", 6)]
    )


def test_upsert_is_idempotent_and_atomic(spark, tmp_path, rows):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"])
    keyed_table.upsert(rows(("a", 1)), batch=1)
    keyed_table.upsert(rows(("a", 1)), batch=1)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        keyed_table.upsert(
            spark.range(3).select(
                F.lit("a").alias("key"), (1 / F.col("id")).cast("int").alias("value")
            )
        )
    assert (tmp_path / "batch-2").exists()
    assert (keyed_table.last_batch(), to_multiset(keyed_table.read())) == (
        1,
        to_multiset([("a", 1)]),
    )


@pytest.mark.parametrize("batch", [0, 1, 4])
def test_rejects_out_of_sequence_batch_id(spark, tmp_path, rows, batch):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"])
    keyed_table.upsert(rows(("a", 1)))
    keyed_table.upsert(rows(("a", 2)))
    with pytest.raises(ValueError, match="cannot follow batch 2"):
        keyed_table.upsert(rows(("a", 3)), batch=batch)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        KeyedTable(spark, str(tmp_path / "absent"), ["key"]).read()


def test_compacts_small_batches_without_rewriting_large_table(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"], compact_every=2)
    keyed_table.create(spark.range(50_000).withColumn("value", F.xxhash64("id")))
    initial_files = set(keyed_table.read().inputFiles())
    for i in range(5):
        keyed_table.replace(
            spark.range(i, i + 1),
            spark.range(-2, -1).withColumn("value", F.col("id") * i),
        )
    assert initial_files < set(keyed_table.read().inputFiles()) and list(
        tmp_path.glob("snapshot-[1-5]")
    )
    assert (
        to_multiset(keyed_table.read().where("id < 5")) == to_multiset([(-2, -8)])
        and keyed_table.read().count() == 49_996
    )


def test_opens_table_by_path_and_reports_changes(spark, tmp_path, rows):
    KeyedTable(spark, str(tmp_path), ["key"], partition_by=["key"]).create(
        rows(("a/b", 1), ("c", 2), ("d", 3))
    )
    keyed_table = KeyedTable.at(spark, str(tmp_path))
    keyed_table.replace(rows(("d", 0)), rows(("a/b", 4), ("c", 2)), note={"read": 7})
    assert to_multiset(keyed_table.changes(0, 1)) == to_multiset(
        [("a/b", 1), ("a/b", 4), ("d", 3)]
    ) and keyed_table.note() == {"read": 7}
    assert to_multiset(
        keyed_table.read(partitions=lambda key: key == "a/b")
    ) == to_multiset([("a/b", 4)])
    assert KeyedTable.at(spark, str(tmp_path / "absent")) is None


def test_changes_shuffles_only_on_colocation_columns(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"])
    keyed_table.create(
        table(
            spark,
            "key, place, code",
            [("a", None, "1"), ("a", None, "2"), ("b", "x", "1")],
        )
    )
    keyed_table.upsert(
        table(spark, "key, place, code", [("a", None, "1"), ("a", "y", "2")])
    )
    changes_df = keyed_table.changes(0, 1, together=["key", "place"])
    assert not any(
        "code#" in line
        for line in get_physical_plan(changes_df).splitlines()
        if "hashpartitioning" in line
    )
    assert to_multiset(changes_df) == to_multiset([("a", None, "2"), ("a", "y", "2")])
