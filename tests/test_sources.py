"""Tests for CSV, text, Parquet and database round trips, SQL views and the shared checkpoint directory."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from claimloom import scratch
from claimloom.session import session_settings
from claimloom.sources.lines import read_lines
from claimloom.sources.parquet import (
    read_completed_output,
    write_parquet,
    write_partitioned,
)
from claimloom.sources.views import run_sql
from tests.compare import to_multiset
from tests.made_up import table

EDGE_CASE_STRINGS = [
    " padded ",
    'a "quote"',
    "back\\slash",
    "a,b",
    "#hash",
    "two\nlines",
    "cr\r\nlf",
    "É😀",
    "00417",
    None,
]


def test_read_lines_preserves_line_numbers_across_file_splits(spark, tmp_path):
    lines = [
        "" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 2001)
    ]
    (tmp_path / "long.csv").write_text("\r\n".join(lines))
    (tmp_path / "short.csv.gz").write_bytes(gzip.compress(b"only\n"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        actual = to_multiset(read_lines(spark, str(tmp_path)))
    assert actual == to_multiset(
        [
            ("short.csv.gz", 1, "only"),
            *(("long.csv", n, text) for n, text in enumerate(lines, 1)),
        ]
    )


def test_rejects_partially_written_output(spark, tmp_path):
    path = str(tmp_path / "out")
    with pytest.raises(Exception, match="stopped"):
        write_parquet(
            spark.range(9).select(
                F.when(F.col("id") < 8, 1).otherwise(F.raise_error("stopped"))
            ),
            path,
        )
    with pytest.raises(FileNotFoundError, match="half written"):
        read_completed_output(spark, path)


def test_writes_success_marker_even_if_disabled_in_session(spark, tmp_path):
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        write_parquet(spark.range(3), str(tmp_path))
    assert read_completed_output(spark, str(tmp_path)).count() == 3


def test_large_partition_is_written_by_multiple_tasks(spark, spread_out, tmp_path):
    df = spark.range(8000).select(
        F.lit("007").alias("part"), F.lit("same").alias("order"), "id"
    )
    written_df = write_partitioned(df, str(tmp_path), ["part"], ["order"])
    assert to_multiset(written_df) == to_multiset(df)
    assert len(written_df.inputFiles()) == 8


def test_run_sql_resolves_named_tables_and_parses_numbers_leniently(spark):
    counts_df = table(spark, "code, n", [("a", " 1.5"), ("a", "N/A"), ("a", "2")])
    assert to_multiset(
        run_sql(
            spark, "SELECT code, sum(lenient_number(n)) FROM t GROUP BY 1", t=counts_df
        )
    ) == to_multiset([("a", 3.5)])


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
    assert Path(scratch.new_scratch_path(spark, "a")).parent == checkpoint_dir
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = scratch.materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(cluster_session)
