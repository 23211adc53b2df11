"""Read text files into a DataFrame with line numbers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimloom.operators.joins import lookup_join
from claimloom.scratch import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the files under ``path`` as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are still read in parallel. Each task numbers the lines of its own split, and the line counts of
    the file's preceding splits give the offset. The lines are checkpointed so that all steps see the same splits.
    """
    raw_df = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    lines_df = materialize(raw_df)
    splits_df = lines_df.groupBy("file_name", "split").agg(
        F.max("position").alias("last"), F.count("*").alias("n_lines")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets_df = splits_df.select(
        "file_name", "split", (last_line_no - F.col("last")).alias("offset")
    )
    joined_df = lookup_join(lines_df, offsets_df, ["file_name", "split"])
    return joined_df.select(
        "file_name", (F.col("position") + F.col("offset")).alias("line_no"), "line_text"
    )
