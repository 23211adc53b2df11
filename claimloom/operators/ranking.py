"""Top-k reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.names import column, columns, check_reserved_columns


def top_k(
    df: DataFrame, order: Sequence[Column], k: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows by ``order``, overall or per group, with a 1-based ``rank`` column.

    Each task keeps only its local top ``k`` rows per group before the shuffle, so a large group is never sent
    to a single task. For per-group ranking, this requires ``k`` within ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    check_reserved_columns(df.columns, ["rank"])
    candidates = df if within else df.orderBy(*order).limit(k)
    row_number = F.row_number().over(
        Window.partitionBy(*columns(within)).orderBy(*order)
    )
    return candidates.withColumn("rank", row_number).where(F.col("rank") <= k)


def most_frequent(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the non-null mode of ``value_col`` for each key that has one, breaking ties by the smallest value."""
    counts = (
        df.where(column(value_col).isNotNull())
        .groupBy(*columns([*keys, value_col]))
        .agg(F.count("*").alias("_rows"))
    )
    mode = F.min(F.struct(-F.col("_rows"), column(value_col).alias("value")))
    return counts.groupBy(*columns(keys)).agg(mode["value"].alias(value_col))
