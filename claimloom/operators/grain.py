"""Change a table's grain. Null keys compare equal, and rows are partially aggregated before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.names import column, columns, check_reserved_columns
from claimloom.functions.numbers import to_number
from claimloom.session import estimate_num_tasks

ROWS_PER_TASK = 500_000


def merge_duplicates(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str] | None = None
) -> DataFrame:
    """Merge rows with the same key, keeping the maximum non-null value of each column.

    For example, a row with only a phone number and a row with only a suite become one row with both.
    """
    if value_cols is None:
        value_cols = [name for name in df.columns if name not in keys]
    return aggregate_to_grain(df, keys, maxes=value_cols)


def aggregate_to_grain(
    df: DataFrame,
    keys: Sequence[str],
    maxes: Sequence[str] = (),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Group by ``keys``, taking the maximum of each column in ``maxes`` and the sum of each column in ``sums``.

    Summed columns may contain dirty strings. Their numeric values are summed exactly, then cast to double.
    """
    aggregates = [F.max(column(name)).alias(name) for name in maxes]
    aggregates += [F.sum(column(name)).cast("double").alias(name) for name in sums]
    if not aggregates:
        return df.select(*columns(keys)).distinct()
    # Parse up front; inside the aggregate, each string would be parsed more than once.
    parsed = df.withColumns({name: to_number(name) for name in sums})
    return parsed.groupBy(*columns(keys)).agg(*aggregates)


def repartition_for_grouping(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows and repartition by ``keys``, so that grouping by them uses bounded memory per task.

    Intended for high-cardinality keys, where partial aggregation gains nothing and would load each task's entire
    decompressed input into its hash table.
    """
    return df.repartition(
        estimate_num_tasks(df.sparkSession, df.count(), ROWS_PER_TASK), *columns(keys)
    )


def dedupe(df: DataFrame, keys: Sequence[str], prefer: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``prefer`` values. Nulls rank lowest.

    The remaining columns break ties, so the result is deterministic across task retries.
    """
    order_cols = [
        *prefer,
        *(name for name in df.columns if name not in keys and name not in prefer),
    ]
    if not order_cols:
        return df.distinct()
    deduped = df.groupBy(*columns(keys)).agg(
        F.max(F.struct(*columns(order_cols))).alias("_best")
    )
    return deduped.select(
        *[
            column(name) if name in keys else F.col("_best")[name].alias(name)
            for name in df.columns
        ]
    )


def expand_grouping_sets(
    df: DataFrame, label_col: str, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replicate each row per grouping level, naming the level in ``label_col`` and nulling the keys it does not use.

    Grouping the result by ``label_col`` and all keys aggregates every level in one scan and one shuffle.
    """
    check_reserved_columns(df.columns, [label_col])
    keys = dict.fromkeys(key for level_keys in levels.values() for key in level_keys)
    levels_by_key = {
        key: [level for level, level_keys in levels.items() if key in level_keys]
        for key in keys
    }
    expanded = df.withColumn(label_col, F.explode(F.lit(list(levels))))
    return expanded.withColumns(
        {
            key: F.when(column(label_col).isin(levels_by_key[key]), column(key))
            for key in keys
        }
    )
