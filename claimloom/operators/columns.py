"""Schema-level operators for column names, types and defaults."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from claimloom.functions.names import column, columns, check_reserved_columns

TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


def normalize_names(
    names: Iterable[str], aliases: Mapping[str, str] | None = None
) -> list[str]:
    """Lowercase each name, replace spaces with ``_``, then apply ``aliases``. Raises ``ValueError`` on a collision."""
    normalized = [name.lower().replace(" ", "_") for name in names]
    result = [(aliases or {}).get(name, name) for name in normalized]
    collisions = sorted(name for name, count in Counter(result).items() if count > 1)
    if collisions:
        raise ValueError(f"column names collide after normalization: {collisions}")
    return result


def normalize_columns(
    df: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename all columns using :func:`normalize_names`."""
    return df.toDF(*normalize_names(df.columns, aliases))


def require_columns(
    names: Iterable[str], required: Iterable[str], source: str = "the table"
) -> None:
    """Raise ``ValueError`` if any required column is missing from ``names``."""
    missing = sorted(set(required) - set(names))
    if missing:
        raise ValueError(f"{source} lacks required columns: {missing}")


def drop_columns_by_type(df: DataFrame, types: tuple[type[DataType], ...]) -> DataFrame:
    """Drop all columns of the given data types."""
    return df.select(
        *columns(
            field.name for field in df.schema if not isinstance(field.dataType, types)
        )
    )


def empty_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, so that a stored table is consistent with its CSV representation."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: F.nullif(column(name), F.lit("")) for name in string_cols}
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Apply :func:`union_by_name`, prepending a ``label_col`` column that names each row's source table."""
    for table in tables.values():
        check_reserved_columns(table.columns, [label_col])
    return union_by_name(
        *[
            table.select(F.lit(name).alias(label_col), "*")
            for name, table in tables.items()
        ]
    )


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the columns of ``df``, which may be a streaming DataFrame."""
    return df.sparkSession.range(0).select(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in df.schema]
    )


def create_literal_df(
    spark: SparkSession, names: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literals, such as the rows a report must include even when their count is zero."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in zip(names, row)])
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
