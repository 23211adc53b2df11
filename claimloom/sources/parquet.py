"""Parquet readers and writers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.functions.names import columns
from claimloom.sources.folders import is_write_complete

# Pin the Spark defaults that the jobs rely on, in case the cluster overrides them.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
_NO_STATISTICS_OPTIONS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}
# Parquet falls back to plain encoding once a row group's dictionary is full.
_DICTIONARY_ENCODING_OPTIONS = {
    "parquet.dictionary.page.size": 8 << 20,
    "parquet.block.row.count.limit": 4_000_000,
}


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory.

    Pass ``schema`` for a partitioned directory. Otherwise Spark infers the partition column types,
    so ``00417`` is read as 417, and it cannot read a directory that has no rows.
    """
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*columns(schema.names))


def read_completed_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of an upstream job. Raises ``FileNotFoundError`` if it is missing or incomplete."""
    if not is_write_complete(spark, path):
        raise FileNotFoundError(f"{path} is absent or only half written")
    return read_parquet(spark, path)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    statistics: bool = True,
    large_dictionary: bool = False,
) -> DataFrame:
    """Overwrite ``path``, including all existing partitions, with Snappy Parquet and return the written data.

    Disable ``statistics`` to speed up writes of unsorted data, which does not benefit from data skipping.
    Enable ``large_dictionary`` for data with runs of repeated rows, so that it stays dictionary-encoded
    and each run takes only a few bytes.
    """
    writer = df.write.options(
        **_WRITE_OPTIONS, **({} if statistics else _NO_STATISTICS_OPTIONS)
    )
    if large_dictionary:
        writer = writer.options(**_DICTIONARY_ENCODING_OPTIONS)
    writer.parquet(
        path,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        compression="snappy",
    )
    return read_parquet(df.sparkSession, path, df.schema)


def write_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str]
) -> DataFrame:
    """Overwrite ``path`` with partitioned, sorted Parquet optimized for lookups and return the written data.

    Each file holds a sorted range of ``sort_by`` within one partition, so filters benefit from both
    partition pruning and min/max data skipping. A row hash is the last range partitioning column,
    which spreads a skewed value across as many tasks as needed.
    """
    sort_columns = columns([*partition_by, *sort_by])
    repartitioned_df = df.repartitionByRange(
        *sort_columns, F.xxhash64(*columns(df.columns))
    )
    return write_parquet(
        repartitioned_df.sortWithinPartitions(*sort_columns), path, partition_by
    )
