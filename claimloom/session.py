"""SparkSession creation and configuration helpers."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Joins rely on adaptive query execution (AQE) to split skewed partitions and broadcast small inputs at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Iterative operators checkpoint on every iteration; delete the files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Spark redacts passwords in plans and logs by default, but not the database user.
    "spark.sql.redaction.options.regex": "(?i)url|user",
    # A job generates several hundred classes, but the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Wide rows generate methods too large to JIT-compile; skip whole-stage codegen above the JVM's limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Grouping keys are strings, which the two-level aggregate hash map copies and hashes byte by byte.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Capturing the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(
    app_name: str = "claimloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master, memory and partition counts are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def estimate_num_tasks(spark: SparkSession, n_groups: int, groups_per_task: int) -> int:
    """Estimate the tasks needed to aggregate ``n_groups`` with at most about ``groups_per_task`` in each."""
    return max(
        math.ceil(n_groups / groups_per_task), spark.sparkContext.defaultParallelism
    )


def fixed_parallelism(
    spark: SparkSession, n_tasks: int
) -> AbstractContextManager[None]:
    """Temporarily use ``n_tasks`` partitions for every shuffle, and for every scan whose files split that finely."""
    settings = dict.fromkeys(
        ("spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"),
        str(n_tasks),
    )
    return session_settings(
        spark, {**settings, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
