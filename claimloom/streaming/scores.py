"""Maintain the latest quality score for each clinician."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.operators.grain import dedupe
from claimloom.plans.changes import unversioned, valid_score_updates
from claimloom.schemas import CHANGE_VERSION_COLUMNS
from claimloom.sources.keyed_table import KeyedTable
from claimloom.streaming.runner import start


def score_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`track_scores`."""
    return KeyedTable(spark, path, ["npi"], CHANGE_VERSION_COLUMNS)


def track_scores(
    updates: DataFrame, quality: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Initialize the table with the yearly scores in ``quality``, then upsert each clinician's latest update.

    The table resolves conflicts by keeping the newer version, so the stream is stateless and never reads the table.
    """
    table = score_table(updates.sparkSession, path).create(
        unversioned(quality.where(F.col("npi").isNotNull()))
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            dedupe(batch_df, ["npi"], prefer=CHANGE_VERSION_COLUMNS), batch=batch_id
        )

    return start(valid_score_updates(updates), upsert_batch, path, interval)
