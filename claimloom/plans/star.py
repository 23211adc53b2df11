"""Star schema for the summary: clinician, practice and procedure dimensions with a fact table of counts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.digests import content_key
from claimloom.functions.numbers import sum_where
from claimloom.operators.columns import union_with_label
from claimloom.operators.joins import broadcast_if_small, estimate_size_bytes, skew_join
from claimloom.schemas import (
    CLINICIAN_COLUMNS,
    PRACTICE_COLUMNS,
    PROCEDURE_COLUMNS,
    SUMMARY_KEY,
)

# Attributes are not functionally dependent on the ID, so each dimension has one row per distinct combination.
DIMENSIONS = {
    "clinician": CLINICIAN_COLUMNS,
    "practice": PRACTICE_COLUMNS,
    "procedure": PROCEDURE_COLUMNS,
}


def build_star_schema(summary: DataFrame) -> dict[str, DataFrame]:
    """Return the three dimension tables and the ``fact`` table, keyed by name.

    Surrogate keys are hashes of the dimension rows, so the fact table is built without joins and keys are
    stable across loads.
    """
    keys = {
        name: content_key(columns).alias(f"{name}_key")
        for name, columns in DIMENSIONS.items()
    }
    tables = {
        name: summary.select(*columns).distinct().select(keys[name], "*")
        for name, columns in DIMENSIONS.items()
    }
    return {**tables, "fact": summary.select(*keys.values(), "number_procedures")}


def denormalize_star_schema(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Reconstruct the wide summary from the output of :func:`build_star_schema`.

    The join order adds the widest dimension (clinician) after the last shuffle, since the procedure dimension is
    small enough to broadcast.
    """
    df = tables["fact"]
    for name in ("practice", "clinician", "procedure"):
        df = skew_join(
            df,
            broadcast_if_small(tables[name], estimate_size_bytes(tables[name])),
            [f"{name}_key"],
        )
    return df.select(*SUMMARY_KEY, "number_procedures")


def compute_table_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and distinct IDs per dimension, and rows and procedures in the fact and denormalized tables."""
    n_rows = F.count("*").alias("n_rows")
    stats = {
        name: tables[name].agg(n_rows, F.count_distinct(columns[0]).alias("n_ids"))
        for name, columns in DIMENSIONS.items()
    }
    for name, df in {
        "fact": tables["fact"],
        "rejoined": denormalize_star_schema(tables),
    }.items():
        stats[name] = df.agg(
            n_rows, sum_where("number_procedures").alias("number_procedures")
        )
    return union_with_label("table_name", stats)
