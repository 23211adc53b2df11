"""Validate, diagnose and discover primary keys. Nulls compare equal in all keys."""

from collections.abc import Mapping, Sequence
from itertools import chain, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.names import column, columns, check_reserved_columns
from claimloom.functions.numbers import percent, sum_where
from claimloom.operators.columns import create_literal_df, union_by_name
from claimloom.operators.grain import expand_grouping_sets
from claimloom.operators.ranking import top_k
from claimloom.scratch import materialize
from claimloom.session import fixed_parallelism, estimate_num_tasks

GROUPS_PER_TASK = 2_000_000


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row count in ``n_rows``."""
    return df.agg(F.count("*").alias("n_rows"))


def key_counts(
    df: DataFrame, keys: Sequence[str], count_col: str = "n_rows"
) -> DataFrame:
    """Count the rows for each key value."""
    check_reserved_columns(keys, [count_col])
    return df.groupBy(*columns(keys)).agg(F.count("*").alias(count_col))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key values that occur more than once, with their count in ``n_rows``."""
    return key_counts(df, keys).where(F.col("n_rows") > 1)


def top_duplicates(df: DataFrame, keys: Sequence[str], k: int = 20) -> DataFrame:
    """Rank the ``k`` most duplicated key values, breaking ties by ascending key."""
    ranked = top_k(duplicate_keys(df, keys), [F.desc("n_rows"), *columns(keys)], k)
    return ranked.select("rank", *columns(keys), "n_rows")


def check_key(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Return a single-row summary of whether ``keys`` is unique and how many rows are duplicated.

    If ``keys`` is omitted, entire rows are compared; a table with duplicate rows has no candidate key.
    ``nonunique_rows`` counts every row of a duplicated key, including the first occurrence.
    """
    n_rows = F.col("_rows")
    totals = key_counts(df, keys or df.columns, "_rows").agg(
        sum_where(n_rows).alias("total_rows"),
        F.count("*").alias("distinct_keys"),
        sum_where(n_rows, where=n_rows > 1).alias("nonunique_rows"),
    )
    return totals.withColumns(
        {
            "pct_nonunique": percent(
                F.col("nonunique_rows"), F.col("total_rows"), scale=1
            ),
            "is_unique": F.col("nonunique_rows") == 0,
        }
    )


def diagnose_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each non-key column, count the keys whose rows differ in that column, by type of difference.

    A *gap* is one distinct value plus nulls, which merging resolves without loss. A *conflict* is two or more
    distinct values, of which merging keeps only one. A column is the *sole cause* if all other columns match.
    Comparing each column's minimum and maximum avoids a distinct count.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    cause_exprs = [
        F.when(F.min(value) != F.max(value), "conflict").when(
            F.count(value).between(1, F.count("*") - 1), "gap"
        )
        for value in columns(non_key_cols)
    ]
    per_key = df.groupBy(*columns(keys)).agg(F.array(*cause_exprs).alias("_verdicts"))
    cause_counts = per_key.select(
        "_verdicts", F.size(F.array_compact("_verdicts")).alias("n_causes")
    )
    causes = cause_counts.where(F.col("n_causes") > 0).select(
        "n_causes",
        F.explode(F.map_from_arrays(F.lit(non_key_cols), "_verdicts")).alias(
            "column_name", "cause"
        ),
    )
    all_columns = create_literal_df(df.sparkSession, ["column_name"], zip(non_key_cols))
    return (
        union_by_name(causes.where(F.col("cause").isNotNull()), all_columns)
        .groupBy("column_name")
        .agg(
            F.count_if(F.col("cause") == "gap").alias("n_gap_keys"),
            F.count_if(F.col("cause") == "conflict").alias("n_conflict_keys"),
            F.count_if(F.col("n_causes") == 1).alias("n_sole_cause_keys"),
        )
    )


def discover_keys(
    df: DataFrame, candidates: Sequence[str], max_columns: int = 3
) -> DataFrame:
    """Test every set of up to ``max_columns`` candidate columns for uniqueness, using exact counts.

    ``is_minimal`` is true if a set is unique and none of its proper subsets is.

    Counts are computed eagerly, with parallelism based on the number of rows and sets. By default Spark would size
    tasks by compressed bytes, ignoring that each row expands into one group per set.
    """
    key_sets = [
        key_set
        for size in range(1, max_columns + 1)
        for key_set in combinations(candidates, size)
    ]
    counts = _distinct_counts(df, candidates, key_sets)
    n_distinct = {
        key_set: F.col("distinct")[index] for index, key_set in enumerate(key_sets)
    }
    is_unique = {
        key_set: n_distinct[key_set] == F.col("total_rows") for key_set in key_sets
    }
    report_rows = []
    for key_set in key_sets:
        is_minimal = is_unique[key_set]
        for subset in filter(None, combinations(key_set, len(key_set) - 1)):
            is_minimal &= ~is_unique[subset]
        report_rows.append(
            F.struct(
                F.lit(",".join(key_set)).alias("key_columns"),
                F.lit(len(key_set)).alias("n_columns"),
                n_distinct[key_set].alias("distinct_keys"),
                (F.col("total_rows") - n_distinct[key_set]).alias("surplus_rows"),
                is_unique[key_set].alias("is_unique"),
                is_minimal.alias("is_minimal"),
            )
        )
    return counts.select(F.inline(F.array(*report_rows)))


def _distinct_counts(
    df: DataFrame, candidates: Sequence[str], key_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Return a single row with ``total_rows`` and a ``distinct`` array holding the distinct count of each key set.

    Rows are partitioned by the highest-cardinality column, so the sets containing it, which are the largest, need no
    further shuffle. Each value of that column has at most one row per combination of the other columns.
    """
    n_rows, *cardinalities = df.agg(
        F.count("*"), *map(F.approx_count_distinct, columns(candidates))
    ).first()
    _, partition_col = max(zip(cardinalities, candidates))
    partitioned_sets, other_sets = {}, {}
    for index, key_set in enumerate(key_sets):
        (partitioned_sets if partition_col in key_set else other_sets)[str(index)] = [
            name for name in key_set if name != partition_col
        ]

    def get_distinct_groups(
        levels: Mapping[str, Sequence[str]], *partition_cols: str
    ) -> DataFrame:
        # Deduplicate first, so that duplicate rows are not multiplied by the number of sets.
        deduped = df.select(
            *columns(dict.fromkeys(chain(partition_cols, *levels.values())))
        ).distinct()
        partitioned = (
            deduped.repartition(*columns(partition_cols)) if partition_cols else deduped
        )
        return (
            expand_grouping_sets(partitioned, "_set", levels).distinct().select("_set")
        )

    groups = union_by_name(
        get_distinct_groups(partitioned_sets, partition_col),
        *([get_distinct_groups(other_sets)] if other_sets else []),
    )
    n_distinct = F.array(
        *[F.count_if(F.col("_set") == str(index)) for index in range(len(key_sets))]
    )
    counts = groups.agg(n_distinct.alias("distinct")).withColumn(
        "total_rows", F.lit(n_rows).cast("bigint")
    )
    n_groups = n_rows * max(len(partitioned_sets), len(other_sets))
    with fixed_parallelism(
        df.sparkSession, estimate_num_tasks(df.sparkSession, n_groups, GROUPS_PER_TASK)
    ):
        return materialize(counts)


def check_functional_dependencies(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count functional dependency violations for each (determinant, dependent) pair of columns.

    Rows with a null in either column are skipped. ``n_minority_rows`` is the minimum number of rows that
    would have to change for the dependency to hold. All pairs are checked in a single scan.
    """
    pair_structs = [
        F.struct(
            column(determinant).cast("string").alias("key"),
            column(dependent).cast("string").alias("value"),
        )
        for determinant, dependent in pairs
    ]
    pair_values = (
        df.select(F.posexplode(F.array(*pair_structs)).alias("pair", "cell"))
        .select("pair", "cell.*")
        .dropna()
    )
    per_key = (
        key_counts(pair_values, ["pair", "key", "value"])
        .groupBy("pair", "key")
        .agg((F.sum("n_rows") - F.max("n_rows")).alias("minority"))
    )
    all_pairs = create_literal_df(df.sparkSession, ["pair"], zip(range(len(pairs))))
    per_pair = (
        union_by_name(per_key, all_pairs)
        .groupBy("pair")
        .agg(
            F.count("key").alias("n_keys"),
            F.count_if(F.col("minority") > 0).alias("n_violating_keys"),
            sum_where("minority").alias("n_minority_rows"),
        )
    )
    determinants, dependents = (
        F.lit(list(names))[F.col("pair")] for names in zip(*pairs)
    )
    return per_pair.select(
        determinants.alias("determinant"), dependents.alias("dependent"), "*"
    ).drop("pair")
