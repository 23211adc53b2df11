"""Queries for the dashboard panels. All functions expect summary rows with string identifiers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.codes import is_drug, service_kind, zip5
from claimloom.functions.numbers import percent, sum_where
from claimloom.operators.columns import create_literal_df, union_by_name
from claimloom.operators.grain import expand_grouping_sets
from claimloom.operators.joins import (
    lookup_join,
    semi_join,
    materialize_for_join,
    skew_join,
)
from claimloom.operators.ranking import top_k
from claimloom.schemas import PROCEDURE_COLUMNS

# Key columns that identify a state, ZIP code or practice.
SCOPES = {
    "state": ("state",),
    "zip": ("state", "zip_code"),
    "practice": ("group_practice_pac_id", "private_practice_name"),
}
SCOPE_COLUMNS = (*SCOPES["zip"], *SCOPES["practice"])
PAGE_KEY = ("scope", *SCOPE_COLUMNS)
# The levels of the geographic drill-down.
GEOGRAPHY_LEVELS = {
    "nation": (),
    "state": ("state",),
    "zip": ("state", "zip_code"),
    "practice": ("state", "zip_code", "group_practice_pac_id"),
}
# Panels that rank an attribute by clinician count.
RANKED_PANELS = {"specialty": "primary_specialty", "school": "medical_school_name"}
PANELS = ["procedure", "drug", *RANKED_PANELS]
# Input columns of the four panels, besides the scope, clinician and count columns.
PANEL_INPUT_COLUMNS = (*PROCEDURE_COLUMNS, *RANKED_PANELS.values())
PANEL_COLUMNS = ("panel", "hcpcs_code", "label", "n", "pct", "rank")
# The grain of a procedure or drug mix.
MIX_ITEM_COLUMNS = ("hcpcs_code", "hcpcs_description")
TOP_N = 10


def procedure_mix(summary: DataFrame, scope: str) -> DataFrame:
    """Return each procedure's count and percentage of all procedures per state, ZIP code or practice."""
    return _compute_mix(
        _filter_for_scope(summary, scope).where(~is_drug()), SCOPES[scope]
    )


def drug_mix(summary: DataFrame, scope: str) -> DataFrame:
    """Return each drug's count and percentage of all drugs per state, ZIP code or practice."""
    return _compute_mix(
        _filter_for_scope(summary, scope).where(is_drug()), SCOPES[scope]
    )


def top_specialties(summary: DataFrame, scope: str, k: int = TOP_N) -> DataFrame:
    """Return the top ``k`` primary specialties by clinician count per state, ZIP code or practice."""
    return _top_k_by_clinician_count(
        _filter_for_scope(summary, scope), SCOPES[scope], "primary_specialty", k
    )


def top_schools(summary: DataFrame, scope: str, k: int = TOP_N) -> DataFrame:
    """Return the top ``k`` medical schools by clinician count per state, ZIP code or practice."""
    return _top_k_by_clinician_count(
        _filter_for_scope(summary, scope), SCOPES[scope], "medical_school_name", k
    )


def filter_by_scope(
    rows: DataFrame,
    state: str | None = None,
    zip_code: str | None = None,
    practice: str | None = None,
) -> DataFrame:
    """Filter summary or directory rows by state, five-character ZIP code or practice ID."""
    if state is not None:
        rows = rows.where(F.col("state") == state)
    if zip_code is not None:
        # A prefix filter is pushed down to skip Parquet row groups, but a substring filter is not.
        rows = rows.where(F.col("zip_code").startswith(zip_code) & (zip5() == zip_code))
    if practice is not None:
        rows = rows.where(F.col("group_practice_pac_id") == practice)
    return rows


def name_contains(column_name: str, search_term: str) -> Column:
    """Return whether the column contains ``search_term``, matched case-insensitively and without wildcards."""
    return F.lower(column_name).contains(F.lower(F.lit(search_term)))


def build_panels(
    summary: DataFrame, group_cols: Sequence[str] = (), k: int = TOP_N
) -> DataFrame:
    """Build a page's procedure, drug, specialty and school panels, over all rows or grouped by ``group_cols``."""
    return _union_panels(
        _compute_mix(
            summary.withColumn("panel", service_kind()), [*group_cols, "panel"]
        ),
        summary,
        group_cols,
        k,
    )


def search_practice_pages(
    summary: DataFrame, search_term: str, k: int = TOP_N
) -> DataFrame:
    """Build a page for each practice with a name containing ``search_term``, including rows under its other names.

    Practices that share a name are kept separate. Each is labeled with the maximum of its matching names.
    """
    id_col, name_col = SCOPES["practice"]
    matched_practices = materialize_for_join(
        summary.where(name_contains(name_col, search_term))
        .groupBy(id_col)
        .agg(F.max(name_col).alias(name_col))
    )
    return build_panels(
        skew_join(summary.drop(name_col), matched_practices, [id_col]),
        [id_col, name_col],
        k,
    )


def explode_page_keys(summary: DataFrame) -> DataFrame:
    """Replicate each row for every page it contributes to, with that page's ``PAGE_KEY``."""
    has_page = (F.col("scope") != "practice") | F.col(
        "group_practice_pac_id"
    ).isNotNull()
    return expand_grouping_sets(summary, "scope", SCOPES).where(has_page)


def build_dashboard_extract(
    summary: DataFrame, pages: DataFrame | None = None, k: int = TOP_N
) -> DataFrame:
    """Build the page of every state, ZIP code and practice, or only ``pages``, computing twelve reports in three scans.

    Rankings do not use codes, so their input is deduplicated by clinician and location before each row is replicated
    for its three pages. Mixes are shuffled with a surrogate key in place of each code and its long description.
    """

    def explode_selected_pages(df: DataFrame) -> DataFrame:
        return (
            explode_page_keys(df)
            if pages is None
            else semi_join(explode_page_keys(df), pages, PAGE_KEY, nulls_match=True)
        )

    clinicians = summary.select(
        *SCOPE_COLUMNS, "npi", *RANKED_PANELS.values()
    ).distinct()
    item_lookup = materialize_for_join(
        summary.select(*MIX_ITEM_COLUMNS)
        .distinct()
        .withColumn("item", F.monotonically_increasing_id())
    )
    services = lookup_join(
        summary, item_lookup, MIX_ITEM_COLUMNS, nulls_match=True
    ).withColumn("panel", service_kind())
    mixes = lookup_join(
        _compute_mix(explode_selected_pages(services), [*PAGE_KEY, "panel"], ["item"]),
        item_lookup,
        ["item"],
    )
    return _union_panels(mixes, explode_selected_pages(clinicians), PAGE_KEY, k)


def geography_rollup(summary: DataFrame) -> DataFrame:
    """Count procedures, drugs and distinct clinicians at each level of ``GEOGRAPHY_LEVELS``."""
    geography_cols = GEOGRAPHY_LEVELS["practice"]
    clinician_totals = summary.groupBy(*geography_cols, "npi").agg(
        sum_where("number_procedures", where=~is_drug()).alias("n_procedures"),
        sum_where("number_procedures", where=is_drug()).alias("n_drugs"),
    )
    nation_row = create_literal_df(summary.sparkSession, ["level"], [["nation"]])
    return (
        union_by_name(
            expand_grouping_sets(clinician_totals, "level", GEOGRAPHY_LEVELS),
            nation_row,
        )
        .groupBy("level", *geography_cols)
        .agg(
            sum_where("n_procedures").alias("n_procedures"),
            sum_where("n_drugs").alias("n_drugs"),
            F.count_distinct("npi").alias("n_clinicians"),
        )
    )


def state_vs_national_mix(summary: DataFrame) -> DataFrame:
    """Return each code's share of a state's procedures or drugs, its national share, and the ratio of the two."""
    state_totals = _sum_procedures(
        summary.withColumn("kind", service_kind()), ["state", "kind", "hcpcs_code"]
    )
    national_totals = _sum_procedures(state_totals, ["kind", "hcpcs_code"])
    joined = lookup_join(
        state_totals.withColumn("state_pct", _pct_of_group(["state", "kind"])),
        national_totals.select(
            "kind", "hcpcs_code", _pct_of_group(["kind"]).alias("national_pct")
        ),
        ["kind", "hcpcs_code"],
        nulls_match=True,
    )
    return joined.withColumn("ratio", F.col("state_pct") / F.col("national_pct"))


def _union_panels(
    mixes: DataFrame, clinicians: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    attributes = [F.col(name).alias(panel) for panel, name in RANKED_PANELS.items()]
    labels = clinicians.unpivot([*group_cols, "npi"], attributes, "panel", "label")
    rankings = _top_k_by_clinician_count(labels, [*group_cols, "panel"], "label", k)
    return union_by_name(
        mixes.withColumnsRenamed(
            {"hcpcs_description": "label", "number_procedures": "n"}
        ),
        rankings.withColumnRenamed("n_clinicians", "n"),
    ).select(*group_cols, *PANEL_COLUMNS)


def _filter_for_scope(summary: DataFrame, scope: str) -> DataFrame:
    """Validate ``scope`` and exclude solo clinicians from the practice scope; they have only a state and ZIP code."""
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {list(SCOPES)}, not {scope!r}")
    return (
        summary.where(F.col("group_practice_pac_id").isNotNull())
        if scope == "practice"
        else summary
    )


def _sum_procedures(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("number_procedures").alias("number_procedures")
    )


def _pct_of_group(group_cols: Sequence[str]) -> Column:
    """Return each row's percentage of its group's total.

    Use only on aggregated rows, so each window partition has one row per catalog item regardless of group size.
    """
    return percent(
        F.col("number_procedures"),
        F.sum("number_procedures").over(Window.partitionBy(*group_cols)),
    )


def _compute_mix(
    rows: DataFrame,
    group_cols: Sequence[str],
    item_cols: Sequence[str] = MIX_ITEM_COLUMNS,
) -> DataFrame:
    return _sum_procedures(rows, [*group_cols, *item_cols]).withColumn(
        "pct", _pct_of_group(group_cols)
    )


def _top_k_by_clinician_count(
    rows: DataFrame, group_cols: Sequence[str], label_col: str, k: int
) -> DataFrame:
    labeled_rows = rows.where(F.col(label_col).isNotNull())
    clinician_counts = labeled_rows.groupBy(*group_cols, label_col).agg(
        F.count_distinct("npi").alias("n_clinicians")
    )
    return top_k(
        clinician_counts,
        [F.desc("n_clinicians"), F.asc(label_col)],
        k,
        within=group_cols,
    )
