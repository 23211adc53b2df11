"""Remove boilerplate: lines that appear on many distinct sites, regardless of their frequency within a site."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.corpus import with_doc_key
from claimloom.llm.expressions import let
from claimloom.operators.joins import lookup_join, materialize_for_join, skew_join
from claimloom.scratch import materialize, materialize_to_table

MIN_SITES = 10
# Estimates within this many standard errors of the threshold are verified with an exact count.
SKETCH_ERROR_MARGIN = 6
_TRIM_CHARS = " \t\x0b\x0c\r"


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: str = "source",
    keep_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites from ``docs``, and add an ``n_lines_removed`` count.

    Texts are split on line feeds, and lines are trimmed before comparison. Blank lines are always kept. With
    ``keep_first``, a line's first occurrence in the document with the lowest id is kept, so that an article mirrored
    by many sites is not lost entirely.

    :func:`find_boilerplate_lines` aggregates line hashes only. A second scan removes the lines in time linear in the
    text length, and texts are shuffled only if too many are affected for a broadcast join.

    Null sites count as one distinct site. A null text stays null, and a text with all its lines removed becomes empty.
    Each input row produces one output row; duplicate rows get the same result, and null ids sort last. Other columns
    are preserved, except that an existing ``n_lines_removed`` is overwritten.
    """
    keyed_docs = with_doc_key(docs)
    lines = materialize_to_table(_hash_lines(keyed_docs, F.col("row")[site]), "lines")
    lines_to_drop = skew_join(
        lines,
        materialize_for_join(find_boilerplate_lines(lines, min_sites, sketch_bits)),
        ["line_hash"],
    )
    if keep_first:
        position = F.struct("doc_key", "line_no")
        first_positions = materialize_for_join(
            lines_to_drop.groupBy("line_hash").agg(F.min(position).alias("first"))
        )
        lines_to_drop = skew_join(lines, first_positions, ["line_hash"]).where(
            position != F.col("first")
        )
    removals_by_doc = lines_to_drop.groupBy("doc_key").agg(
        F.collect_set("line_no").alias("cuts")
    )

    def rebuild_text(doc_lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(doc_lines) - 1), "cuts"
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: doc_lines[line_no]), "\n"
        )

    fields = {name: F.col("row")[name] for name in docs.columns}
    fields["text"] = F.when(F.isnull("cuts"), fields["text"]).otherwise(
        let(F.split(fields["text"], "\n"), rebuild_text)
    )
    fields["n_lines_removed"] = F.coalesce(F.array_size("cuts"), F.lit(0)).cast(
        "bigint"
    )
    joined = lookup_join(
        keyed_docs.drop("text"), materialize_for_join(removals_by_doc), ["doc_key"]
    )
    return joined.select(*[value.alias(name) for name, value in fields.items()])


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return each ``line_hash`` with at least ``min_sites`` distinct ``site`` values, and that count as ``n_sites``.

    Each task builds a HyperLogLog sketch of ``2 ** sketch_bits`` registers per line and the aggregation merges them,
    so a line on millions of sites costs one small row per task. An exact distinct count is computed only for lines
    whose estimate is within the error margin of the threshold; for all other lines ``n_sites`` is approximate.
    """
    margin = 1 + min_sites * SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits)
    n_sites = F.col("n_sites")
    estimates = lines.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("n_sites")
    )
    candidates = materialize(estimates.where(n_sites >= min_sites - margin))
    borderline_hashes = materialize_for_join(
        candidates.where(n_sites <= min_sites + margin).select("line_hash")
    )
    borderline_lines = skew_join(lines, borderline_hashes, ["line_hash"])
    exact_counts = borderline_lines.groupBy("line_hash").agg(
        F.count_distinct("site").alias("n_sites")
    )
    return candidates.where(n_sites > min_sites + margin).unionByName(
        exact_counts.where(n_sites >= min_sites)
    )


def _hash_lines(keyed_docs: DataFrame, site: Column) -> DataFrame:
    """Hash each non-blank line. Hashes are 128-bit because 64-bit hashes would collide across a trillion lines."""
    lines = keyed_docs.select(
        "doc_key",
        F.xxhash64(site).alias("site"),
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    trimmed_line = F.btrim("line", F.lit(_TRIM_CHARS))
    return (
        lines.where(trimmed_line != "")
        .withColumn("line_hash", F.unhex(F.md5(trimmed_line)))
        .drop("line")
    )
