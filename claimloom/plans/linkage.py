"""Record linkage for directory records whose NPI is missing or malformed.

Candidates are generated with *blocking keys*: field combinations that each tolerate different errors. A record is
scored against every identified record that shares one of its keys, so a clinician with the same name can make a link
ambiguous but cannot mask the true match. Skewed keys are salted across tasks, and only pairs that could affect the
result are shuffled further.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.addresses import normalize_address
from claimloom.functions.codes import is_valid_npi, zip5
from claimloom.functions.numbers import to_integer
from claimloom.functions.spelling import normalized_edit_distance, normalize_letters
from claimloom.operators.joins import materialize_distinct_keys, lookup_join, semi_join
from claimloom.operators.keys import key_counts
from claimloom.operators.ranking import top_k
from claimloom.operators.salting import fan_out_join
from claimloom.scratch import materialize

RECORD_COLUMNS = (
    "npi",
    "last_name",
    "first_name",
    "middle_name",
    "medical_school_name",
    "graduation_year",
    "primary_specialty",
    "group_practice_pac_id",
    "line_1_street_address",
    "zip_code",
)
# A single typo leaves one name intact, along with the prefix or suffix of the other.
NAME_BLOCKING_KEYS = (
    ("last", "first_start"),
    ("last", "first_end"),
    ("first", "last_start"),
    ("first", "last_end"),
)
# These keys are disjoint, so a missing or incorrect field invalidates only one of them.
BACKGROUND_BLOCKING_KEYS = (("year",), ("school", "specialty"), ("practice",))
BLOCKING_KEYS = (
    ("digits",),
    ("last", "first"),
    ("last", "first", "address"),
    ("last", "first", "middle", "school", "year"),
    *(
        name + background
        for name in NAME_BLOCKING_KEYS
        for background in BACKGROUND_BLOCKING_KEYS
    ),
    # Fallback keys for changed or missing names.
    ("first", "school", "year", "practice"),
    ("last", "school", "year", "practice"),
    ("school", "year", "specialty", "address"),
)
# (agreement, disagreement) weights per field, as approximate log-odds. Clinicians work at multiple
# locations, so a practice or address mismatch carries a small penalty. Nulls contribute nothing.
MATCH_WEIGHTS = {
    "digits": (12.0, -12.0),
    "last": (8.0, -6.0),
    "first": (6.0, -8.0),
    "middle": (2.0, -3.0),
    "school": (3.0, -4.0),
    "year": (3.0, -4.0),
    "specialty": (2.0, -3.0),
    "practice": (3.0, -0.5),
    "address": (3.0, -0.5),
}
# Normalized edit distance at which each fuzzy-matched field counts as a complete mismatch.
# Agreement decays quadratically: one edit is likely a typo, while several suggest a different name.
FUZZY_MATCH_THRESHOLDS = {"last": 0.5, "first": 0.5, "school": 0.15, "address": 0.2}


def link_unidentified_records(
    directory: DataFrame, min_score: float = 16.0, min_margin: float = 3.0
) -> DataFrame:
    """Return one row per distinct record without a valid NPI, with ``n_rows`` and its linkage result.

    ``status`` is ``linked`` and ``linked_npi`` is set if the top candidate reaches ``min_score`` and beats the
    runner-up by at least ``min_margin``. Otherwise ``status`` is ``ambiguous`` or ``no_match``. ``match_score`` is
    the top candidate's score, or null if no candidate reaches ``min_score - min_margin``.
    """
    has_valid_npi = is_valid_npi(F.col("npi"))
    unidentified = key_counts(directory.where(~has_valid_npi), RECORD_COLUMNS)
    unidentified = materialize(
        unidentified.withColumn("ours", _normalize_match_fields())
    )
    reference = directory.where(has_valid_npi).select(
        F.col("npi").alias("candidate"), _normalize_match_fields().alias("theirs")
    )
    candidates = _find_candidates(
        unidentified.select("ours").distinct(),
        reference.distinct(),
        min_score - min_margin,
    )

    score = F.col("match_score")
    top_two = top_k(
        candidates, [score.desc(), F.asc("candidate")], 2, within=["ours"]
    ).groupBy("ours")
    best_matches = top_two.agg(
        F.min_by("candidate", "rank").alias("candidate"),
        F.max(score).alias("match_score"),
        F.max(F.when(F.col("rank") == 2, score)).alias("next"),
    )
    status = F.when(score.isNull() | (score < min_score), "no_match")
    status = status.when(score - F.col("next") < min_margin, "ambiguous").otherwise(
        "linked"
    )
    return lookup_join(unidentified, best_matches, ["ours"]).select(
        *RECORD_COLUMNS,
        "n_rows",
        F.when(status == "linked", F.col("candidate")).alias("linked_npi"),
        score,
        status.alias("status"),
    )


def _find_candidates(
    unidentified: DataFrame, reference: DataFrame, min_score: float
) -> DataFrame:
    """Return each ``candidate`` that shares a blocking key with ``ours`` and whose best score reaches ``min_score``."""
    keyed_unidentified = _with_blocking_keys(unidentified, "ours")
    keyed_reference = materialize(
        semi_join(
            _with_blocking_keys(reference, "theirs"),
            materialize_distinct_keys(keyed_unidentified, ["match_key"]),
            ["match_key"],
        )
    )
    pairs = fan_out_join(
        keyed_reference, keyed_unidentified, ["match_key"], spread_by=["theirs"]
    )
    # Compute edit distances only for pairs whose upper-bound score reaches the threshold.
    score = F.when(_match_score(spellings_agree=True) >= min_score, _match_score())
    qualifying_pairs = pairs.withColumn("match_score", score).where(
        F.col("match_score") >= min_score
    )
    return qualifying_pairs.groupBy("ours", "candidate").agg(
        F.max("match_score").alias("match_score")
    )


def _normalize_match_fields() -> Column:
    """Return a struct of the normalized fields used for blocking and scoring."""
    last = normalize_letters(F.col("last_name"))
    first = normalize_letters(F.col("first_name"))
    digits = F.regexp_replace("npi", "[^0-9]", "")
    street = F.nullif(normalize_address(F.col("line_1_street_address")), F.lit(""))
    fields = {
        "digits": F.when(is_valid_npi(digits), digits),
        "last": last,
        "last_start": F.left(last, F.lit(3)),
        "last_end": F.right(last, F.lit(3)),
        "first": first,
        "first_start": F.left(first, F.lit(3)),
        "first_end": F.right(first, F.lit(3)),
        "middle": normalize_letters(F.col("middle_name")),
        "school": normalize_letters(F.col("medical_school_name")),
        "year": to_integer("graduation_year", "int").cast("string"),
        "specialty": normalize_letters(F.col("primary_specialty")),
        "practice": F.nullif(F.trim("group_practice_pac_id"), F.lit("")),
        "address": F.concat(zip5(), F.lit(" "), street),
    }
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _with_blocking_keys(records: DataFrame, struct_column: str) -> DataFrame:
    """Explode each record into one row per ``BLOCKING_KEYS`` entry with no null fields, hashed as ``match_key``."""
    values = {
        name: F.col(struct_column)[name]
        for name in records.schema[struct_column].dataType.names
    }
    hashes = {
        f"_{name}": F.when(value.isNotNull(), F.xxhash64(F.lit(name), value))
        for name, value in values.items()
    }
    keys = [
        reduce(Column.bitwiseXOR, [F.col(f"_{name}") for name in names])
        for names in BLOCKING_KEYS
    ]
    keyed = records.withColumns(hashes).withColumn(
        "match_key", F.explode(F.array(*keys))
    )
    return keyed.where(F.col("match_key").isNotNull()).drop(*hashes)


def _match_score(spellings_agree: bool = False) -> Column:
    """Return the match score of ``ours`` and ``theirs``, or its upper bound if ``spellings_agree`` is set."""
    score = F.lit(0.0)
    for name, (match_weight, mismatch_weight) in MATCH_WEIGHTS.items():
        left = F.col("ours")[name]
        right = F.col("theirs")[name]
        if name in FUZZY_MATCH_THRESHOLDS:
            distance = (
                F.lit(0.0) if spellings_agree else normalized_edit_distance(left, right)
            )
            agreement = F.greatest(
                1 - (distance / FUZZY_MATCH_THRESHOLDS[name]) ** 2, F.lit(0.0)
            )
        elif name == "middle":
            # An initial matches any name that starts with that letter.
            initial_matches = (left == F.left(right, F.lit(1))) | (
                right == F.left(left, F.lit(1))
            )
            agreement = ((left == right) | initial_matches).cast("double")
        else:
            agreement = (left == right).cast("double")
        score += F.when(
            left.isNotNull() & right.isNotNull(),
            mismatch_weight + (match_weight - mismatch_weight) * agreement,
        ).otherwise(0.0)
    return score
