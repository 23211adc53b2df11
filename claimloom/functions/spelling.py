"""Fuzzy name matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_letters(name: Column) -> Column:
    """Strip non-letters and uppercase the name; return null if it has no letters or is the placeholder ``NaN``."""
    letters = F.upper(F.regexp_replace(F.nullif(name, F.lit("NaN")), r"\P{L}+", ""))
    return F.nullif(letters, F.lit(""))


def normalized_edit_distance(a: Column, b: Column) -> Column:
    """Return the Levenshtein distance between two non-empty strings, divided by the longer string's length."""
    return F.try_divide(F.levenshtein(a, b), F.greatest(F.length(a), F.length(b)))
