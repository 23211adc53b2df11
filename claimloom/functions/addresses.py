"""Normalize street addresses so that different spellings of the same address compare equal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.literals import map_lookup

# Street types and their postal abbreviations.
STREET_TYPES = {
    "STREET": "ST",
    "AVENUE": "AVE",
    "ROAD": "RD",
    "BOULEVARD": "BLVD",
    "DRIVE": "DR",
    "LANE": "LN",
}


def normalize_address(address: Column) -> Column:
    """Uppercase the address, strip periods and commas, collapse spaces and abbreviate street types."""
    words = F.array_remove(F.split(F.translate(F.upper(address), ".,", ""), " "), "")
    return F.array_join(
        F.transform(
            words, lambda word: F.coalesce(map_lookup(STREET_TYPES, word), word)
        ),
        " ",
    )
