"""Small lookup tables inlined as map literals."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_lookup(mapping: Mapping, key: Column) -> Column:
    """Look up ``key`` in a constant mapping, returning null if it is not found."""
    map_col = F.create_map(
        *[F.lit(element) for entry in mapping.items() for element in entry]
    )
    return F.try_element_at(map_col, key)
