"""Column expressions for row-level text processing without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array in O(log n) passes."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    def scan(values: Column) -> Column:
        strides = F.filter(
            F.lit([2**power for power in range(31)]),
            lambda stride: stride < F.size(values),
        )
        return F.aggregate(strides, values, add_shifted)

    return let(numbers, scan)


def interleave(segments: Column, inserts: Column) -> Column:
    """Concatenate two string arrays into one string, alternating their elements and starting with ``segments``."""
    return F.array_join(
        F.zip_with(
            segments, inserts, lambda segment, insert: F.concat_ws("", segment, insert)
        ),
        "",
    )
