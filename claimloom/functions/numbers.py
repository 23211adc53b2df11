"""Parse numbers from dirty strings. Malformed input returns null, with or without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.names import quote_identifier

# Six decimal places and values below 1e22, leaving ten digits of precision as headroom for sums.
NUMBER_TYPE = "decimal(28,6)"

_MANTISSA = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_INTEGER_PART_PATTERN = r"\A *([+-]?[0-9]++)(?:\.[0-9]*+)? *\z"


def to_number_sql(expr: str) -> str:
    """Return Spark SQL that parses the expression ``expr`` the same way as :func:`to_number`."""
    decimal_expr = f"try_cast({expr} AS {NUMBER_TYPE})"
    # Check the magnitude as a double first: rescaling a decimal with an extreme exponent takes unbounded time.
    magnitude = f"abs(try_cast({expr} AS double))"
    return rf"""
        CASE WHEN {expr} RLIKE r'\A *{_MANTISSA} *\z' THEN {decimal_expr}
             WHEN {expr} RLIKE r'\A *{_MANTISSA}[eE][+-]?[0-9]++ *\z'
             THEN CASE WHEN {magnitude} < 1e-7 THEN 0 WHEN {magnitude} <= 1e22 THEN {decimal_expr} END END
    """


def to_number(col_name: str) -> Column:
    """Parse the named string column as an exact decimal; ``1,234``, ``NaN`` and ``Infinity`` return null.

    Decimal sums are independent of row order. Double sums are not, and a floating-point error in the last
    bit would overcount services by one when the total is rounded up.
    """
    return F.expr(to_number_sql(quote_identifier(col_name)))


def to_integer(text: Column | str, dtype: str = "bigint") -> Column:
    """Parse the integer part of a string: ``00100`` is 100, ``12.7`` is 12; letters and overflow return null."""
    return F.nullif(
        F.regexp_extract(text, _INTEGER_PART_PATTERN, 1), F.lit("")
    ).try_cast(dtype)


def is_finite(value: Column) -> Column:
    """Return whether a floating-point value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def percent(part: Column, total: Column, scale: int | None = None) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up if ``scale`` is given; 0 if ``total`` is 0."""
    percentage = F.when(total == 0, 0.0).otherwise(F.lit(100.0) * part / total)
    return percentage if scale is None else F.round(percentage, scale)


def sum_where(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))
