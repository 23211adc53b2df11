"""Reference columns by their literal names, which may contain dots and backticks in input files."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote and escape a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column named exactly ``name``; ``a.b`` is not parsed as struct field access."""
    return F.col(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return the columns with exactly the given names."""
    return [column(name) for name in names]


def check_reserved_columns(names: Iterable[str], reserved: Iterable[str]) -> None:
    """Raise ``ValueError`` if an input column name conflicts with a column that an operator will add."""
    reserved_lower = {name.lower() for name in reserved}
    conflicts = sorted(name for name in names if name.lower() in reserved_lower)
    if conflicts:
        raise ValueError(
            f"rename these columns first, the result needs their names: {conflicts}"
        )
