"""Missing value detection."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType


def is_missing(value: Column, dtype: DataType) -> Column:
    """Return whether the value is null, NaN or exactly the string ``NaN``. Empty strings and the name ``Nan`` pass."""
    if isinstance(dtype, (FloatType, DoubleType)):
        return value.isNull() | F.isnan(value)
    if isinstance(dtype, StringType):
        return value.isNull() | (value == "NaN")
    return value.isNull()
