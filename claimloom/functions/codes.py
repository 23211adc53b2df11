"""Column expressions for the identifiers and flags in the source files."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def zip5(zip_code: Column | str = "zip_code") -> Column:
    """Truncate a ZIP+4 code to its first five characters. Shorter codes are not padded."""
    return F.substring(zip_code, 1, 5)


def is_valid_npi(npi: Column) -> Column:
    """Return whether the NPI is exactly ten ASCII digits; false for null."""
    return F.coalesce(npi.rlike(r"\A[0-9]{10}\z"), F.lit(False))


def is_drug() -> Column:
    """Return whether the drug indicator is exactly ``Y``. Any other value, including null, means a procedure."""
    return F.col("hcpcs_drug_indicator").eqNullSafe("Y")


def service_kind() -> Column:
    """Return ``drug`` or ``procedure`` based on the drug indicator."""
    return F.when(is_drug(), "drug").otherwise("procedure")
