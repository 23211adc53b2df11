"""Access to the raw and cleaned source tables in a data directory."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.columns import empty_as_null
from claimloom.plans.cleaning import (
    clean_providers,
    clean_quality,
    clean_utilization,
    standardize_column_names,
)
from claimloom.plans.summary import (
    count_services,
    build_procedure_summary,
    build_summary_slice,
    build_weighted_summary,
)
from claimloom.sources.parquet import read_parquet


@dataclass(frozen=True)
class InputTables:
    """Input tables stored in ``data_dir`` as ``<name>.parquet`` files or directories."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a table without applying any transformations."""
        return read_parquet(self.spark, f"{self.data_dir}/{name}.parquet")

    @cached_property
    def directory(self) -> DataFrame:
        """The raw provider directory."""
        return self.table("providers_raw")

    @cached_property
    def billing_lines(self) -> DataFrame:
        """The raw billing lines, with the clinician identifier renamed to ``npi``."""
        return standardize_column_names(self.table("utilization_raw"))

    @cached_property
    def feed(self) -> DataFrame:
        """The raw service events, including redelivered duplicates."""
        return self.table("service_feed")

    @cached_property
    def providers(self) -> DataFrame:
        """The provider directory, deduplicated to one row per location."""
        return clean_providers(self.directory)

    @cached_property
    def utilization(self) -> DataFrame:
        """The billed services, aggregated to one row per clinician and HCPCS code."""
        return clean_utilization(self.billing_lines)

    @cached_property
    def quality(self) -> DataFrame:
        """The quality scores, with one row per clinician."""
        return clean_quality(self.table("quality_raw"))

    @cached_property
    def summary(self) -> DataFrame:
        """The procedure summary with string identifiers."""
        return build_weighted_summary(self.providers, self.utilization)

    @cached_property
    def integer_summary(self) -> DataFrame:
        """The summary with integer identifiers, as the two-stage pipeline builds it for the database.

        Empty strings are converted to null to match how that pipeline reads its CSV input.
        """
        providers = clean_providers(empty_as_null(self.directory))
        utilization = clean_utilization(empty_as_null(self.billing_lines))
        return build_procedure_summary(count_services(providers, utilization))

    def summary_of(self, columns: Sequence[str]) -> DataFrame:
        """Build only the slice of the summary needed to report on ``columns``."""
        return build_summary_slice(self.providers, self.utilization, columns)
