"""Deterministic train/test split of clinicians."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# NPIs ending in these digits form the test set: about 20% of clinicians, stable across runs.
TEST_NPI_SUFFIXES = ("0", "1")


def assign_split(label: Column, unlabelled_split: str) -> Column:
    """Return ``train`` or ``test`` based on the clinician's NPI, or ``unlabelled_split`` if the label is null."""
    is_test = F.substring("npi", -1, 1).isin(*TEST_NPI_SUFFIXES)
    return (
        F.when(label.isNull(), unlabelled_split)
        .when(is_test, "test")
        .otherwise("train")
    )
