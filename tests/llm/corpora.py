"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = [
    "an",
    "ter",
    "qué",
    "lo",
    "schön",
    "is",
    "The",
    "ción",
    "ré",
    "ing",
    "ka",
    "mu",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "two words",
    "\tTabs\x0band\x0cfeeds\r\n",
    "İ ß ﬁ 😀 漢字\u00a0\u2003 é\x00 x",
]
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "doc_key",
    "block",
    "start",
    "cuts",
    "words",
    "found",
    "bucket",
    "fingerprint",
    "task",
    "a.`b`",
]


def generate_text(n_words: int, seed: int = 0) -> str:
    """Generate space-separated random words of one to four syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given column names and Arrow types."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
    )


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and optional ``source``, plus ``CONFLICTING_COLUMN_NAMES``."""
    docs = table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, docs["doc_id"]))


def labels(spark: SparkSession, label_col: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and an integer label column."""
    return table(spark, rows, doc_id=pa.int64(), **{label_col: pa.int32()})


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign non-contiguous ids to ``texts`` and ``EDGE_CASE_TEXTS``.

    Two copies of the first row are appended: an exact duplicate and one with a null id.
    """
    rows = [(37 * i - 100, text) for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])]
    return [*rows, rows[0], (None, rows[0][1])]
