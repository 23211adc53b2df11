"""Shared helpers for the corpus operators: text selection, document join keys and label sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.names import columns
from claimloom.scratch import materialize


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def texts(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, avoiding name conflicts with columns that operators add."""
    return docs_df.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def with_doc_key(docs_df: DataFrame) -> DataFrame:
    """Return a ``doc_key`` join key, the ``text`` and the original columns packed into a ``row`` struct.

    The key combines the ID with a hash of the text. It is never null, and two rows share a key only if both their ID
    and text match, so it is safe to join on even with null or duplicate IDs. Keys sort by ID, with nulls last.
    """
    # Match the key's type after materialization so that joins need no cast, which would shuffle the texts again.
    stored_type = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64(text_or_empty())).cast(
        stored_type
    )
    return docs_df.select(
        key.alias("doc_key"),
        text_or_empty().alias("text"),
        F.struct(*columns(docs_df.columns)).alias("row"),
    )


def held_out() -> Column:
    """Return whether a document is in the holdout set, the third of the corpus reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def sample_labels(labels_df: DataFrame, label_col: str, max_examples: int) -> DataFrame:
    """Sample at most ``max_examples`` rows of ``doc_id`` and a boolean ``positive``, with a broadcast hint.

    Sampling uses a hash of the ID, so it is independent of partitioning. Rows with a null ID or label are
    dropped, and a document with multiple labels is positive if any of them is 1.
    """
    valid_df = labels_df.select(
        F.col("doc_id").cast("bigint"),
        (F.col(label_col).cast("int") == 1).alias("positive"),
    ).dropna()
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(2**40))
    # Downsample first so that the final limit does not receive ``max_examples`` rows from every partition.
    sampled_df = valid_df.where(
        id_hash < 2**40 * (2 * max_examples / max(valid_df.count(), 1))
    )
    examples_df = sampled_df.groupBy("doc_id").agg(F.max("positive").alias("positive"))
    return F.broadcast(
        materialize(examples_df.orderBy(id_hash, "doc_id").limit(max_examples))
    )
