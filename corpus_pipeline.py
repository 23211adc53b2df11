"""Clean and tokenize raw documents for training.

The pipeline removes toxic documents, cross-site boilerplate, near duplicates and benchmark-contaminated documents,
in that order, then encodes the rest as SentencePiece ids. Each stage is materialized to the cluster's shared storage
and read back, so losing an executor only requires recomputing the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.decontamination import drop_contaminated
from claimloom.llm.line_dedup import remove_boilerplate
from claimloom.llm.queries import (
    SENTENCE_PIECE_MODEL,
    read_table,
    get_tokenizer_path,
    read_training_labels,
)
from claimloom.llm.sentence_pieces import encode_pieces
from claimloom.llm.simhash import drop_near_duplicates
from claimloom.llm.toxicity import drop_toxic, train_toxicity_model
from claimloom.scratch import materialize_to_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled subset of ``docs`` and drop documents that score 0.7 or higher.

    Null and empty texts get the lowest score and are kept. If there are no toxic examples, all documents are kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_toxic(
        docs, train_toxicity_model(docs, read_training_labels(spark, sf_dir))
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of each line found in ten or more sources, and recompute ``n_chars``.

    Documents reduced to whitespace are dropped. Those with no lines removed are kept unchanged, even if null or empty.
    """
    cleaned = remove_boilerplate(docs.select(*DOCUMENT_COLUMNS), keep_first=True)
    is_modified = F.col("n_lines_removed") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    return (
        cleaned.where(~is_modified | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash cluster.

    Null and empty texts form one cluster, as do duplicate rows.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least 80% of a benchmark item's five-word shingles. Keep null and short texts."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids`` and flag whether it round-trips. Null and empty texts have no tokens."""
    encoded = encode_pieces(
        docs.select(*DOCUMENT_COLUMNS), get_tokenizer_path(SENTENCE_PIECE_MODEL)
    )
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "lossless",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``labels`` and ``benchmark``.

    Every stage processes full texts, ignores columns outside ``DOCUMENT_COLUMNS``, and accepts empty input.
    """
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_table(stage(spark, docs, sf_dir), name)
    return docs
