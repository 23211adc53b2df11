"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to the ``documents`` table.

``data_dir`` also contains ``labels`` (``doc_id``, ``quality``, ``toxic``) and ``benchmark`` (``item_id``, ``text``).
Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm import pseudonyms, toxicity
from claimloom.llm.corpus import held_out
from claimloom.llm.decontamination import find_contamination
from claimloom.llm.line_dedup import remove_boilerplate
from claimloom.llm.quality import classify_quality
from claimloom.llm.sentence_pieces import encode_pieces
from claimloom.llm.simhash import near_duplicate_groups
from claimloom.llm.suffix_dedup import remove_duplicate_substrings
from claimloom.llm.token_files import read_token_files, write_token_files
from claimloom.operators.joins import lookup_join
from claimloom.scratch import new_scratch_path
from claimloom.sources.parquet import read_parquet

BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"
EOS_TOKEN_ID = 0


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training split of the labels. The remaining third is held out for evaluation."""
    return read_table(spark, data_dir, "labels").where(~held_out())


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count, and whether the encoding is lossless."""
    encoded = encode_pieces(
        read_table(spark, data_dir), get_tokenizer_path(SENTENCE_PIECE_MODEL)
    )
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "lossless", "ids"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count, and the item with the highest containment."""
    docs = read_table(spark, data_dir)
    matches = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    per_document = matches.groupBy("doc_id").agg(
        F.count_distinct("item_id").alias("n_items"),
        F.max("containment").alias("containment"),
        F.min_by("item_id", F.struct(-F.col("containment"), "item_id")).alias(
            "closest_item"
        ),
    )
    return lookup_join(
        docs.select("doc_id"), per_document, ["doc_id"], nulls_match=True
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "containment",
        "closest_item",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir),
        output_dir,
        get_tokenizer_path(BYTE_PAIR_TOKENIZER),
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text pseudonymized with the session key, and its replacement counts by PII type."""

    def count_replacements(pii_type: str) -> Column:
        return (
            F.size(F.filter("replaced", lambda x: x == pii_type))
            .cast("bigint")
            .alias(f"n_{pii_type}")
        )

    return pseudonyms.pseudonymize(
        read_table(spark, data_dir), pseudonyms.get_session_key(spark)
    ).select(
        "doc_id",
        "text",
        F.size("replaced").cast("bigint").alias("n_replaced"),
        *map(count_replacements, pseudonyms.PII_TYPES),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more sources, and return each document's text and removed line count."""
    return remove_boilerplate(read_table(spark, data_dir)).select(
        "doc_id", "text", "n_lines_removed"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base statistics, whether it is kept, and the learned rule that rejects it, if any."""
    classified = classify_quality(
        read_table(spark, data_dir), read_training_labels(spark, data_dir)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return classified.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejecting_rule"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, and whether it was held out of training."""
    docs = read_table(spark, data_dir)
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100 or more bytes, and return per-document counts and a digest of the result."""
    return remove_duplicate_substrings(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    groups = near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))
