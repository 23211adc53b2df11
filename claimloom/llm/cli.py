"""Command-line interface for running the corpus operators on Parquet tables."""

from pyspark.sql import DataFrame

from claimloom.commands import CommandLine
from claimloom.llm import (
    decontamination,
    line_dedup,
    pseudonyms,
    quality,
    secret_scan,
    sentence_pieces,
    simhash,
    suffix_dedup,
    token_files,
    toxicity,
    trigrams,
)
from claimloom.sources.parquet import read_parquet

PROGRAM = CommandLine(
    "claimloom.llm", "Prepare a text corpus for language-model training."
)
command, main = PROGRAM.command, PROGRAM.run


@command
def index_trigrams(spark, documents) -> DataFrame:
    """Build the trigram index that find-secrets can reuse."""
    return trigrams.build_trigram_index(
        read_parquet(spark, documents)
    ).sortWithinPartitions("trigram")


@command
def find_secrets(spark, documents, *, index=None) -> DataFrame:
    """Scan documents for passwords, keys and tokens, and report their locations."""
    return secret_scan.find_secrets(
        read_parquet(spark, documents), index=index and read_parquet(spark, index)
    )


@command
def pseudonymize(spark, documents, *, reveal=False) -> DataFrame:
    """Pseudonymize PII, or restore it with --reveal, using the key in spark.claimloom.pseudonyms.secret."""
    secret_key = spark.conf.get(pseudonyms.SECRET_CONFIG_KEY, None)
    if not secret_key:
        raise ValueError(f"set {pseudonyms.SECRET_CONFIG_KEY}")
    return (pseudonyms.reveal if reveal else pseudonyms.pseudonymize)(
        read_parquet(spark, documents), secret_key
    )


@command
def judge_quality(
    spark, documents, labels, *, max_examples=quality.MAX_EXAMPLES
) -> DataFrame:
    """Learn quality rules from labeled documents and report each document's statistics and classification."""
    return quality.classify_quality(
        read_parquet(spark, documents), read_parquet(spark, labels), max_examples
    )


@command
def drop_toxic(spark, documents, labels, *, threshold=toxicity.THRESHOLD) -> DataFrame:
    """Train a toxicity classifier on the labeled documents and drop the documents it classifies as toxic."""
    docs_df = read_parquet(spark, documents)
    return toxicity.drop_toxic(
        docs_df,
        toxicity.train_toxicity_model(docs_df, read_parquet(spark, labels)),
        threshold,
    )


@command
def remove_boilerplate(
    spark, documents, *, min_sites=line_dedup.MIN_SITES, keep_first=False
) -> DataFrame:
    """Remove boilerplate lines that appear across many sources."""
    return line_dedup.remove_boilerplate(
        read_parquet(spark, documents), min_sites, keep_first=keep_first
    )


@command
def remove_repeats(spark, documents, *, window=suffix_dedup.WINDOW) -> DataFrame:
    """Remove duplicate substrings of at least --window bytes, keeping the first occurrence in the corpus."""
    return suffix_dedup.remove_duplicate_substrings(
        read_parquet(spark, documents), window
    )


@command
def drop_near_duplicates(spark, documents, *, radius=simhash.RADIUS) -> DataFrame:
    """Deduplicate documents by SimHash fingerprint, keeping one per near-duplicate cluster."""
    return simhash.drop_near_duplicates(read_parquet(spark, documents), radius=radius)


@command
def drop_contaminated(
    spark, documents, benchmark, *, threshold=decontamination.THRESHOLD
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    docs_df = read_parquet(spark, documents)
    benchmark_df = read_parquet(spark, benchmark)
    return decontamination.drop_contaminated(docs_df, benchmark_df, threshold=threshold)


@command
def encode(spark, documents, model) -> DataFrame:
    """Add SentencePiece token IDs to the documents."""
    return sentence_pieces.encode_pieces(read_parquet(spark, documents), model)


@command
def decode(spark, encoded, model) -> DataFrame:
    """Decode SentencePiece token IDs to text."""
    return sentence_pieces.decode_pieces(read_parquet(spark, encoded), model)


@command
def write_tokens(spark, documents, tokenizer, folder, *, end_id=0) -> None:
    """Write the corpus as binary token files that support random access."""
    token_files.write_token_files(
        read_parquet(spark, documents), folder, tokenizer, end_id
    )
