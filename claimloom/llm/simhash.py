"""Near-duplicate document detection with SimHash (Charikar, STOC 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from claimloom.llm.batches import map_text_batches
from claimloom.llm.corpus import with_doc_key
from claimloom.llm.hamming import hamming_components
from claimloom.operators.joins import lookup_join
from claimloom.scratch import materialize, materialize_to_table

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit fingerprint of UTF-8 text: the bits set in more than half of its shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Repeated shingles count once per occurrence. A
    text with fewer than ``shingle_words`` words forms a single shingle, and one with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's ``doc_id``, its :func:`simhash` as ``fingerprint``, and the ``component_id`` of its group.

    Groups are the connected components of fingerprints within Hamming distance ``radius``, each identified by its
    smallest id. No pair is missed. Fingerprints are deduplicated first, so exact duplicates add no comparisons.

    Texts are never truncated. Null and empty texts have fingerprint 0 and are grouped like any other. Every input row
    produces one output row, including duplicates. ``component_id`` is null if every id in the group is null. Other
    columns are ignored.
    """
    fingerprints, representatives = _find_representatives(
        with_doc_key(docs), shingle_words, radius
    )
    return lookup_join(fingerprints, representatives, ["fingerprint"]).select(
        "doc_key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one unmodified row from each of the :func:`near_duplicate_groups`: the one with the smallest id."""
    keyed_docs = with_doc_key(docs)
    _, representatives = _find_representatives(keyed_docs, shingle_words, radius)
    keys_to_keep = representatives.where(F.col("first") == F.col("leader")).select(
        F.col("leader").alias("doc_key")
    )
    # Spark prunes duplicates before this shuffle. An inner join reuses the shuffle; a semi-join would be pushed below it.
    row_number = F.row_number().over(
        Window.partitionBy("doc_key").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    deduplicated = (
        keyed_docs.drop("text")
        .withColumn("copy_no", row_number)
        .where(F.col("copy_no") == 1)
    )
    return deduplicated.join(keys_to_keep.hint("merge"), "doc_key").select("row.*")


def _find_representatives(
    keyed_docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint and, per fingerprint, its smallest key (``first``) and its group's (``leader``)."""
    fingerprint = map_text_batches(
        keyed_docs.sparkSession,
        F.col("text"),
        partial(_compute_fingerprints, width=shingle_words),
        "bigint",
    )
    fingerprints = materialize_to_table(
        keyed_docs.select("doc_key", fingerprint.alias("fingerprint")), "fingerprints"
    )
    distinct = materialize_to_table(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_key").alias("first")),
        "distinct-fingerprints",
    )
    components = materialize(
        lookup_join(
            hamming_components(distinct.select("fingerprint"), radius),
            distinct,
            ["fingerprint"],
        )
    )
    min_keys = components.groupBy("component").agg(F.min("first").alias("leader"))
    representatives = lookup_join(components, min_keys, ["component"]).select(
        "fingerprint", "leader"
    )
    return fingerprints, lookup_join(
        distinct, representatives, ["fingerprint"]
    ).withColumn("leader", F.coalesce("leader", "first"))


def _compute_fingerprints(batch: pa.Array, width: int) -> pa.Array:
    return pa.array(
        [simhash(text, width) for text in batch.cast(pa.binary()).to_pylist()],
        pa.int64(),
    )
