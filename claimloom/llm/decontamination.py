"""Detect documents that contain benchmark items, to keep evaluation data out of the training set."""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.batches import (
    SLICE_BYTES,
    get_bytes_and_offsets,
    configure_workers,
    iter_slices,
)
from claimloom.llm.containment import ContainmentIndex
from claimloom.llm.corpus import texts, text_or_empty
from claimloom.operators.columns import union_by_name
from claimloom.operators.joins import materialize_distinct_keys, skew_join
from claimloom.operators.ordered import OrderedGroups
from claimloom.scratch import materialize_to_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_BYTES = 32 << 20
_CONTAMINATION_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "item_id", "n_shared", "n_shingles"], pa.int64())
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose shingle containment is at least ``threshold``.

    ``benchmark`` must have an integer ``item_id`` column and a ``text`` column. ``containment`` is ``n_shared``
    divided by ``n_shingles``, the item's distinct shingle count. It is computed exactly on the full texts, ignoring
    case and punctuation, so there are no false negatives.

    The benchmark is indexed in blocks of ``block_bytes`` of text to bound the broadcast size. The corpus is scanned
    once per block and is never shuffled.

    On either side, a text that is null or has fewer than ``shingle_words`` words has no shingles and never matches.
    Benchmark items are deduplicated, duplicate documents produce duplicate pairs, and null ids are returned as null.
    Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    configure_workers(docs.sparkSession)
    schema = ", ".join(f"{name} long" for name in _CONTAMINATION_SCHEMA.names)
    match_dfs = []
    for block in _iter_benchmark_blocks(benchmark, block_bytes):
        index = ContainmentIndex(block["text"].to_pylist(), shingle_words, threshold)
        search_fn = partial(
            _search_batches, index=index, item_ids=block["item_id"].to_pylist()
        )
        match_dfs.append(
            materialize_to_table(texts(docs).mapInArrow(search_fn, schema), "leaks")
        )
    return union_by_name(*match_dfs).withColumn(
        "containment", F.col("n_shared") / F.col("n_shingles")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop the rows whose id is reported by :func:`find_contamination` and return the rest unchanged.

    The anti join is null-safe, so rows with a null id are either all kept or all dropped.
    """
    flagged_ids = materialize_distinct_keys(
        find_contamination(docs, benchmark, shingle_words, threshold), ["doc_id"]
    )
    keyed_docs = docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row"))
    return skew_join(
        keyed_docs, flagged_ids, ["doc_id"], "anti", nulls_match=True
    ).select("row.*")


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the deduplicated benchmark items in blocks. A block exceeds ``block_bytes`` by at most its last item."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).distinct()
    ordered = OrderedGroups.of(
        items.withColumn("table", F.lit(0)), ["table"], ["item_id", "text"]
    )
    ordered = ordered.with_sum_before("offset", F.octet_length("text") + 8).rows()
    blocks = materialize_to_table(
        ordered.select(
            "item_id", "text", F.floor(F.col("offset") / block_bytes).alias("block")
        ),
        "items",
    )
    for block_id in range((blocks.agg(F.max("block")).first()[0] or 0) + 1):
        yield blocks.where(F.col("block") == block_id).toArrow()


def _search_batches(
    batches: Iterator[pa.RecordBatch],
    index: ContainmentIndex,
    item_ids: Sequence[int | None],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(
            get_bytes_and_offsets(batch["text"])[1], SLICE_BYTES
        ):
            doc_ids = batch["doc_id"][row_slice].to_pylist()
            matches = [
                (
                    doc_ids[match.text_no],
                    item_ids[match.item_no],
                    match.n_shared,
                    match.n_shingles,
                )
                for match in index.search(batch["text"][row_slice].to_pylist())
            ]
            if matches:
                yield pa.record_batch(list(zip(*matches)), schema=_CONTAMINATION_SCHEMA)
