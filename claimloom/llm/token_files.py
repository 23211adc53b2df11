"""Store a tokenized corpus as one sequence of token ids in binary shards, with random access by position.

The output folder contains shard files (see :mod:`~claimloom.llm.shards`) and a Parquet ``manifest`` that lists them in
order. Each task attempt writes uniquely named files, and Spark commits the manifest rows of only one attempt per task.
Orphaned files from a lost executor are therefore never read, and the output is valid once the manifest is committed.
"""

import os
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.batches import (
    BATCH_BYTES,
    get_bytes_and_offsets,
    lengths_to_offsets,
    configure_workers,
    runs,
    iter_slices,
)
from claimloom.llm.byte_pairs import TextEncoder
from claimloom.llm.corpus import texts
from claimloom.llm.shards import open_shard, write_shard
from claimloom.llm.worker_state import cache_per_worker
from claimloom.operators.joins import skew_join
from claimloom.operators.ordered import OrderedGroups
from claimloom.scratch import materialize_to_table
from claimloom.session import get_shuffle_partitions
from claimloom.sources.parquet import read_completed_output

SHARD_TOKENS = 1 << 21
_STRIPE_BITS = 21
_TOKENS_PER_BATCH = 1 << 19


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new ``folder`` in ascending ``doc_id`` order.

    ``tokenizer_path`` points to a ``tokenizers`` library file. Texts are range-partitioned by id in a single shuffle,
    and each task starts a new shard once the current one reaches ``shard_tokens`` tokens. Executors must be able to
    access the folder through both Spark and ``pyarrow.fs``. Raises if the folder already contains a manifest.

    Texts are never truncated, and a null or empty text is encoded as just ``end_id``. Rows are not deduplicated.
    Rows with the same id are ordered by a hash of their text, and null ids sort last. Empty input produces an empty
    manifest. Other columns are ignored.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError(f"not a token id: {end_id}")
    configure_workers(docs.sparkSession)
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        texts(docs).repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )
    acquire_encoder = cache_per_worker(
        partial(_get_worker_encoder, Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def encode(batch: pa.Array) -> pa.ListArray:
        with acquire_encoder() as encoder:
            return encoder.encode(batch)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, shard in enumerate(
            _batch_into_shards(batches, encode, shard_tokens)
        ):
            file_name = f"{uuid.uuid4().hex}.dac"
            ids = shard["ids"]
            lengths = ids.value_lengths().to_numpy()
            ids_with_eos = np.insert(
                ids.flatten().to_numpy().view(np.uint32), lengths.cumsum(), end_id
            )
            write_shard(
                f"{folder}/shards/{file_name}",
                shard["doc_id"],
                lengths + 1,
                ids_with_eos,
            )
            entry = {
                "task": shard["task"][0].as_py(),
                "number": shard_index,
                "file": file_name,
                "n_tokens": len(ids_with_eos),
            }
            yield pa.RecordBatch.from_pylist([entry])

    entries = sorted_docs.withColumn("task", F.spark_partition_id()).mapInArrow(
        write_shards, "task long, number long, file string, n_tokens long"
    )
    written_shards = materialize_to_table(entries, "shards").withColumn(
        "corpus", F.lit(0)
    )
    ordered_shards = OrderedGroups.of(written_shards, ["corpus"], ["task", "number"])
    manifest = ordered_shards.with_sum_before("start", F.col("n_tokens")).rows()
    manifest.select("file", "start", "n_tokens").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (its first token's position), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values, including the end id, readable with ``numpy.frombuffer``.
    """

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_shard(f"{folder}/shards/{entry['file']}") as shard:
                (doc_ids, lengths), ids = (
                    shard.documents(),
                    shard.tokens.decode().astype("<u4", copy=False),
                )
            offsets = lengths_to_offsets(lengths)
            for rows in iter_slices(offsets, _TOKENS_PER_BATCH):
                starts, ends = offsets[rows], offsets[1:][rows]
                packed_ids = pa.array(
                    [ids[start:end].tobytes() for start, end in zip(starts, ends)],
                    pa.binary(),
                )
                columns = {
                    "doc_id": doc_ids[rows],
                    "start": entry["start"] + starts,
                    "n_tokens": ends - starts,
                }
                yield pa.record_batch({**columns, "ids": packed_ids})

    configure_workers(spark)
    entries = read_completed_output(spark, f"{folder}/manifest").repartition(
        get_shuffle_partitions(spark), "start"
    )
    return entries.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the ``token_id`` at each ``position``, decoding only those tokens. Out-of-range positions are dropped."""

    def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in runs(batch["start"].to_numpy()):
                requested_positions, entry = (
                    batch["position"][rows],
                    batch[rows][:1].to_pylist()[0],
                )
                with open_shard(f"{folder}/shards/{entry['file']}") as shard:
                    token_ids = [
                        shard.tokens[position - entry["start"]]
                        for position in requested_positions.to_pylist()
                    ]
                yield pa.record_batch(
                    {"position": requested_positions, "token_id": token_ids}
                )

    configure_workers(positions.sparkSession)
    position = F.col("position").cast("bigint")
    last_position = F.col("start") + F.col("n_tokens") - 1
    stripes = F.sequence(
        F.shiftright("start", _STRIPE_BITS), F.shiftright(last_position, _STRIPE_BITS)
    )
    files = read_completed_output(
        positions.sparkSession, f"{folder}/manifest"
    ).withColumn("stripe", F.explode(stripes))
    lookups = positions.select(
        position, F.shiftright(position, _STRIPE_BITS).alias("stripe")
    )
    matched = skew_join(lookups, files, ["stripe"]).where(
        position.between(F.col("start"), last_position)
    )
    return matched.sortWithinPartitions("position").mapInArrow(
        fetch_tokens, "position long, token_id long"
    )


def _batch_into_shards(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[pa.Array], pa.ListArray],
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    buffer, n_tokens = [], 0
    for batch in batches:
        for rows in iter_slices(
            get_bytes_and_offsets(batch["text"])[1], min(BATCH_BYTES, 2 * shard_tokens)
        ):
            ids = encode(batch["text"][rows])
            buffer.append(batch[rows].drop_columns("text").append_column("ids", ids))
            n_tokens += len(ids.values) + len(ids)
            if n_tokens >= shard_tokens:
                shard = pa.concat_batches(buffer)
                buffer = []
                n_tokens = 0
                yield shard
    if buffer:
        yield pa.concat_batches(buffer)


def _get_worker_encoder(definition: str) -> TextEncoder:
    # Disable tokenizer parallelism by default because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)
