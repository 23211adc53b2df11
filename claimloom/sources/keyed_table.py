"""A merge-on-read Parquet table that supports upserts without full rewrites.

Each partition is a stack of *layers*: a base layer with its initial rows, plus one delta layer for each upsert that
touched it. Reads merge the base layer with the deltas. When a partition has too many layers, those of similar size
are compacted into one, so a row is rewritten a logarithmic number of times and an unchanged partition is never
rewritten. Each batch is committed by writing a small manifest of its layers last, so a failed write leaves the table
unchanged. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.functions.names import column, columns, check_reserved_columns
from claimloom.functions.times import utc_date
from claimloom.operators.columns import union_by_name
from claimloom.operators.joins import (
    broadcast_if_small,
    materialize_distinct_keys,
    lookup_join,
    semi_join,
    estimate_size_bytes,
)
from claimloom.session import get_shuffle_partitions
from claimloom.sources.folders import exists, get_partition_sizes, read_text, write_text
from claimloom.sources.parquet import read_completed_output, write_parquet

_BATCH_COLUMN = "_batch"
_TOMBSTONE_COLUMN = "_removed"
# A layer is compacted with all newer layers once their total size reaches this fraction of its own.
COMPACTION_RATIO = 0.25


class _Layer(NamedTuple):
    folder: str
    n_bytes: int


@dataclass(frozen=True)
class KeyedTable:
    """A table in which each batch replaces all existing rows with matching ``keys``. Key comparison is null-safe.

    If ``versions`` columns are given, the highest version of a key takes precedence regardless of batch order.
    Tombstones keep their version, so a late-arriving older change cannot restore a deleted key.

    ``partition_by`` lists low-cardinality key columns, such as labels or dates; timestamps are partitioned by UTC date.
    Writes rebalance by partition to avoid small files. Set ``gather`` to False to skip that shuffle.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    versions: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    compact_every: int = 20
    gather: bool = True

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "KeyedTable | None":
        """Open the table at ``path`` with its stored layout, or return None if there is no keyed table there."""
        probe = cls(spark, path, ())
        return (
            cls(spark, path, **probe._manifest(0)["layout"]) if probe.exists() else None
        )

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return exists(self.spark, self._manifest_path(0))

    def create(self, df: DataFrame, note: Mapping | None = None) -> "KeyedTable":
        """Create the table with the rows and schema of ``df``. Does nothing if the table already exists."""
        if not self.exists():
            initial_df = _with_batch_number(_with_tombstone_flag(df, F.lit(False)), 0)
            stacks = {
                partition: [layer]
                for partition, layer in self._write(initial_df, "snapshot-0").items()
            }
            layout = {
                "keys": self.keys,
                "versions": self.versions,
                "partition_by": self.partition_by,
            }
            self._publish(
                0,
                layout=layout,
                schema=initial_df.schema.jsonValue(),
                stacks=stacks,
                note=note or {},
            )
        return self

    def last_batch(self) -> int:
        """Return the latest committed batch number. The initial load is batch 0."""

        def is_manifest_missing(number: int) -> bool:
            return not exists(self.spark, self._manifest_path(number))

        upper_bound = next(
            2**exponent - 1
            for exponent in range(64)
            if is_manifest_missing(2**exponent - 1)
        )
        if not upper_bound:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return bisect_left(range(upper_bound), True, key=is_manifest_missing) - 1

    def note(self) -> dict:
        """Return the latest commit metadata recorded by the writer, such as its source offsets."""
        return self._manifest(self.last_batch())["note"]

    def upsert(
        self, df: DataFrame, removes: Column | None = None, batch: int | None = None
    ) -> None:
        """Replace the stored rows of every key in ``df``. Rows matching ``removes`` are written as tombstones.

        ``batch`` defaults to the next batch number. Repeating the latest number is a no-op, so streaming retries
        are idempotent. If the table does not exist, it is first created empty with the schema of ``df``.
        """
        self.create(df.limit(0))._commit(
            _with_tombstone_flag(df, F.lit(False) if removes is None else removes),
            batch,
        )

    def replace(
        self,
        delete_keys_df: DataFrame,
        df: DataFrame,
        batch: int | None = None,
        note: Mapping | None = None,
    ) -> None:
        """Delete the keys in ``delete_keys_df`` and upsert ``df`` in a single batch."""
        tombstones_df = _with_tombstone_flag(
            delete_keys_df.select(*columns(self.keys)), F.lit(True)
        )
        self.create(df.limit(0))._commit(
            union_by_name(_with_tombstone_flag(df, F.lit(False)), tombstones_df),
            batch,
            note,
        )

    def read(
        self,
        through: int | None = None,
        include_tombstones: bool = False,
        partitions: Callable[..., bool] | None = None,
    ) -> DataFrame:
        """Return the latest snapshot, or the snapshot as of batch ``through``. Later writes do not affect the result.

        ``partitions`` is a pruning predicate called with each partition's values as strings. Files in
        rejected partitions are not accessed.
        """
        manifest = self._manifest(self.last_batch() if through is None else through)
        stacks = [
            stack
            for partition, stack in manifest["stacks"].items()
            if not partitions or partitions(*_parse_partition_values(partition))
        ]
        df = self._merged(stacks, manifest["schema"])
        return (df if include_tombstones else df.where(~F.col(_TOMBSTONE_COLUMN))).drop(
            _BATCH_COLUMN, _TOMBSTONE_COLUMN
        )

    def written_keys(self, after: int, through: int) -> DataFrame:
        """Return the keys upserted or deleted in the batch range ``(after, through]``, including duplicates."""
        layers = [
            layer
            for number in range(after + 1, through + 1)
            for layer in self._manifest(number)["written"]
        ]
        return self._scan(layers, self._manifest(through)["schema"]).select(
            *columns(self.keys)
        )

    def written_rows(self, batch: int) -> DataFrame:
        """Return the rows upserted by ``batch``, which must be 1 or later. Only that batch's layers are read."""
        manifest = self._manifest(batch)
        return (
            self._scan(manifest["written"], manifest["schema"])
            .where(~F.col(_TOMBSTONE_COLUMN))
            .drop(_BATCH_COLUMN, _TOMBSTONE_COLUMN)
        )

    def changes(
        self, after: int, through: int, together: Sequence[str] = ()
    ) -> DataFrame:
        """Return the distinct rows whose count differs between the snapshots at batches ``after`` and ``through``.

        If ``together`` is given, rows are repartitioned by those columns first. Colocating similar rows
        improves shuffle compression.
        """
        affected_keys_df = materialize_distinct_keys(
            self.written_keys(after, through), self.keys
        )
        old_df, new_df = (
            semi_join(self.read(number), affected_keys_df, self.keys, nulls_match=True)
            for number in (after, through)
        )
        signed_df = old_df.withColumn(_BATCH_COLUMN, F.lit(-1)).unionByName(
            new_df.withColumn(_BATCH_COLUMN, F.lit(1))
        )
        if together:
            signed_df = signed_df.repartition(
                get_shuffle_partitions(self.spark), *columns(together)
            )
        net_counts_df = signed_df.groupBy(*columns(old_df.columns)).agg(
            F.sum(_BATCH_COLUMN).alias(_BATCH_COLUMN)
        )
        return net_counts_df.where(F.col(_BATCH_COLUMN) != 0).drop(_BATCH_COLUMN)

    def _commit(
        self, changes_df: DataFrame, batch: int | None, note: Mapping | None = None
    ) -> None:
        last_number = self.last_batch()
        number = last_number + 1 if batch is None else batch
        if not max(last_number, 1) <= number <= last_number + 1:
            raise ValueError(
                f"batch {number} cannot follow batch {last_number} of {self.path}"
            )
        if number == last_number:
            # Evaluate the replayed batch anyway: a streaming query commits its state only when the batch is computed.
            changes_df.write.format("noop").mode("append").save()
            return

        manifest = self._manifest(last_number)
        new_layers = self._write(
            _with_batch_number(changes_df, number), f"batch-{number}"
        )
        stacks = {
            partition: [*manifest["stacks"].get(partition, []), layer]
            for partition, layer in new_layers.items()
        }
        layers_to_compact = {
            partition: layers
            for partition, stack in stacks.items()
            if len(stack) > self.compact_every
            and (layers := _select_layers_to_compact(stack))
        }
        if layers_to_compact:
            compacted_df = self._merged(layers_to_compact.values(), manifest["schema"])
            for partition, layer in self._write(
                compacted_df, f"snapshot-{number}", rebalance=True
            ).items():
                stacks[partition][-len(layers_to_compact[partition]) :] = [layer]
        manifest_updates = {
            "stacks": manifest["stacks"] | stacks,
            "written": [*new_layers.values()],
        }
        self._publish(
            number, **manifest | manifest_updates | {"note": note or manifest["note"]}
        )

    def _write(
        self, df: DataFrame, prefix: str, rebalance: bool = False
    ) -> dict[str, _Layer]:
        """Write ``df`` to a new directory and return the new layer of each non-empty partition."""
        folder = f"{prefix}/{uuid.uuid4().hex}"
        dtypes = dict(df.dtypes)
        partition_columns = {
            f"_{key}": (
                utc_date(column(key)) if dtypes[key] == "timestamp" else column(key)
            )
            for key in self.partition_by
        }
        output_df = df.withColumns(partition_columns)
        if rebalance or (partition_columns and self.gather):
            output_df = output_df.hint("rebalance", *partition_columns)
        write_parquet(output_df, self._under(folder), [*partition_columns])
        sizes = get_partition_sizes(
            self.spark, self._under(folder), depth=len(partition_columns)
        )
        return {
            partition: _Layer(f"{folder}/{partition}", n_bytes)
            for partition, n_bytes in sizes.items()
        }

    def _merged(self, stacks: Iterable[Sequence[_Layer]], schema: dict) -> DataFrame:
        base_df = self._scan([stack[0] for stack in stacks], schema)
        delta_layers = [layer for stack in stacks for layer in stack[1:]]
        if not delta_layers:
            return base_df

        delta_df = self._scan(delta_layers, schema)
        precedence = F.struct(*columns(self.versions), _BATCH_COLUMN)

        def get_latest_versions(df: DataFrame) -> DataFrame:
            return df.groupBy(*columns(self.keys)).agg(
                F.max(precedence).alias("_winner")
            )

        def drop_superseded(
            candidates_df: DataFrame, latest_versions_df: DataFrame
        ) -> DataFrame:
            joined_df = lookup_join(
                candidates_df, latest_versions_df, self.keys, nulls_match=True
            )
            return joined_df.where(
                F.col("_winner").isNull() | (F.col("_winner") == precedence)
            ).drop("_winner")

        if self.versions:
            # A base row can have a higher version than a delta row. The lookup still has at most one row per delta row.
            versioned_base_df = base_df.where(column(self.versions[0]).isNotNull())
            matched_base_df = semi_join(
                versioned_base_df, delta_df, self.keys, nulls_match=True
            )
            n_bytes = estimate_size_bytes(
                delta_df.select(*columns([*self.keys, *self.versions]), _BATCH_COLUMN)
            )
            latest_versions_df = broadcast_if_small(
                get_latest_versions(delta_df.unionByName(matched_base_df)), n_bytes
            )
            return drop_superseded(base_df.unionByName(delta_df), latest_versions_df)
        # Without version columns, rows in the newest layer are never superseded and can skip the join.
        older_layers_df = self._scan(
            [layer for stack in stacks for layer in stack[:-1]], schema
        )
        newest_layer_df = self._scan([stack[-1] for stack in stacks], schema)
        return drop_superseded(
            older_layers_df, get_latest_versions(delta_df)
        ).unionByName(newest_layer_df)

    def _scan(self, layers: Sequence[_Layer], schema: dict) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(schema)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*[self._under(folder) for folder, _ in layers])

    def _publish(self, number: int, **manifest) -> None:
        write_text(self.spark, self._manifest_path(number), json.dumps(manifest))

    def _manifest(self, number: int) -> dict:
        return json.loads(read_text(self.spark, self._manifest_path(number)))

    def _manifest_path(self, number: int) -> str:
        return self._under(f"_manifests/{number}.json")

    def _under(self, relative_path: str) -> str:
        return f"{self.path}/{relative_path}"


def read_current_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows at ``path``, which may be a keyed table or a completed Parquet output."""
    table = KeyedTable.at(spark, path)
    return table.read() if table else read_completed_output(spark, path)


def _select_layers_to_compact(stack: Sequence[_Layer]) -> Sequence[_Layer]:
    """Return the oldest layer that meets the ``COMPACTION_RATIO`` threshold, along with all newer layers."""
    sizes = [n_bytes for _, n_bytes in stack]
    return next(
        (
            stack[i:]
            for i, size in enumerate(sizes[:-1])
            if sum(sizes[i + 1 :]) >= COMPACTION_RATIO * size
        ),
        [],
    )


def _parse_partition_values(partition_path: str) -> list[str]:
    return [unquote(segment.partition("=")[2]) for segment in partition_path.split("/")]


def _with_tombstone_flag(df: DataFrame, removes: Column) -> DataFrame:
    check_reserved_columns(df.columns, [_BATCH_COLUMN, _TOMBSTONE_COLUMN])
    return df.withColumn(_TOMBSTONE_COLUMN, removes.eqNullSafe(True))


def _with_batch_number(df: DataFrame, number: int) -> DataFrame:
    return df.withColumn(_BATCH_COLUMN, F.lit(number).cast("bigint"))
