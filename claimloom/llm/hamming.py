"""Cluster 64-bit fingerprints within a Hamming radius using exact tile-by-tile comparison.

A *tile* is a few hundred fingerprints with the same Hamming *weight* (number of set bits). Two tiles are compared with
one vectorized numpy XOR and popcount, and are skipped if their weights differ by more than the radius. That filter
alone would leave nearly half of all pairs, so tiles are built within LSH *buckets*: the bits are split into blocks,
near-duplicate fingerprints differ in at most ``radius`` of them, and fingerprints are bucketed once per combination of
matching blocks (Manku, Jain and Das Sarma, WWW 2007). A skewed bucket is split into more tiles, whose pairs are
distributed across all tasks.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.batches import configure_workers
from claimloom.operators.components import connected_components
from claimloom.operators.joins import lookup_join, materialize_for_join
from claimloom.scratch import materialize

BUCKET_SIZE = 2048
TILE_SIZE = 512
# Once a task has buffered this many edges, it compacts them into star edges and flushes them.
_MAX_BUFFERED_EDGES = 500_000
_TILE_KEY = ["bucket", "weight", "part"]


def hamming_components(
    fingerprints: DataFrame,
    radius: int,
    bucket_size: int = BUCKET_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each ``fingerprint`` that has a neighbor within ``radius`` bits, with its connected ``component``.

    ``fingerprints`` must be materialized and deduplicated. ``bucket_size`` and ``tile_size`` only affect performance.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63")
    configure_workers(fingerprints.sparkSession)
    tile_pairs = build_tile_pairs(fingerprints, radius, bucket_size, tile_size)
    star_edges = tile_pairs.mapInArrow(
        partial(_compare_tiles, radius=radius), "fingerprint long, hub long"
    )
    # A retried task may emit different star edges for the same components, so materialize them before any shuffle.
    return connected_components(materialize(star_edges), ["fingerprint"], ["hub"])


def build_tile_pairs(
    fingerprints: DataFrame, radius: int, bucket_size: int, tile_size: int
) -> DataFrame:
    """Return all candidate tile pairs, including self-pairs, as the array columns ``ours`` and ``theirs``."""
    n_buckets = max(1, math.ceil(fingerprints.count() / bucket_size))
    bucket_exprs = [
        F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), F.lit(n_buckets))
        + mask_idx * n_buckets
        for mask_idx, mask in enumerate(build_lsh_masks(radius, n_buckets))
    ]
    bucketed = fingerprints.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("weight"),
        F.explode(F.array(*bucket_exprs)).alias("bucket"),
    )
    tile_counts = bucketed.groupBy("bucket", "weight").agg(
        F.ceil(F.count("*") / tile_size).alias("n_parts")
    )
    skewed_keys = materialize_for_join(tile_counts.where(F.col("n_parts") > 1))
    n_parts = F.coalesce("n_parts", F.lit(1))
    tiles = materialize(
        lookup_join(bucketed, skewed_keys, ["bucket", "weight"])
        .withColumn("part", F.pmod(F.xxhash64("fingerprint", "bucket"), n_parts))
        .groupBy(*_TILE_KEY)
        .agg(F.collect_list("fingerprint").alias("theirs"))
    )

    weight_probes = tiles.select(
        "bucket",
        F.col("theirs").alias("ours"),
        F.struct("weight", "part").alias("home"),
        F.explode(F.sequence("weight", F.col("weight") + radius)).alias("weight"),
    )
    tile_probes = (
        lookup_join(weight_probes, skewed_keys, ["bucket", "weight"])
        .withColumn("part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
        .where(F.col("home") <= F.struct("weight", "part"))
    )
    return tile_probes.join(tiles.hint("merge"), _TILE_KEY).select("ours", "theirs")


def build_lsh_masks(radius: int, n_buckets: int) -> list[int]:
    """Build signed 64-bit masks such that any two fingerprints within ``radius`` match under at least one of them.

    Each mask selects enough bits to spread the fingerprints across ``n_buckets`` buckets.
    """
    if n_buckets == 1:
        return [0]
    n_blocks = next(
        (
            n
            for n in range(radius + 1, 64)
            if 2 ** (64 // n * (n - radius)) >= n_buckets
        ),
        64,
    )
    blocks = [
        sum(1 << bit for bit in range(start_bit, 64, n_blocks))
        for start_bit in range(n_blocks)
    ]
    masks = map(sum, combinations(blocks, n_blocks - radius))
    return [mask - 2**64 if mask >> 63 else mask for mask in masks]


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    edges, n_edges = [], 0
    for batch in batches:
        for pair in zip(batch["ours"], batch["theirs"]):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in pair)
            rows, columns = np.divmod(
                np.flatnonzero(np.bitwise_count(left[:, None] ^ right) <= radius),
                len(right),
            )
            matches = np.stack([left[rows], right[columns]])
            if (is_distinct := matches[0] != matches[1]).any():
                edges.append(matches[:, is_distinct])
                n_edges += is_distinct.sum()
            if n_edges >= _MAX_BUFFERED_EDGES:
                yield _to_star_edges(np.hstack(edges))
                edges, n_edges = [], 0
    if edges:
        yield _to_star_edges(np.hstack(edges))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Map each fingerprint to the minimum of its component, which preserves connectivity with far fewer edges."""
    nodes, endpoints = np.unique(edges.view(np.int64).ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch([nodes, nodes[parents]], ["fingerprint", "hub"])
