"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.names import columns, check_reserved_columns
from claimloom.operators.joins import broadcast_if_few_rows, lookup_join, skew_join
from claimloom.scratch import materialize


class _MergeStep(NamedTuple):
    """One contraction iteration: a mapping from ``old`` to new ``_label``, and an upper bound on its row count."""

    labels: DataFrame
    most_rows: int


def connected_components(
    memberships: DataFrame, node_cols: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Return each distinct node with a ``component`` ID shared by all nodes connected to it.

    Nodes are linked when they have rows with equal ``group_cols``. Group keys containing a null create no edges.

    Each group is modeled as a star around one of its members, so its edge count is linear in its size rather
    than quadratic. Each iteration then merges nodes with their neighbors, shrinking the graph by a constant
    factor, so even a long chain needs only a logarithmic number of progressively smaller iterations.
    """
    check_reserved_columns([*node_cols, *group_cols], ["component", "_label", "_hub"])
    distinct_nodes = memberships.select(*columns(node_cols)).distinct()
    nodes = materialize(
        distinct_nodes.withColumn("_label", F.monotonically_increasing_id())
    )
    members = skew_join(memberships, nodes, node_cols, nulls_match=True).select(
        *columns(group_cols), "_label"
    )
    hubs = members.groupBy(*columns(group_cols)).agg(F.min("_label").alias("_hub"))
    edges = _normalize_edges(
        skew_join(members, hubs, group_cols).select("_label", "_hub")
    )

    merges = []
    while n_edges := edges.count():
        merges.append(
            _MergeStep(
                _find_min_neighbors(edges, reorder=len(merges) % 2 == 0),
                most_rows=2 * n_edges,
            )
        )
        edges = _normalize_edges(_relabel_edges(edges, merges[-1]))
    return _resolve_labels(nodes, merges).select(*columns(node_cols), "component")


def _normalize_edges(pairs: DataFrame) -> DataFrame:
    """Materialize label pairs as edges with ``a`` < ``b``, removing self-loops and duplicates."""
    edges = pairs.select(
        F.least(*pairs.columns).alias("a"), F.greatest(*pairs.columns).alias("b")
    )
    return materialize(edges.where(F.col("a") != F.col("b")).distinct())


def _find_min_neighbors(edges: DataFrame, reorder: bool) -> DataFrame:
    """Map each ``old`` label to the minimum of itself and its neighbors, hashing labels first if ``reorder`` is set.

    The hash is one-to-one on 64-bit integers, so only connected nodes can end up with the same label. Reordering
    shortens chains; reusing the order for a second iteration merges a hub with all its remaining neighbors.
    """
    min_label = F.least(F.xxhash64("a"), F.xxhash64("b")) if reorder else F.col("a")
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("old"), min_label.alias("_label")
    )
    return endpoints.groupBy("old").agg(F.min("_label").alias("_label"))


def _relabel_edges(edges: DataFrame, merge: _MergeStep) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges,
            broadcast_if_few_rows(
                merge.labels.toDF(endpoint, f"new_{endpoint}"), merge.most_rows
            ),
            [endpoint],
        )
    return edges.select("new_a", "new_b")


def _resolve_labels(df: DataFrame, merges: Sequence[_MergeStep]) -> DataFrame:
    """Resolve ``_label`` through the merge steps. A component ID is the final label and the step that produced it."""
    default_component = F.struct(
        F.lit(len(merges)).alias("passes_left"), F.col("_label").alias("label")
    )
    if not merges:
        return df.withColumn("component", default_component)
    resolved = _resolve_labels(merges[0].labels, merges[1:]).select(
        F.col("old").alias("_label"), "component"
    )
    joined = lookup_join(
        df, broadcast_if_few_rows(resolved, merges[0].most_rows), ["_label"]
    )
    return joined.withColumn("component", F.coalesce("component", default_component))
