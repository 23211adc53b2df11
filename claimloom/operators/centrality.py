"""Centrality measures for a graph in which edge weight is the number of groups two nodes share.

A group of n nodes implies n² edges, so only small groups are expanded into an edge list. Large groups
remain membership lists and are handled exactly using per-group aggregates.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.names import column
from claimloom.functions.numbers import sum_where
from claimloom.operators.columns import union_by_name
from claimloom.operators.joins import (
    broadcast_if_few_rows,
    lookup_join,
    skew_join,
    anti_join,
)
from claimloom.operators.keys import key_counts
from claimloom.scratch import materialize

SMALL_GROUP_THRESHOLD = 16


@dataclass(frozen=True)
class SharedGroupGraph:
    """Graph of nodes linked by shared groups. Create with :meth:`of`; results identify nodes in the ``node`` column."""

    members: DataFrame
    edges: DataFrame
    large_members: DataFrame
    n_large_groups: int

    @classmethod
    def of(
        cls,
        memberships: DataFrame,
        node_col: str,
        group_col: str,
        max_small_group_size: int = SMALL_GROUP_THRESHOLD,
    ) -> "SharedGroupGraph":
        """Build the graph from a membership table, ignoring duplicates and rows with a null node or group."""
        pairs = (
            memberships.select(
                column(node_col).alias("node"), column(group_col).alias("group")
            )
            .dropna()
            .distinct()
        )
        members = materialize(
            skew_join(pairs, key_counts(pairs, ["group"], "size"), ["group"])
        )
        small_members = members.where(
            F.col("size").between(2, max_small_group_size)
        ).select("group", "node")
        links = small_members.join(small_members.toDF("group", "other"), "group").where(
            F.col("node") != F.col("other")
        )
        large_members = members.where(F.col("size") > max_small_group_size).select(
            "group", "node"
        )
        edges = materialize(key_counts(links, ["node", "other"], "weight"))
        return cls(
            members,
            edges,
            large_members,
            large_members.select("group").distinct().count(),
        )

    def degrees(self) -> DataFrame:
        """Return each node with ``n_neighbors``, the number of other nodes it shares at least one group with."""
        edges = self.edges
        counts = [self.members.select("node")]
        if self.n_large_groups:
            # Nodes in the same set of large groups share a signature ("kind") and the same large-group neighbors.
            signature = F.struct(
                *[F.bit_xor(F.xxhash64(F.lit(seed), "group")) for seed in (1, 2)]
            )
            kinds = self.large_members.groupBy("node").agg(signature.alias("kind"))
            group_kinds = (
                skew_join(self.large_members, kinds, ["node"])
                .select("group", "kind")
                .distinct()
            )
            kind_pairs = (
                skew_join(
                    group_kinds, group_kinds.toDF("group", "other_kind"), ["group"]
                )
                .drop("group")
                .distinct()
            )
            sizes = key_counts(kinds, ["kind"]).toDF("other_kind", "size")
            kind_degrees = (
                skew_join(kind_pairs, sizes, ["other_kind"])
                .groupBy("kind")
                .agg((F.sum("size") - 1).alias("n"))
            )
            counts.append(skew_join(kinds, kind_degrees, ["kind"]).select("node", "n"))

            edges = lookup_join(
                lookup_join(edges, kinds, ["node"]),
                kinds.toDF("other", "other_kind"),
                ["other"],
            )
            edges = anti_join(edges, kind_pairs, ["kind", "other_kind"])
        counts.append(edges.select("node", F.lit(1).alias("n")))
        return (
            union_by_name(*counts)
            .groupBy("node")
            .agg(sum_where("n").alias("n_neighbors"))
        )

    def page_rank(
        self, damping: float = 0.85, tolerance: float = 1e-9, max_iterations: int = 200
    ) -> DataFrame:
        """Compute each node's weighted PageRank ``score``. Isolated nodes redistribute their score uniformly.

        Scores are proportional to ``strength * y``, where ``strength`` is a node's total edge weight and
        ``strength * y - damping * (weighted sum of y over its neighbors) = 1``. This system is symmetric
        positive definite, so the conjugate gradient method solves it in far fewer iterations than power
        iteration. The maximum residual bounds the relative error of every node's ``y``.
        """
        strength, y, residual, direction, image = map(
            F.col, ("strength", "y", "residual", "direction", "image")
        )
        nodes = self.members.groupBy("node").agg(
            F.greatest(F.sum(F.col("size") - 1), F.lit(1)).alias("strength")
        )
        state = nodes.withColumns(
            {"y": F.lit(0.0), "residual": F.lit(1.0), "direction": 1 / strength}
        )
        n_nodes = nodes.count()

        for _ in range(max_iterations):
            state = materialize(self._with_image(state, n_nodes, damping))
            stats = state.agg(
                F.max(F.abs(residual)).alias("error"),
                F.sum(strength * y).alias("mass"),
                F.sum(direction * image).alias("curvature"),
                F.sum(residual * residual / strength).alias("rr"),
                F.sum(residual * image / strength).alias("ri"),
                F.sum(image * image / strength).alias("ii"),
            ).first()
            if n_nodes == 0 or stats.error <= tolerance:
                return state.select("node", (strength * y / stats.mass).alias("score"))
            alpha = stats.rr / stats.curvature
            beta = (
                max(0.0, stats.rr - 2 * alpha * stats.ri + alpha**2 * stats.ii)
                / stats.rr
            )
            state = state.withColumns(
                {"y": y + alpha * direction, "residual": residual - alpha * image}
            )
            state = state.withColumn(
                "direction", residual / strength + beta * direction
            )
        raise RuntimeError(
            f"PageRank did not reach a tolerance of {tolerance} in {max_iterations} passes"
        )

    def _with_image(self, state: DataFrame, n_nodes: int, damping: float) -> DataFrame:
        """Add ``image``, the product of the PageRank system matrix and the ``direction`` vector."""
        values = broadcast_if_few_rows(
            state.select("node", F.col("direction").alias("value")), n_nodes
        )
        edge_inflows = skew_join(self.edges, values, ["node"]).withColumn(
            "inflow", F.col("weight") * F.col("value")
        )
        inflows = [edge_inflows.select(F.col("other").alias("node"), "inflow")]
        if self.n_large_groups:
            member_values = skew_join(self.large_members, values, ["node"])
            group_totals = broadcast_if_few_rows(
                member_values.groupBy("group").agg(F.sum("value").alias("pool")),
                self.n_large_groups,
            )
            with_totals = skew_join(member_values, group_totals, ["group"])
            inflows.append(
                with_totals.select(
                    "node", (F.col("pool") - F.col("value")).alias("inflow")
                )
            )
        state_aggs = [
            F.max(name).alias(name)
            for name in ("strength", "y", "residual", "direction")
        ]
        per_node = (
            union_by_name(state, *inflows)
            .groupBy("node")
            .agg(*state_aggs, sum_where("inflow").alias("inflow"))
        )
        image = F.col("strength") * F.col("direction") - damping * F.col("inflow")
        return per_node.withColumn("image", image).drop("inflow")
