"""Window functions for groups that are too large for one task.

A standard window sorts each group in a single task. Here the table is range-partitioned on its key and
ordering columns, which splits a large group into consecutive *runs* and leaves small groups intact. The
window is evaluated within each run, and a small lookup table carries state from one run to the next.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimloom.functions.names import column, columns, check_reserved_columns
from claimloom.operators.joins import lookup_join
from claimloom.scratch import materialize

_RUN_COL = "_run"
_CARRY_COL = "_carry"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order`` within each group. Create with :meth:`of`."""

    runs: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition ``df`` into runs. Nulls sort first, and rows that tie on ``order`` stay in the same run.

        Range boundaries are sampled, so the runs are checkpointed: all downstream steps and task
        retries must see the same boundaries.
        """
        check_reserved_columns(df.columns, [_RUN_COL, _CARRY_COL])
        partitioned = df.repartitionByRange(*columns([*keys, *order]))
        return cls(
            materialize(partitioned.withColumn(_RUN_COL, F.spark_partition_id())),
            keys,
            order,
        )

    def rows(self) -> DataFrame:
        """Return the underlying DataFrame, including any columns added so far."""
        return self.runs.drop(_RUN_COL)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows by ``condition``. Run boundaries remain valid."""
        return replace(self, runs=self.runs.where(condition))

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the last non-null ``value`` from the group's preceding rows."""
        return self._with_nearest(name, value, ascending=True)

    def with_next(self, name: str, value: Column) -> "OrderedGroups":
        """Add the first non-null ``value`` from the group's following rows."""
        return self._with_nearest(name, value, ascending=False)

    def with_sum_before(self, name: str, value: Column) -> "OrderedGroups":
        """Add the running sum of ``value`` over the group's preceding rows, which is 0 for the first row."""
        within_run, across_runs = self._windows(ascending=True)
        runs = self._with_carry(F.sum(value), F.sum(_CARRY_COL).over(across_runs))
        running_sum = F.coalesce(F.sum(value).over(within_run), F.lit(0)) + F.coalesce(
            _CARRY_COL, F.lit(0)
        )
        return replace(self, runs=runs.withColumn(name, running_sum).drop(_CARRY_COL))

    def _with_nearest(
        self, name: str, value: Column, ascending: bool
    ) -> "OrderedGroups":
        within_run, across_runs = self._windows(ascending)
        sort_key = F.when(value.isNotNull(), F.struct(*columns(self.order)))
        boundary_value = (
            F.max_by(value, sort_key) if ascending else F.min_by(value, sort_key)
        )
        runs = self._with_carry(
            boundary_value, F.last(_CARRY_COL, ignorenulls=True).over(across_runs)
        )
        nearest = F.coalesce(
            F.last(value, ignorenulls=True).over(within_run), _CARRY_COL
        )
        return replace(self, runs=runs.withColumn(name, nearest).drop(_CARRY_COL))

    def _windows(self, ascending: bool) -> tuple[WindowSpec, WindowSpec]:
        """Return windows over the preceding rows in a run and the preceding runs in a group, in the given direction."""

        def build_preceding_window(
            partition_cols: Sequence[str], order_cols: Sequence[str]
        ) -> WindowSpec:
            sort_exprs = [
                column(name).asc() if ascending else column(name).desc()
                for name in order_cols
            ]
            window = Window.partitionBy(*columns(partition_cols)).orderBy(*sort_exprs)
            return window.rowsBetween(Window.unboundedPreceding, -1)

        return build_preceding_window(
            [*self.keys, _RUN_COL], self.order
        ), build_preceding_window(self.keys, [_RUN_COL])

    def _with_carry(self, run_agg: Column, carry_expr: Column) -> DataFrame:
        """Join each row to the state carried over from the preceding runs of its group."""
        run_keys = [*self.keys, _RUN_COL]
        run_states = self.runs.groupBy(*columns(run_keys)).agg(
            run_agg.alias(_CARRY_COL)
        )
        carry_states = run_states.withColumn(_CARRY_COL, carry_expr).where(
            F.col(_CARRY_COL).isNotNull()
        )
        # Safe to broadcast: a range boundary splits at most one group, so there are fewer rows than shuffle partitions.
        return lookup_join(
            self.runs, F.broadcast(carry_states), run_keys, nulls_match=True
        )
