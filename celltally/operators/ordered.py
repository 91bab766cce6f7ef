"""Running sums and lag/lead over window partitions too large for one task.

A standard window sorts all rows of a key in one task. Here each partition is split into slices that
are sorted independently, and one summary row per slice carries the result across slice boundaries.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from celltally.functions.columns import or_zero
from celltally.storage.workspace import materialize

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class SlicedOrder:
    """A sliced window, partitioned by non-null `keys` and sorted ascending by a unique `order`.

    `slice_by` must be non-null and non-decreasing in that order, e.g. a timestamp's hourly bucket.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_by: Column

    def running_sums(self, df: DataFrame, **sources: str) -> DataFrame:
        """Add an inclusive running sum for each `output_name=source_column` argument."""
        preceding_slices = self._across_slices().rowsBetween(*_PRECEDING_FRAME)
        cumulative_window = self._within_slice().rowsBetween(*_CUMULATIVE_FRAME)
        return self._combine(
            df,
            {name: or_zero(source) for name, source in sources.items()},
            summary=F.sum,
            carried=lambda summary: or_zero(F.sum(summary).over(preceding_slices)),
            local=lambda value: F.sum(value).over(cumulative_window),
            merge=operator.add,
        )

    def previous(self, df: DataFrame, name: str, *value_cols: str) -> DataFrame:
        """Add a struct of the previous row's order columns and `value_cols`; null if none."""
        return self._neighbour(df, name, value_cols, F.max, F.lag)

    def following(self, df: DataFrame, name: str, *value_cols: str) -> DataFrame:
        """Add a struct of the next row's order columns and `value_cols`; null if none."""
        return self._neighbour(df, name, value_cols, F.min, F.lead)

    def _neighbour(
        self,
        df: DataFrame,
        name: str,
        value_cols: Sequence[str],
        boundary_fn: Callable,
        offset_fn: Callable,
    ) -> DataFrame:
        return self._combine(
            df,
            {name: F.struct(*self.order, *value_cols)},
            summary=boundary_fn,
            carried=lambda summary: offset_fn(summary).over(self._across_slices()),
            local=lambda row: offset_fn(row).over(self._within_slice()),
            merge=F.coalesce,
        )

    def _combine(
        self,
        df: DataFrame,
        sources: Mapping[str, Column],
        *,
        summary: Callable[[Column], Column],
        carried: Callable[[Column], Column],
        local: Callable[[Column], Column],
        merge: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """For each source, `merge` the `local` result with the carry-over from other slices."""
        slice_key = [*self.keys, "_slice"]
        sliced_df = df.withColumn("_slice", self.slice_by)
        carry_struct = F.struct(*(carried(F.col(name)).alias(name) for name in sources))
        carry_df = (
            sliced_df.groupBy(*slice_key)
            .agg(*(summary(source).alias(name) for name, source in sources.items()))
            .select(*slice_key, carry_struct.alias("_carried"))
        )
        return (
            sliced_df.withColumns(
                {name: local(source) for name, source in sources.items()}
            )
            .join(carry_df, slice_key)
            .withColumns(
                {name: merge(F.col(name), F.col("_carried")[name]) for name in sources}
            )
            .select(*df.columns, *sources)
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")


class GlobalOrder:
    """Running aggregates over a whole DataFrame, ordered by a unique sort key.

    The data is range-partitioned and materialized once to keep partition boundaries stable.
    Methods return columns to select from `rows`. Each collects one integer per partition.
    """

    def __init__(self, df: DataFrame, *order: Column | str):
        partitioned_df = df.repartitionByRange(*order).withColumn(
            "_range", F.spark_partition_id()
        )
        self.rows = materialize(partitioned_df)
        self._window = Window.partitionBy("_range").orderBy(*order)

    def running_sum(self, value: Column) -> tuple[Column, int]:
        """Return the inclusive running sum and grand total of `value`, which must be non-null."""
        carried, total = self._carry(F.sum(value), operator.add)
        local = F.sum(value).over(self._window.rowsBetween(*_CUMULATIVE_FRAME))
        return local + or_zero(carried), total or 0

    def greatest_before(self, value: Column) -> Column:
        """Return the running maximum of `value`, excluding the current row."""
        carried, _ = self._carry(F.max(value), max)
        return F.greatest(
            F.max(value).over(self._window.rowsBetween(*_PRECEDING_FRAME)), carried
        )

    def least_so_far(self, value: Column) -> Column:
        """Return the running minimum of `value`, including the current row."""
        carried, _ = self._carry(F.min(value), min)
        return F.least(
            F.min(value).over(self._window.rowsBetween(*_CUMULATIVE_FRAME)), carried
        )

    def _carry(self, summary: Column, merge: Callable) -> tuple[Column, int | None]:
        """Return the aggregate over each row's preceding partitions, and over all partitions."""

        def merge_non_null(left: int | None, right: int | None) -> int | None:
            if left is None or right is None:
                return right if left is None else left
            return merge(left, right)

        by_range = dict(self.rows.groupBy("_range").agg(summary).collect())
        summaries = (
            by_range.get(index) for index in range(max(by_range, default=0) + 1)
        )
        *prefix_aggs, global_agg = accumulate([None, *summaries], merge_non_null)
        return F.lit(prefix_aggs).cast("array<bigint>")[F.col("_range")], global_agg


def get_top_items_per_group(
    totals: DataFrame, group_cols: Sequence[str], item_col: str, top_n: int
) -> DataFrame:
    """Return each group's `top_n` items by `total_bytes`, with their `place` and group `share`.

    Spark keeps only the top rows of each input partition before shuffling for the ranking.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("total_bytes"), item_col
    )
    ranked = totals.withColumn("place", F.row_number().over(rank_window))
    group_totals = totals.groupBy(*group_cols).agg(
        F.sum("total_bytes").alias("group_bytes")
    )
    share = F.col("total_bytes") / F.col("group_bytes")
    return (
        ranked.filter(F.col("place") <= top_n)
        .join(group_totals, list(group_cols))
        .select(*group_cols, "place", item_col, "total_bytes", share.alias("share"))
    )
