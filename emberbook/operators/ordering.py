"""Ordered window computations that scale to skewed groups.

A regular window sends each group to a single task, which fails when one group holds a third of
a large table. Here rows are range-partitioned into slices, so a large group spans many tasks.
Windows run within each slice, and a one-row summary carries state from one slice to the next.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from emberbook.operators.joins import join_null_safe
from emberbook.workspace import materialize

_SLICE = "_slice"
_WHOLE_TABLE = "_whole_table"


@dataclass(frozen=True)
class SlicedRows:
    """Rows range-partitioned into slices by ``group``, then ``order``."""

    sliced: DataFrame
    group: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, group: Sequence[str], order: Sequence[str]
    ) -> SlicedRows:
        """Range-partition ``df``. ``order`` must have no ties; an empty ``group`` means all rows."""
        if not group:
            df = df.withColumn(_WHOLE_TABLE, lit(True))
            group = [_WHOLE_TABLE]
        partitioned = df.repartitionByRange(*group, *order)
        # Range boundaries are sampled, so materialize the result to keep the slices stable.
        return cls(
            materialize(partitioned.withColumn(_SLICE, spark_partition_id())),
            group,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE, _WHOLE_TABLE)

    def where(self, condition: Column) -> SlicedRows:
        return replace(self, sliced=self.sliced.where(condition))

    def scan(
        self,
        *,
        running: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        first: Mapping[str, Column] | None = None,
    ) -> SlicedRows:
        """Add named columns for running sums, lagged values and first values within each group."""
        running = running or {}
        previous = previous or {}
        first = first or {}
        # Safe to broadcast: at most one row per slice, as only its first group can start earlier.
        carry_df = broadcast(self._carry_over(running, previous, first))
        joined = join_null_safe(self.sliced, carry_df, [*self.group, _SLICE], "left")

        slice_window = Window.partitionBy(*self.group, _SLICE).orderBy(*self.order)
        cumulative_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        carry = col("_carry")
        new_columns = {}
        for name, value in running.items():
            new_columns[name] = F.sum(value).over(cumulative_window) + coalesce(
                carry[name], lit(0)
            )
        for name, value in previous.items():
            is_first_row = row_number().over(slice_window) == 1
            new_columns[name] = when(is_first_row, carry[name]).otherwise(
                lag(value).over(slice_window)
            )
        for name, value in first.items():
            new_columns[name] = when(
                carry.isNull(), F.first(value).over(cumulative_window)
            ).otherwise(carry[name])
        return replace(self, sliced=joined.withColumns(new_columns).drop("_carry"))

    def _carry_over(
        self,
        running: Mapping[str, Column],
        previous: Mapping[str, Column],
        first: Mapping[str, Column],
    ) -> DataFrame:
        sort_key = struct(*self.order)
        summaries = self.sliced.groupBy(*self.group, _SLICE).agg(
            *(F.sum(value).alias(name) for name, value in running.items()),
            *(max_by(value, sort_key).alias(name) for name, value in previous.items()),
            *(min_by(value, sort_key).alias(name) for name, value in first.items()),
        )
        group_window = Window.partitionBy(*self.group).orderBy(_SLICE)
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        carry = struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in running),
            *(lag(name).over(group_window).alias(name) for name in previous),
            *(F.first(name).over(preceding_window).alias(name) for name in first),
        )
        has_previous_slice = row_number().over(group_window) > 1
        return summaries.select(
            *self.group, _SLICE, when(has_previous_slice, carry).alias("_carry")
        ).where(col("_carry").isNotNull())
