"""Running aggregates for keys that may have too many rows for a single task.

A regular window sends all rows for a key to one task. Here each key is split into ordered blocks:
the window runs within each block, and its result is merged with pre-aggregated block totals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class RunningAggregate(NamedTuple):
    """An aggregate over all preceding or all following rows, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    direction: Callable[[str], Column] = F.asc

    def over(
        self, value: Column, partition_cols: Sequence[str], order: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(self.direction, order)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum over preceding rows. Acts as ``lag`` for a struct that starts with the sort key."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum over following rows. Acts as ``lead`` for a struct that starts with the sort key."""
    return RunningAggregate(value, F.min, F.least, F.desc)


def count_before(condition: Column) -> RunningAggregate:
    """Count the preceding rows that satisfy ``condition``."""
    return RunningAggregate(
        condition.cast("bigint"), F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    block: Column,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add the running aggregates in ``columns``, partitioned by ``by`` and sorted by ``order``.

    ``block`` must be non-decreasing in that order. ``block`` and ``by`` must be non-null.
    """
    block_keys = [*by, "_block"]
    # Repartition explicitly, or input already partitioned by key alone would not be split by block.
    blocked_df = rows.withColumn("_block", block).repartition(*block_keys)
    block_totals = blocked_df.groupBy(*block_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
    )
    cross_block_totals = block_totals.withColumns(
        {name: agg.over(F.col(name), by, ["_block"]) for name, agg in columns.items()}
    )
    merged_exprs = {
        name: agg.merge(agg.over(agg.value, block_keys, order), F.col(name))
        for name, agg in columns.items()
    }
    return (
        blocked_df.join(cross_block_totals, block_keys)
        .withColumns(merged_exprs)
        .select(*rows.columns, *columns)
    )
