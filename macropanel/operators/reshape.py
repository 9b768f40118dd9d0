"""Operators to pivot, union and replicate rows."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_values(
    df: DataFrame,
    pivot_col: str,
    value_col: str,
    columns: Mapping[str, str],
    by: Sequence[str],
) -> DataFrame:
    """Pivot from long to wide format, taking the maximum ``value_col`` for each ``pivot_col`` value.

    ``columns`` maps pivot values to output column names. A missing pivot value yields a null column.
    Uses one aggregation, whereas ``pivot`` needs two.
    """
    agg_exprs = [
        F.max(F.when(F.col(pivot_col) == pivot_value, F.col(value_col))).alias(name)
        for pivot_value, name in columns.items()
    ]
    return df.groupBy(*by).agg(*agg_exprs)


def union_labeled(dfs_by_label: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by name, recording each one's label in ``label_col``. Missing columns are null."""
    labeled_dfs = (
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )


def attach_summary(df: DataFrame, summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left join each row to its panel's single ``summary`` row. Panels without one get nulls."""
    if by:
        return df.join(summary, list(by), "left")
    # Spark checks that a scalar subquery returns at most one row, so this cannot cause fan-out.
    summary_subquery = summary.select(F.struct(*summary.columns)).scalar()
    return df.withColumn("_summary", summary_subquery).select(*df.columns, "_summary.*")


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Replicate each row ``count_col`` times and drop that column.

    Counts are split into chunks and repartitioned first, so no single task expands a very large group.
    """
    chunk_starts = F.sequence(
        F.lit(0).cast("bigint"), F.col(count_col) - 1, F.lit(chunk)
    )
    chunk_size = F.least(F.col(count_col) - F.col("_start"), F.lit(chunk)).cast("int")
    return (
        df.filter(F.col(count_col) > 0)
        .withColumn("_start", F.explode(chunk_starts))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_start"
        )
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), chunk_size)))
        .drop(count_col, "_start", "_copy")
    )
