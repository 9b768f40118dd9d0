"""Select, rank and average the most recent rows of each panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.operators.filters import filter_valid


def latest_valid_row(
    df: DataFrame, required_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return each panel's latest row with no nulls in ``required_cols``. Panels without one are omitted."""
    non_key_cols = [name for name in df.columns if name not in by]
    return (
        filter_valid(df, not_null=required_cols)
        .groupBy(*by)
        .agg(F.max_by(F.struct(*non_key_cols), "date").alias("_latest"))
        .filter(F.col("_latest").isNotNull())
        .select(*by, "_latest.*")
    )


def recency_rank(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Drop rows where ``column`` is null and add ``recency``, the row number by descending date."""
    recency_window = Window.partitionBy(*by).orderBy(F.desc("date"))
    non_null_df = filter_valid(df, not_null=[column])
    return non_null_df.withColumn("recency", F.row_number().over(recency_window))


def band_averages(
    df: DataFrame, column: str, window_size: int, by: Sequence[str]
) -> DataFrame:
    """Average the latest ``window_size`` values as ``recent_avg`` and the previous window as ``prior_avg``.

    A partial window averages the available values, and an empty one yields null. A constant window
    returns its exact value, so floating-point error cannot create a trend in a flat series.
    """

    def mean_where(condition: Column) -> Column:
        value = F.when(condition, F.col(column))
        return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(
            F.avg(value)
        )

    is_recent = F.col("recency") <= window_size
    return (
        recency_rank(df, column, by)
        .filter(F.col("recency") <= 2 * window_size)
        .groupBy(*by)
        .agg(
            mean_where(is_recent).alias("recent_avg"),
            mean_where(~is_recent).alias("prior_avg"),
        )
    )
