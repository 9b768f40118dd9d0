"""Resample raw observations to daily, monthly or quarterly frequency.

Rows with a null date or series are ignored. Multiple values for a date resolve to the maximum, so
row order and duplicates do not affect results. Each operation pre-aggregates before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.dates import month_start
from macropanel.operators.filters import filter_series, filter_valid
from macropanel.operators.lookups import lookup


def latest_quote(condition: Column | None = None) -> Column:
    """Build an aggregate that returns the ``(date, value)`` of the latest row satisfying ``condition``.

    Nulls sort first, so the value is null only if all values for that date are null.
    """
    quote = F.struct("date", "value")
    return F.max(quote if condition is None else F.when(condition, quote))


def daily_values(observations: DataFrame, by: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per series and date. ``value`` is null if all values for that date are null."""
    valid_df = filter_valid(observations, not_null=["date", "series_id"])
    return valid_df.groupBy(*by, "series_id", "date").agg(F.max("value").alias("value"))


def daily_points(observations: DataFrame, by: Sequence[str]) -> DataFrame:
    """Drop null values and deduplicate to one row per series and date."""
    return daily_values(filter_valid(observations, not_null=["value"]), by)


def resample_last(observations: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the last observation per series and month as ``last_date`` and ``month_value``.

    If the last observation is null, ``month_value`` is null, with no fallback to earlier dates.
    """
    valid_df = filter_valid(observations, not_null=["date", "series_id"])
    last_quote = latest_quote()
    return valid_df.groupBy(*by, "series_id", month_start("date").alias("month")).agg(
        last_quote["date"].alias("last_date"), last_quote["value"].alias("month_value")
    )


def monthly_values(observations: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the last value per series and month, dropping months where it is null."""
    monthly_df = filter_valid(resample_last(observations, by), not_null=["month_value"])
    return monthly_df.select(
        *by, "series_id", "month", F.col("month_value").alias("value")
    )


def pivot_last(
    observations: DataFrame,
    series_columns: Mapping[str, str],
    period: Column,
    by: Sequence[str],
) -> DataFrame:
    """Resample and pivot in one aggregation.

    Returns one row per observed ``period``, stored in ``date``. ``series_columns`` maps series IDs to
    output columns, each holding that series' last ``(date, value)`` in the period.

    Results match ``latest_quote``. Taking the maximum of a struct makes Spark sort each task's input,
    whereas a numeric sort key allows hash aggregation with only one entry per period.
    """

    def get_last_quote(index: int) -> Column:
        filter_clause = f"FILTER (WHERE _is_{index})"
        date = F.expr(f"max(date) {filter_clause}")
        value = F.expr(f"max_by(value, _rank) {filter_clause}")
        return F.when(
            date.isNotNull(), F.struct(date.alias("date"), value.alias("value"))
        )

    series_flags = {
        f"_is_{index}": F.col("series_id") == series_id
        for index, series_id in enumerate(series_columns)
    }
    agg_exprs = [
        get_last_quote(index).alias(name)
        for index, name in enumerate(series_columns.values())
    ]
    ranked_df = observations.withColumns({**series_flags, "_rank": _quote_sort_key()})
    pivoted_df = ranked_df.groupBy(*by, period.alias("period")).agg(*agg_exprs)
    return pivoted_df.withColumnRenamed("period", "date")


def _quote_sort_key() -> Column:
    """Encode ``(date, value)`` as an order-preserving integer sort key, with null lowest and NaN highest.

    The key packs the day, the value's binary exponent and its mantissa. Scaling by a power of two is
    lossless, and the mantissa has headroom in case ``log2`` rounds to an adjacent exponent.
    """
    value = F.col("value").cast("double")
    exponent = F.least(F.floor(F.log2(F.abs(value))), F.lit(1023))
    is_finite = F.abs(value) < math.inf
    magnitude = (
        F.when(value.isNull(), -4000)
        .when(F.isnan(value), 4000)
        .otherwise(
            F.signum(value).cast("bigint")
            * F.when(is_finite, exponent + 1100).otherwise(3000)
        )
    )
    mantissa = (
        F.when(is_finite, value / F.pow(2.0, exponent) * 2.0**53)
        .otherwise(0)
        .cast("bigint")
    )
    key_prefix = (
        F.unix_date(F.col("date").cast("date")).cast("bigint") * 10_000 + magnitude
    )
    return key_prefix.cast("decimal(14,0)") * 10**17 + mantissa


def merge_latest_quotes(
    quotes: DataFrame, columns: Iterable[str], by: Sequence[str]
) -> DataFrame:
    """Merge partial ``pivot_last`` results computed from different subsets of the observations."""
    return quotes.groupBy(*by, "date").agg(
        *(F.max(name).alias(name) for name in columns)
    )


def extract_quote_values(quotes: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace each ``(date, value)`` struct in ``columns`` with its ``value`` field."""
    return quotes.withColumns({name: F.col(name)["value"] for name in columns})


def month_end_values(
    observations: DataFrame, series_columns: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Pivot each requested series' last value into one row per month in which any of them is observed."""
    filtered_df = filter_valid(
        filter_series(observations, series_columns), not_null=["date"]
    )
    return extract_quote_values(
        pivot_last(filtered_df, series_columns, month_start("date"), by),
        series_columns.values(),
    )


def add_month_end_value(observations: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``month_value``, the last value for each row's series and month.

    Uses a join because Spark can split a skewed month across tasks in a join but not in a window.
    """
    monthly_df = resample_last(observations, by)
    return (
        observations.withColumn("month", month_start("date"))
        .transform(lookup, monthly_df, [*by, "series_id", "month"])
        .select(*observations.columns, "month_value")
    )


def keep_latest_in_period(observations: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep the latest row per series and month, preserving all columns.

    Spark also applies the ``row_number`` filter before the shuffle, so each task shuffles only one
    row per series and month.
    """
    recency_window = Window.partitionBy(*by, "series_id", month_start("date")).orderBy(
        F.desc("date"), F.desc_nulls_last("value")
    )
    return (
        filter_valid(observations, not_null=["date", "series_id"])
        .withColumn("_position", F.row_number().over(recency_window))
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def resample_quarterly(observations: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the open, close, low, high, mean and count of daily values per series and quarter."""
    quarter = F.trunc("date", "quarter").alias("quarter_start")
    return (
        daily_points(observations, by)
        .groupBy(*by, "series_id", quarter)
        .agg(
            F.min_by("value", "date").alias("open_value"),
            F.max_by("value", "date").alias("close_value"),
            F.min("value").alias("low_value"),
            F.max("value").alias("high_value"),
            F.avg("value").alias("mean_value"),
            F.count("*").alias("point_count"),
        )
    )
