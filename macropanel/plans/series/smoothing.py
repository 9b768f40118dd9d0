"""Rolling statistics, smoothing and downsampling of series at their native frequency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.operators.filters import filter_catalogued, filter_valid
from macropanel.operators.lookups import mark_possible_matches
from macropanel.operators.resample import daily_points
from macropanel.operators.spine import history_window, cumulative_window
from macropanel.schemas import ENTITY, ENTITY_SERIES, OBSERVATION_KEY

_HALF_LIVES_PER_ERA = 256
# Deduplicating a series costs an extra shuffle, which only pays off well above one row per date.
_DEDUP_THRESHOLD_ROWS_PER_DATE = 1.5


def rolling_volatility(
    observations: DataFrame, catalog: DataFrame, days: int = 90
) -> DataFrame:
    """Compute each interest rate's mean and the standard deviation of its changes over the trailing ``days``."""
    rates = filter_catalogued(observations, catalog.filter(F.col("unit") == "percent"))
    series_window = history_window(ENTITY_SERIES, "day")
    rolling_window = series_window.rangeBetween(1 - days, Window.currentRow)
    dedup_window = Window.partitionBy(*ENTITY_SERIES).orderBy("day", "value")
    return (
        _deduplicate_dense_series(filter_valid(rates, not_null=["date", "value"]))
        .select(*ENTITY_SERIES, F.unix_date("date").alias("day"), "value")
        .withColumn("next_day", F.lead("day").over(dedup_window))
        .filter(~F.col("day").eqNullSafe(F.col("next_day")))
        .withColumn("change", F.col("value") - F.lag("value").over(series_window))
        .select(
            *ENTITY_SERIES,
            F.date_from_unix_date("day").alias("date"),
            F.count("*").over(rolling_window).alias("point_count"),
            F.avg("value").over(rolling_window).alias("mean_value"),
            F.stddev_samp("change").over(rolling_window).alias("volatility"),
        )
    )


def _deduplicate_dense_series(observations: DataFrame) -> DataFrame:
    """Deduplicate series with many rows per date using ``daily_points``, and pass the others through.

    This bounds each window partition by the series' date range without shuffling most rows.
    Distinct date counts are approximate, and a date may still have conflicting values afterwards.
    """
    rows_per_date = F.count("*") / F.approx_count_distinct("date", rsd=0.2)
    density_df = observations.groupBy(*ENTITY_SERIES).agg(
        rows_per_date.alias("rows_per_date")
    )
    dense_df = density_df.filter(
        F.col("rows_per_date") > _DEDUP_THRESHOLD_ROWS_PER_DATE
    )
    flagged = mark_possible_matches(
        observations.select(*OBSERVATION_KEY, "value"),
        dense_df,
        ENTITY_SERIES,
        "crowded",
    )
    passthrough_df = flagged.filter(~F.col("crowded")).drop("crowded")
    return passthrough_df.unionByName(
        daily_points(flagged.filter(F.col("crowded")), ENTITY)
    )


def apply_exponential_smoothing(
    observations: DataFrame, half_life_days: int = 30
) -> DataFrame:
    """Exponentially smooth each series and compute its one-step forecast error, ``surprise``.

    The recurrence ``smoothed = w * previous + (1 - w) * value`` unrolls into a cumulative sum of
    weighted values, discounted to a reference day. To stay within floating-point range, that day is
    the end of a fixed-length period (an era), and each era carries over the previous era's final level.
    """

    def decay_factor(days: Column) -> Column:
        return F.pow(F.lit(0.5), days / half_life_days)

    era_days = _HALF_LIVES_PER_ERA * half_life_days
    day = F.col("day")
    era = F.col("era")
    value = F.col("value")
    # Ordering by era first lets the per-series and per-era windows share one sort.
    series_window = Window.partitionBy(*ENTITY_SERIES).orderBy(era, day)
    expanding_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    weighted_value = value * (
        1 - F.zeroifnull(decay_factor(day - F.lag(day).over(series_window)))
    )
    era_cumsum = F.sum(F.col("share") * F.col("discount")).over(
        cumulative_window([*ENTITY_SERIES, "era"], "day")
    )
    previous_era_end = F.when(F.col("before.era") != era, F.col("before"))
    carryover = F.col("closing.level") * decay_factor(day - F.col("closing.day"))
    return (
        daily_points(observations, ENTITY)
        .withColumn("day", F.unix_date("date"))
        .withColumn("era", F.floor(day / era_days))
        .withColumns(
            {
                "share": weighted_value,
                "discount": decay_factor((era + 1) * era_days - day),
            }
        )
        .withColumn("level", era_cumsum / F.col("discount"))
        .withColumn("before", F.lag(F.struct(era, day, "level")).over(series_window))
        .withColumn(
            "closing", F.last(previous_era_end, ignorenulls=True).over(expanding_window)
        )
        .withColumn("smoothed", F.col("level") + F.zeroifnull(carryover))
        .withColumn("surprise", value - F.lag("smoothed").over(series_window))
        .select(*OBSERVATION_KEY, "value", "smoothed", "surprise")
    )


def chart_points(observations: DataFrame, buckets: int = 24) -> DataFrame:
    """Downsample each series to the first, last, minimum and maximum points of equal-width time buckets.

    These four points preserve the shape of a line chart (Jugel et al., "M4", VLDB 2014).
    """
    series_window = Window.partitionBy(*ENTITY_SERIES)
    date_bounds = {
        "first": F.min("date").over(series_window),
        "last": F.max("date").over(series_window),
    }
    bucket = F.floor(
        buckets * F.datediff("date", "first") / (F.datediff("last", "first") + 1)
    )

    def make_point(date: Column, value: Column) -> Column:
        return F.struct(date.alias("date"), value.alias("value"))

    def get_first_date_of_min(metric: Column) -> Column:
        return F.min(F.struct(metric, "date"))["date"]

    m4_points = F.array(
        make_point(F.min("date"), F.min_by("value", "date")),
        make_point(F.max("date"), F.max_by("value", "date")),
        make_point(get_first_date_of_min(F.col("value")), F.min("value")),
        make_point(get_first_date_of_min(-F.col("value")), F.max("value")),
    )
    return (
        daily_points(observations, ENTITY)
        .withColumns(date_bounds)
        .groupBy(*ENTITY_SERIES, bucket.cast("int").alias("bucket_no"))
        .agg(F.array_distinct(m4_points).alias("kept"))
        .select(*ENTITY_SERIES, F.inline("kept"), "bucket_no")
    )
