"""Data quality checks for issues that forward filling would hide: stale series, missing months and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.dates import months_apart
from macropanel.functions.rates import median_of_sorted
from macropanel.operators.filters import compute_once, filter_valid
from macropanel.operators.resample import daily_points, latest_quote, monthly_values
from macropanel.operators.spine import history_window
from macropanel.plans.series.calendars import with_next_month
from macropanel.schemas import ENTITY, ENTITY_SERIES, OBSERVATION_KEY

# Scale factor from median absolute deviation (MAD) to standard deviation, assuming a normal distribution.
MAD_TO_SIGMA = 1.4826


def compute_freshness(observations: DataFrame) -> DataFrame:
    """Return each series' latest non-null value and its lag behind the entity's latest observation date."""
    return (
        filter_valid(observations, not_null=["date", "series_id"])
        .groupBy(*ENTITY_SERIES)
        .agg(
            latest_quote(F.col("value").isNotNull()).alias("last"),
            F.max("date").alias("seen"),
        )
        .withColumn("entity_last_date", F.max("seen").over(Window.partitionBy(*ENTITY)))
        .filter(F.col("last").isNotNull())
        .select(
            *ENTITY_SERIES,
            F.col("last.date").alias("last_date"),
            F.col("last.value").alias("last_value"),
            "entity_last_date",
            F.datediff("entity_last_date", "last.date").alias("days_behind"),
            months_apart("entity_last_date", "last.date").alias("months_behind"),
        )
    )


def find_gaps(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find ranges of missing months within each series, ignoring gaps of up to two months in quarterly series."""
    min_gap_months = F.when(F.col("cadence") == "quarterly", 3).otherwise(1)
    return (
        with_next_month(monthly_values(observations, ENTITY))
        .withColumn("month_count", F.col("to_next") - 1)
        .filter(F.col("month_count") > 0)
        .join(catalog, "series_id")
        .filter(F.col("month_count") >= min_gap_months)
        .select(
            *ENTITY_SERIES,
            F.add_months("month", 1).alias("first_month"),
            F.add_months("next_month", -1).alias("last_month"),
            "month_count",
            F.col("value").alias("value_before"),
            F.col("next_value").alias("value_after"),
        )
    )


def detect_outliers(
    observations: DataFrame, half_window: int = 5, n_sigmas: float = 5.0
) -> DataFrame:
    """Detect outliers using a Hampel filter over a centred window with ``half_window`` points on each side."""
    centred_window = history_window(ENTITY_SERIES).rowsBetween(
        -half_window, half_window
    )
    count = F.size("values")
    median = F.col("local_median")
    mad = F.col("local_mad")
    # Partial windows produce null deviations, so sort descending to put them last.
    deviations = F.array(
        *(F.abs(F.get("values", n) - median) for n in range(2 * half_window + 1))
    )
    return (
        daily_points(observations, ENTITY)
        .withColumn(
            "values", F.sort_array(F.collect_list("value").over(centred_window))
        )
        .transform(
            compute_once, "local_median", median_of_sorted(F.col("values"), count)
        )
        .withColumn("deviations", F.sort_array(deviations, asc=False))
        .transform(
            compute_once, "local_mad", median_of_sorted(F.col("deviations"), count)
        )
        .filter(
            (mad > 0) & (F.abs(F.col("value") - median) > n_sigmas * MAD_TO_SIGMA * mad)
        )
        .select(*OBSERVATION_KEY, "value", "local_median", "local_mad")
    )
