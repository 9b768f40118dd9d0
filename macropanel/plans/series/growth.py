"""Growth rates, inflation adjustment and seasonal adjustment for index and currency series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.dates import month_index
from macropanel.functions.rates import percent_change
from macropanel.operators.filters import filter_catalogued, filter_series, filter_valid
from macropanel.operators.lookups import asof_join
from macropanel.operators.resample import daily_points, monthly_values
from macropanel.operators.spine import history_window, lag_months
from macropanel.schemas import ENTITY, ENTITY_SERIES, OBSERVATION_KEY, PRICE_INDEX

LEVEL_UNITS = ("index", "currency")


def percent_changes(
    observations: DataFrame, catalog: DataFrame, lags: Sequence[int] = (1, 3, 12)
) -> DataFrame:
    """Compute percent changes in monthly levels over each of ``lags`` calendar months, without forward filling."""
    levels = filter_catalogued(
        observations, catalog.filter(F.col("unit").isin(*LEVEL_UNITS))
    )
    lag_specs = {f"change_{lag}m": ("value", lag) for lag in lags}
    return lag_months(
        monthly_values(levels, ENTITY), lag_specs, ENTITY_SERIES
    ).withColumns(
        {name: percent_change(F.col("value"), F.col(name)) for name in lag_specs}
    )


def deflate(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Convert currency series from nominal to real values at each entity's latest price level."""
    currency_series = filter_catalogued(
        observations, catalog.filter(F.col("unit") == "currency")
    )
    prices = filter_valid(
        filter_series(observations, [PRICE_INDEX]), positive=["value"]
    )
    price_history = daily_points(prices, ENTITY).select(
        *ENTITY,
        "date",
        F.col("value").alias("price_then"),
        F.max_by("value", "date").over(Window.partitionBy(*ENTITY)).alias("price_now"),
    )
    return asof_join(
        daily_points(currency_series, ENTITY), price_history, ENTITY
    ).select(
        *OBSERVATION_KEY,
        F.col("value").alias("nominal_value"),
        "price_then",
        (F.col("value") * F.col("price_now") / F.col("price_then")).alias("real_value"),
    )


def seasonal_adjustment(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Seasonally adjust monthly levels using the ratio-to-moving-average method.

    A series is excluded unless every calendar month has at least one complete centred moving average window.
    """
    monthly_catalog = catalog.filter(
        (F.col("cadence") == "monthly") & F.col("unit").isin(*LEVEL_UNITS)
    )
    levels = monthly_values(filter_catalogued(observations, monthly_catalog), ENTITY)

    def over_centred_window(half_window: int, aggregate: Column) -> Column:
        return aggregate.over(
            history_window(ENTITY_SERIES, "number").rangeBetween(
                -half_window, half_window
            )
        )

    # 2x12 moving average: the two sums count the inner eleven months twice and the outer two once.
    centred_mean = (
        over_centred_window(6, F.sum("value")) + over_centred_window(5, F.sum("value"))
    ) / 24
    ratio = F.when(
        over_centred_window(6, F.count("*")) == 13, F.col("value") / centred_mean
    )

    month_of_year = F.month("month")
    series_window = Window.partitionBy(*ENTITY_SERIES)
    mean_ratios = [
        F.avg(F.when(month_of_year == n, F.col("ratio"))).over(series_window)
        for n in range(1, 13)
    ]
    overall_mean = sum(F.col("means")[n] for n in range(12)) / 12
    return (
        filter_valid(levels, positive=["value"])
        .withColumn("number", month_index("month"))
        .withColumn("ratio", ratio)
        .withColumn("means", F.array(*mean_ratios))
        .select(
            *levels.columns,
            (F.element_at("means", month_of_year) / overall_mean).alias(
                "seasonal_factor"
            ),
        )
        .filter(F.col("seasonal_factor").isNotNull())
        .withColumn("adjusted_value", F.col("value") / F.col("seasonal_factor"))
    )
