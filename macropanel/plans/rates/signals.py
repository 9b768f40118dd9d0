"""Predictive signal analysis: trend backtest, lead-lag correlation and Fisher regression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.rates import direction_label, rate_spread
from macropanel.operators.filters import filter_valid
from macropanel.operators.resample import month_end_values
from macropanel.operators.spine import history_window, lag_months
from macropanel.plans.report.summaries import TREND_MONTHS
from macropanel.schemas import (
    DEPOSIT_YIELD,
    ENTITY,
    ENTITY_SERIES,
    MORTGAGE_RATE,
    POLICY_RATE,
    REPORT_SERIES,
    YIELD_10Y,
)

# Differences and standard deviations below this tolerance are treated as floating-point noise.
EPSILON = 1e-9


def trend_backtest(metrics: DataFrame, window_months: int = TREND_MONTHS) -> DataFrame:
    """Backtest the trend signal, returning the month count and mean change per entity, signal and outcome."""
    window = history_window(ENTITY)

    def rolling_mean(end_offset: int) -> Column:
        return F.avg("real_rate_10y").over(
            window.rowsBetween(end_offset - window_months + 1, end_offset)
        )

    has_lookback = F.lag("date", 2 * window_months - 1).over(window).isNotNull()
    has_lookahead = F.lead("date", window_months).over(window).isNotNull()
    means = {
        "prior": rolling_mean(-window_months),
        "recent": rolling_mean(0),
        "next": rolling_mean(window_months),
    }
    forward_change = rate_spread("next", "recent")
    return (
        metrics.withColumns({**means, "testable": has_lookback & has_lookahead})
        .filter("testable")
        .groupBy(
            *ENTITY,
            direction_label(rate_spread("recent", "prior"), EPSILON).alias("signal"),
            direction_label(forward_change, EPSILON).alias("outcome"),
        )
        .agg(
            F.count("*").alias("month_count"), F.avg(forward_change).alias("mean_move")
        )
    )


def policy_lead_lag(
    observations: DataFrame, max_lag: int = 6, min_pairs: int = 24
) -> DataFrame:
    """Correlate each market rate's monthly changes with policy rate changes at lags 0 to ``max_lag``."""
    market_series = {
        series_id: REPORT_SERIES[series_id]
        for series_id in (YIELD_10Y, MORTGAGE_RATE, DEPOSIT_YIELD)
    }
    series = {POLICY_RATE: "policy", **market_series}
    levels = month_end_values(observations, series, ENTITY)

    previous_month_lags = {f"{name}_before": (name, 1) for name in series.values()}
    changes = lag_months(levels, previous_month_lags, ENTITY, "date").withColumns(
        {name: rate_spread(name, f"{name}_before") for name in series.values()}
    )
    policy_lags = {f"policy_{lag}": ("policy", lag) for lag in range(max_lag + 1)}
    response_structs = [
        F.struct(F.lit(series_id).alias("series_id"), F.col(name).alias("response"))
        for series_id, name in market_series.items()
    ]
    pairs = (
        lag_months(changes, policy_lags, ENTITY, "date")
        .select(
            *ENTITY,
            F.array(*policy_lags).alias("moves"),
            F.inline(F.array(*response_structs)),
        )
        .select(
            *ENTITY_SERIES,
            "response",
            F.posexplode("moves").alias("lag_months", "move"),
        )
    )

    policy_stddev = F.stddev_samp("move")
    response_stddev = F.stddev_samp("response")
    correlation = F.try_divide(
        F.covar_samp("move", "response"), policy_stddev * response_stddev
    )
    return (
        filter_valid(pairs, not_null=["move", "response"])
        .groupBy(*ENTITY_SERIES, "lag_months")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(
                F.least(policy_stddev, response_stddev) >= EPSILON, correlation
            ).alias("correlation"),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )


def fisher_regression(metrics: DataFrame, min_months: int = 24) -> DataFrame:
    """Fit a least-squares regression of the ten-year yield on inflation for each entity."""
    fitted = metrics.groupBy(*ENTITY).agg(
        F.count("*").alias("month_count"),
        F.regr_slope("dgs10", "inflation_yoy").alias("slope"),
        F.regr_intercept("dgs10", "inflation_yoy").alias("intercept"),
        F.when(
            F.max("dgs10") > F.min("dgs10"), F.regr_r2("dgs10", "inflation_yoy")
        ).alias("r_squared"),
        (F.stddev_samp("inflation_yoy") > EPSILON).alias("varies"),
    )
    return fitted.filter((F.col("month_count") >= min_months) & F.col("varies")).drop(
        "varies"
    )
