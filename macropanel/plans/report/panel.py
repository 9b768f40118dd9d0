"""Resample observations of any frequency to a monthly panel and compute real rates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.dates import date_parameter, month_start
from macropanel.functions.rates import percent_change, rate_spread
from macropanel.operators.filters import filter_series, filter_since, filter_valid
from macropanel.operators.resample import (
    month_end_values,
    pivot_last,
    extract_quote_values,
)
from macropanel.operators.spine import fill_calendar, lag_periods
from macropanel.schemas import DEFAULT_START, ENTITY, REPORT_SERIES

MONTHS_PER_YEAR = 12

# Maps each nominal rate column to its inflation-adjusted column.
REAL_RATES = {
    "dgs10": "real_rate_10y",
    "mortgage30us": "real_mortgage_30y",
    "mmnrnj": "real_deposit_yield",
}


def filter_report_input(
    df: DataFrame, start_date: str | dt.date = DEFAULT_START
) -> DataFrame:
    """Filter observations or updates to the report series, on or after ``start_date``."""
    return filter_since(filter_series(df, REPORT_SERIES), start_date)


def monthly_panel(
    observations: DataFrame,
    by: Sequence[str] = ENTITY,
    start_date: str | dt.date = DEFAULT_START,
    calendar_start: str | dt.date = DEFAULT_START,
    series: Mapping[str, str] = REPORT_SERIES,
) -> DataFrame:
    """Build one row per month from ``calendar_start`` through each panel's latest observation.

    Each ``series`` column holds the month's last value, with gaps forward-filled indefinitely.
    Observations before ``start_date`` or before the first calendar month are ignored.
    ``date`` is the first day of the month.
    """
    first_month = date_parameter(calendar_start).replace(day=1)
    filtered = filter_since(observations, max(date_parameter(start_date), first_month))
    return fill_calendar(month_end_values(filtered, series, by), by, start=first_month)


def real_rate_metrics(panel: DataFrame, by: Sequence[str] = ENTITY) -> DataFrame:
    """Compute year-over-year inflation and real rates for the panel's valid months.

    A month is valid if it has a ten-year yield and the price index twelve months earlier is
    positive. A real rate is the nominal rate minus inflation, without compounding or rounding.
    """
    lagged = lag_periods(panel, "cpiaucsl", MONTHS_PER_YEAR, "cpi_lag_12", by)
    real_rates = {
        real: rate_spread(nominal, "inflation_yoy")
        for nominal, real in REAL_RATES.items()
    }
    return (
        filter_valid(lagged, not_null=["dgs10"], positive=["cpi_lag_12"])
        .withColumn(
            "inflation_yoy", percent_change(F.col("cpiaucsl"), F.col("cpi_lag_12"))
        )
        .withColumns(real_rates)
    )


def compute_monthly_metrics(
    observations: DataFrame,
    by: Sequence[str] = ENTITY,
    start_date: str | dt.date = DEFAULT_START,
) -> DataFrame:
    """Compute ``real_rate_metrics`` directly from observations, partitioned by ``by``."""
    return real_rate_metrics(monthly_panel(observations, by, start_date), by)


def monthly_quotes(observations: DataFrame, by: Sequence[str] = ENTITY) -> DataFrame:
    """Return each series' last ``(date, value)`` per month, which is sufficient to build the report."""
    return pivot_last(
        filter_report_input(observations), REPORT_SERIES, month_start("date"), by
    )


def compute_monthly_metrics_from_quotes(
    quotes: DataFrame, by: Sequence[str] = ENTITY
) -> DataFrame:
    """Compute the same metrics as ``compute_monthly_metrics`` from the output of ``monthly_quotes``."""
    return real_rate_metrics(
        fill_calendar(extract_quote_values(quotes, REPORT_SERIES.values()), by), by
    )
