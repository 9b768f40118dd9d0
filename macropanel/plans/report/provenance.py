"""Trace report metrics, including forward-filled values, back to their source observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.dates import months_apart
from macropanel.operators.recency import latest_valid_row
from macropanel.operators.resample import extract_quote_values
from macropanel.operators.spine import fill_calendar, lag_periods
from macropanel.plans.report.panel import (
    MONTHS_PER_YEAR,
    monthly_quotes,
    real_rate_metrics,
)
from macropanel.schemas import ENTITY, REPORT_SERIES

# Maps each published series' panel column to its observation date column.
SOURCE_DATE_COLUMNS = {
    "dgs10": "yield_date",
    "cpiaucsl": "price_date",
    "mortgage30us": "mortgage_date",
    "mmnrnj": "deposit_date",
}


def build_monthly_provenance(observations: DataFrame) -> DataFrame:
    """Return monthly metrics with ``SOURCE_DATE_COLUMNS`` and the prior-year CPI's date as ``base_date``."""
    quotes = monthly_quotes(observations)
    source_dates = {
        date_col: F.when(
            F.col(f"{series_col}.value").isNotNull(), F.col(f"{series_col}.date")
        )
        for series_col, date_col in SOURCE_DATE_COLUMNS.items()
    }
    panel = fill_calendar(
        extract_quote_values(quotes.withColumns(source_dates), REPORT_SERIES.values()),
        ENTITY,
    )
    return real_rate_metrics(
        lag_periods(panel, "price_date", MONTHS_PER_YEAR, "base_date", ENTITY)
    )


def build_headline_provenance(observations: DataFrame) -> DataFrame:
    """Return the observation date of each input to an entity's headline metrics.

    ``inflation_span_months`` is the actual period covered by year-over-year inflation: under twelve if the
    latest price index is not yet published, and over twelve if the base value was forward-filled.
    """
    return latest_valid_row(build_monthly_provenance(observations), [], ENTITY).select(
        *ENTITY,
        F.col("date").alias("last_observation_date"),
        *SOURCE_DATE_COLUMNS.values(),
        "base_date",
        months_apart("price_date", "base_date").alias("inflation_span_months"),
    )
