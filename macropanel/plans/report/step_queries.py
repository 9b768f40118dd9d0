"""Queries for individual report steps, used to trace a published metric back to its observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions import dates, rates
from macropanel.operators import filters, recency, resample, reshape, spine
from macropanel.plans.report import panel, summaries
from macropanel.schemas import DEFAULT_START, ENTITY, ENTITY_SERIES, REPORT_SERIES
from macropanel.sources.tables import read_table


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def _read_report_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.filter_report_input(_read_observations(spark, data_dir))


def _load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.compute_monthly_metrics(_read_observations(spark, data_dir))


def _load_real_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_metrics(spark, data_dir).select(*ENTITY, "date", "real_rate_10y")


def filter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter observations to the report's five series."""
    return filters.filter_series(_read_observations(spark, data_dir), REPORT_SERIES)


def filter_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations on or after the default start date."""
    return filters.filter_since(_read_observations(spark, data_dir), DEFAULT_START)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the report's input observations."""
    return _read_report_input(spark, data_dir).agg(F.count("*").alias("row_count"))


def month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``month`` column with each observation's date truncated to the month."""
    return _read_observations(spark, data_dir).withColumn(
        "month", dates.month_start("date")
    )


def date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's raw start date, parsed date and formatted month start."""
    parsed_start = dates.iso_date(F.col("start_date"))
    return read_table(spark, data_dir, "report_runs").select(
        "run_id",
        "start_date",
        parsed_start.alias("parsed_date"),
        F.date_format(parsed_start, "yyyy-MM-01").alias("month_text"),
    )


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's latest observation date, which determines where its date spine ends."""
    return spine.get_latest_date(_read_report_input(spark, data_dir), ENTITY)


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly date spine for each entity."""
    return spine.build_month_spine(
        _read_report_input(spark, data_dir), DEFAULT_START, ENTITY
    )


def period_last_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the month-end value to each of the report's input observations."""
    return resample.add_month_end_value(_read_report_input(spark, data_dir), ENTITY)


def keep_latest_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation for each entity, series and month."""
    return resample.keep_latest_in_period(_read_report_input(spark, data_dir), ENTITY)


def align_to_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join month-end values to the date spine, leaving nulls for months without observations."""
    resampled = resample.resample_last(_read_report_input(spark, data_dir), ENTITY)
    return spine.align_to_spine(month_spine(spark, data_dir), resampled, ENTITY)


def pivot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the series into a monthly panel without forward-filling."""
    aligned = align_to_spine(spark, data_dir)
    return reshape.pivot_values(
        aligned, "series_id", "month_value", REPORT_SERIES, [*ENTITY, "month"]
    )


def first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce each observed month's value with that of the series' previous observed month."""
    previous_value = F.lag("month_value").over(
        spine.history_window(ENTITY_SERIES, "month")
    )
    return resample.resample_last(_read_report_input(spark, data_dir), ENTITY).select(
        *ENTITY_SERIES,
        "month",
        "month_value",
        F.coalesce("month_value", previous_value).alias("value"),
    )


def lag_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's price index and its twelve-month lag."""
    cpi = panel.monthly_panel(_read_observations(spark, data_dir)).select(
        *ENTITY, "date", "cpiaucsl"
    )
    return spine.lag_periods(
        cpi, "cpiaucsl", panel.MONTHS_PER_YEAR, "cpi_lag_12", ENTITY
    )


def percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year inflation for every month in the panel, including invalid months."""
    inflation = rates.percent_change(F.col("cpiaucsl"), F.col("cpi_lag_12"))
    return lag_periods(spark, data_dir).select(
        *ENTITY, "date", inflation.alias("inflation_yoy")
    )


def filter_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months with a non-null ten-year yield and a positive prior-year price index."""
    monthly_panel = panel.monthly_panel(_read_observations(spark, data_dir))
    lagged = spine.lag_periods(
        monthly_panel, "cpiaucsl", panel.MONTHS_PER_YEAR, "cpi_lag_12", ENTITY
    )
    return filters.filter_valid(lagged, not_null=["dgs10"], positive=["cpi_lag_12"])


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the panel's published series and give them descriptive column names."""
    column_mapping = {
        "dgs10": "yield_10y",
        "cpiaucsl": "price_index",
        "mortgage30us": "mortgage_rate",
        "mmnrnj": "deposit_yield",
    }
    monthly_panel = panel.monthly_panel(_read_observations(spark, data_dir))
    return monthly_panel.drop("fedfunds").withColumnsRenamed(column_mapping)


def rate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread between the mortgage rate and the deposit yield for every month in the panel."""
    spread = rates.rate_spread("mortgage30us", "mmnrnj").alias("deposit_loan_gap")
    return panel.monthly_panel(_read_observations(spark, data_dir)).select(
        *ENTITY, "date", spread
    )


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort real rates globally by entity and date."""
    return _load_real_rates(spark, data_dir).orderBy(*ENTITY, "date")


def recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each entity's real rates by date, descending."""
    return recency.recency_rank(
        _load_real_rates(spark, data_dir), "real_rate_10y", ENTITY
    )


def band_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recent and prior six-month averages used for the trend."""
    real_rates = _load_real_rates(spark, data_dir)
    return recency.band_averages(
        real_rates, "real_rate_10y", summaries.TREND_MONTHS, ENTITY
    )


def direction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the direction of the real rate relative to the previous valid month."""
    previous_rate = F.lag("real_rate_10y").over(spine.history_window(ENTITY))
    direction = rates.direction_label(F.col("real_rate_10y"), previous_rate)
    return _load_real_rates(spark, data_dir).withColumn("direction", direction)


def latest_valid_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's latest row with non-null nominal and real mortgage rates."""
    required_cols = ["mortgage30us", "real_mortgage_30y"]
    return recency.latest_valid_row(
        _load_metrics(spark, data_dir), required_cols, ENTITY
    )


def union_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the month-end nominal yields of both products, labeled by ``product``."""
    series_ids = {column: series_id for series_id, column in REPORT_SERIES.items()}
    observations = _read_report_input(spark, data_dir)
    yields_by_product = {
        product: resample.monthly_values(
            filters.filter_series(observations, [series_ids[column]]), ENTITY
        )
        for product, column in summaries.PRODUCTS.items()
    }
    return reshape.union_labeled(yields_by_product, "product")


def pivot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each entity's latest nominal mortgage rate and deposit yield into columns."""
    product_yields = summaries.deposit_vs_loan(_load_metrics(spark, data_dir))
    column_mapping = {
        "mortgage_30y": "mortgage_nominal",
        "deposit_savings": "deposit_nominal",
    }
    return reshape.pivot_values(
        product_yields, "product", "nominal_yield", column_mapping, ENTITY
    )


def attach_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each entity's latest real rate to its product yields."""
    latest = recency.latest_valid_row(
        _load_real_rates(spark, data_dir), ["real_rate_10y"], ENTITY
    )
    return reshape.attach_summary(latest, pivot_products(spark, data_dir), ENTITY)


def format_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each valid month's real rates for display."""
    formatted_cols = (
        rates.format_fixed(F.col(name)).alias(name)
        for name in panel.REAL_RATES.values()
    )
    return _load_metrics(spark, data_dir).select(*ENTITY, "date", *formatted_cols)
