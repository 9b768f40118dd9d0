"""Time series analyses over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macropanel.operators import resample
from macropanel.plans.series import calendars, coverage, growth, quality, smoothing
from macropanel.schemas import ENTITY
from macropanel.sources.tables import read_table, read_tables


def resample_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last observation of each month for each series."""
    return resample.resample_last(read_table(spark, data_dir, "observations"), ENTITY)


def resample_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly open, high, low, close and mean values for each series."""
    return resample.resample_quarterly(
        read_table(spark, data_dir, "observations"), ENTITY
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill null observations in each series."""
    return calendars.fill_observations(read_table(spark, data_dir, "observations"))


def weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the report's series to weekly frequency, forward-filling values until they become stale."""
    return calendars.build_weekly_panel(read_table(spark, data_dir, "observations"))


def interpolate_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate quarterly and sparse series to monthly frequency."""
    return calendars.interpolate_months(
        *_read_observations_and_catalog(spark, data_dir)
    )


def splice_successor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splice discontinued series with their successors."""
    return calendars.splice_successors(*_read_observations_and_catalog(spark, data_dir))


def percent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 3- and 12-month percent changes for each index and currency series."""
    return growth.percent_changes(*_read_observations_and_catalog(spark, data_dir))


def deflate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust currency series for inflation to each entity's latest price level."""
    return growth.deflate(*_read_observations_and_catalog(spark, data_dir))


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust monthly index and currency series."""
    return growth.seasonal_adjustment(*_read_observations_and_catalog(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 90-day mean and volatility of each interest rate series."""
    return smoothing.rolling_volatility(
        *_read_observations_and_catalog(spark, data_dir)
    )


def smoothed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing with a 30-day half-life to each series."""
    return smoothing.apply_exponential_smoothing(
        read_table(spark, data_dir, "observations")
    )


def chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series for display in a small line chart."""
    return smoothing.chart_points(read_table(spark, data_dir, "observations"))


def series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' lag behind its entity's latest observation date."""
    return quality.compute_freshness(read_table(spark, data_dir, "observations"))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing months within each series."""
    return quality.find_gaps(*_read_observations_and_catalog(spark, data_dir))


def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers such as misplaced decimal points and zero placeholders."""
    return quality.detect_outliers(read_table(spark, data_dir, "observations"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate yearly quantiles for each series."""
    return coverage.estimate_value_quantiles(
        read_table(spark, data_dir, "observations")
    )


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct entities and entity-days for each series."""
    return coverage.estimate_coverage_counts(
        read_table(spark, data_dir, "observations")
    )


def _read_observations_and_catalog(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "observations", "series_catalog")
