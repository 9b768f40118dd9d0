"""Resample time series and fill gaps by forward filling, interpolation and splicing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.dates import months_apart, week_end
from macropanel.operators.filters import (
    filter_catalogued,
    filter_series,
    filter_since,
    filter_valid,
)
from macropanel.operators.hierarchy import find_roots
from macropanel.operators.resample import daily_values, monthly_values, pivot_last
from macropanel.operators.spine import (
    WEEKS,
    fill_calendar,
    forward_fill,
    history_window,
)
from macropanel.schemas import (
    DEFAULT_START,
    ENTITY,
    ENTITY_SERIES,
    OBSERVATION_KEY,
    REPORT_SERIES,
)


def fill_observations(observations: DataFrame) -> DataFrame:
    """Forward-fill null values on observed dates, recording the source date of each value."""
    daily_rows = daily_values(observations, ENTITY).select(
        *OBSERVATION_KEY,
        F.col("value").alias("filled_value"),
        F.when(F.col("value").isNotNull(), F.col("date")).alias("source_date"),
    )
    return forward_fill(daily_rows, ["filled_value", "source_date"], ENTITY_SERIES)


def build_weekly_panel(
    observations: DataFrame,
    start_date: str | dt.date = DEFAULT_START,
    max_age_days: int = 92,
    series: Mapping[str, str] = REPORT_SERIES,
) -> DataFrame:
    """Build a panel with one row per entity and Friday, forward-filling each series for up to ``max_age_days``."""
    filtered = filter_since(filter_series(observations, series), start_date)
    quotes = pivot_last(
        filter_valid(filtered, not_null=["value"]), series, week_end("date"), ENTITY
    )
    fresh_values = (
        F.when(
            F.datediff("date", f"{name}.date") <= max_age_days, F.col(f"{name}.value")
        ).alias(name)
        for name in series.values()
    )
    weekly_quotes = fill_calendar(quotes, ENTITY, WEEKS)
    return weekly_quotes.select(*ENTITY, F.col("date").alias("week_end"), *fresh_values)


def with_next_month(monthly_rows: DataFrame) -> DataFrame:
    """Add the next observed month (``next_month``), its value (``next_value``) and the months to it (``to_next``)."""
    series_window = history_window(ENTITY_SERIES, "month")
    lead_cols = {
        "next_month": F.lead("month").over(series_window),
        "next_value": F.lead("value").over(series_window),
    }
    return monthly_rows.withColumns(lead_cols).withColumn(
        "to_next", months_apart("next_month", "month")
    )


def interpolate_months(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resample catalogued series to monthly frequency, linearly interpolating missing months."""
    observed_months = with_next_month(
        monthly_values(filter_catalogued(observations, catalog), ENTITY)
    )
    offset, value = F.col("step"), F.col("value")
    offsets = F.sequence(F.lit(0), F.coalesce(F.col("to_next") - 1, F.lit(0)))
    interpolated_value = value + (F.col("next_value") - value) * offset / F.col(
        "to_next"
    )
    return observed_months.withColumn("step", F.explode(offsets)).select(
        *ENTITY_SERIES,
        F.add_months("month", offset).alias("month"),
        F.when(offset > 0, interpolated_value).otherwise(value).alias("value"),
        (offset > 0).alias("interpolated"),
    )


def resolve_series_families(catalog: DataFrame) -> DataFrame:
    """Map each series in a successor chain to its final successor (``family_id``) and hop count (``links``)."""
    edges = catalog.select(
        F.col("series_id").alias("node"), F.col("successor_id").alias("parent")
    )
    chains = find_roots(edges).withColumnsRenamed(
        {"node": "series_id", "end": "family_id"}
    )
    multi_series_families = (
        chains.filter(F.col("links") == 1).select("family_id").distinct()
    )
    return chains.join(multi_series_families, "family_id", "left_semi")


def splice_successors(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Splice each family into one monthly series, using the newest member with a value for each month."""
    return _splice(observations, resolve_series_families(catalog))


def replace_with_spliced_series(
    observations: DataFrame, catalog: DataFrame, series_id: str
) -> DataFrame:
    """Replace the observations of ``series_id`` with its family's spliced monthly series, if it has a family."""
    families = resolve_series_families(catalog)
    target_series = families.filter(F.col("series_id") == series_id)
    spliced = _splice(
        observations, families.join(target_series, "family_id", "left_semi")
    ).select(
        *ENTITY,
        F.col("month").alias("date"),
        F.lit(series_id).alias("series_id"),
        "value",
    )
    return spliced.unionByName(
        observations.join(target_series, "series_id", "left_anti")
    )


def _splice(observations: DataFrame, families: DataFrame) -> DataFrame:
    newest_member = F.min(F.struct("links", "series_id", "value"))
    return (
        monthly_values(filter_catalogued(observations, families), ENTITY)
        .join(families, "series_id")
        .groupBy(*ENTITY, "family_id", "month")
        .agg(
            newest_member["value"].alias("value"),
            newest_member["series_id"].alias("source_series_id"),
        )
    )
