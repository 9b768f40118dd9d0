"""Reconcile fetched observations against their source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.operators.filters import filter_valid
from macropanel.operators.lookups import possible_matches
from macropanel.operators.resample import daily_values
from macropanel.schemas import ENTITY, ENTITY_SERIES, OBSERVATION_KEY
from macropanel.scratch import materialize


def reconcile(fetched_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Count matching, differing, fetched-only and stored-only dates per fetched entity and series.

    Stored dates outside the fetched date range are ignored. A Bloom filter drops nearly all other series and
    years during the scan, so shuffle size scales with the fetched ranges rather than the stored table.
    """
    fetched_daily = materialize(daily_values(fetched_df, ENTITY), "fetched")
    year = F.year("date")
    year_ranges = fetched_daily.groupBy(*ENTITY_SERIES).agg(
        F.sequence(F.min(year), F.max(year)).alias("years")
    )
    fetched_years = year_ranges.select(*ENTITY_SERIES, F.explode("years").alias("year"))
    stored_with_year = filter_valid(stored_df, not_null=ENTITY).withColumn("year", year)
    stored_daily = daily_values(
        possible_matches(stored_with_year, fetched_years, fetched_years.columns), ENTITY
    )

    def wrap_value(df: DataFrame, name: str) -> DataFrame:
        # A struct distinguishes a null value from a missing row and makes the comparison null-safe.
        return df.select(*OBSERVATION_KEY, F.struct("value").alias(name))

    fetched_value = F.col("copy")
    stored_value = F.col("original")
    fetched_date = F.when(fetched_value.isNotNull(), F.col("date"))
    series_window = Window.partitionBy(*ENTITY_SERIES)
    in_fetched_range = F.col("date").between(
        F.min(fetched_date).over(series_window), F.max(fetched_date).over(series_window)
    )
    return (
        wrap_value(fetched_daily, "copy")
        .join(wrap_value(stored_daily, "original"), list(OBSERVATION_KEY), "full")
        .withColumn("in_span", in_fetched_range)
        .filter("in_span")
        .groupBy(*ENTITY_SERIES)
        .agg(
            F.count_if(fetched_value == stored_value).alias("matching"),
            F.count_if(fetched_value != stored_value).alias("differing"),
            F.count_if(stored_value.isNull()).alias("only_fetched"),
            F.count_if(fetched_value.isNull()).alias("only_stored"),
        )
    )
