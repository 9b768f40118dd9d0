"""Live tables over the observations stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.dates import month_start
from macropanel.operators.filters import filter_valid
from macropanel.operators.resample import latest_quote, merge_latest_quotes
from macropanel.plans.report.panel import (
    monthly_quotes,
    compute_monthly_metrics_from_quotes,
)
from macropanel.plans.report.summaries import kpis
from macropanel.schemas import ENTITY, ENTITY_SERIES, REPORT_SERIES
from macropanel.sources.merged_table import MergeStrategy
from macropanel.streaming.live_table import DerivedTable, LiveTable, hash_buckets

_SERIES_MONTH_KEY = (*ENTITY_SERIES, "month")


def _prepare_monthly_rows(observations: DataFrame) -> DataFrame:
    valid_df = filter_valid(observations, not_null=["date", "series_id"])
    return valid_df.withColumns({"month": month_start("date"), "row_count": F.lit(1)})


def _aggregate_by_month(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*_SERIES_MONTH_KEY)
        .agg(latest_quote().alias("last"), F.sum("row_count").alias("row_count"))
        .select(*_SERIES_MONTH_KEY, "last.*", "row_count")
    )


# The latest observation and the row count per entity, series and month.
MONTHLY_LAST = LiveTable(
    source="observations",
    prepare=_prepare_monthly_rows,
    folding=MergeStrategy(_SERIES_MONTH_KEY, _aggregate_by_month),
    partition="year(month)",
    view=lambda monthly_df: monthly_df.withColumnsRenamed(
        {"date": "last_date", "value": "month_value"}
    ),
)

# KPIs per entity. The report needs only the latest observations of each month, so the state
# stores only those, and the batch implementation computes the KPIs from them.
KPIS = LiveTable(
    source="observations",
    prepare=monthly_quotes,
    folding=MergeStrategy(
        [*ENTITY, "date"],
        lambda rows: merge_latest_quotes(rows, REPORT_SERIES.values(), ENTITY),
    ),
    partition=hash_buckets("entity_id"),
    derived=DerivedTable(
        ENTITY, lambda quotes: kpis(compute_monthly_metrics_from_quotes(quotes))
    ),
)
