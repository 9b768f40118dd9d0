"""Process a batch of report requests, each with its own entity and start date, in one pass.

A later start date only filters out months; it does not change their metrics. A month is retained if its
yield and base price index were both observed on or after the start date. Each entity's report is
therefore computed once and aggregated for every possible first month, and each request is joined to
the result for its start date. This avoids a cost proportional to request count times history length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.dates import iso_date
from macropanel.operators.lookups import interval_join
from macropanel.operators.recency import recency_rank
from macropanel.plans.report.provenance import build_monthly_provenance
from macropanel.plans.report.summaries import TREND_MONTHS
from macropanel.schemas import DEFAULT_START, ENTITY


def process_report_requests(runs: DataFrame, observations: DataFrame) -> DataFrame:
    """Return one row per run with its status ('ok', 'empty' or 'bad_start_date') and key report metrics."""
    raw_start = F.col("start_date")
    default_start = F.lit(DEFAULT_START)
    parsed_start = F.when(raw_start.isNull(), default_start).otherwise(
        iso_date(raw_start)
    )
    requests = runs.select(
        "run_id",
        "entity_id",
        F.when(parsed_start < default_start, default_start)
        .otherwise(parsed_start)
        .alias("start"),
    )
    joined = interval_join(
        requests,
        _compute_results_by_start_date(observations),
        ENTITY,
        "start",
        bin_days=128,
    )

    has_valid_start = F.col("start").isNotNull()
    status = (
        F.when(~has_valid_start, "bad_start_date")
        .when(F.col("valid_months").isNull(), "empty")
        .otherwise("ok")
    )
    return joined.select(
        "run_id",
        status.alias("status"),
        F.when(has_valid_start, F.zeroifnull("valid_months")).alias("valid_months"),
        "first_month",
        "last_observation_date",
        "current_real_rate_10y",
        "trend_delta",
    )


def _compute_results_by_start_date(observations: DataFrame) -> DataFrame:
    """Compute report metrics per entity for each start date range with at least one valid month."""
    metrics = build_monthly_provenance(observations).withColumn(
        "latest_start", F.least("yield_date", "base_date")
    )
    desc_window = Window.partitionBy(*ENTITY).orderBy(F.desc("date"))
    running_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rate = F.col("real_rate_10y")
    trend_period = F.ceil(F.col("recency") / TREND_MONTHS)
    recent_avg, prior_avg = (
        F.avg(F.when(trend_period == period, rate)).over(running_window)
        for period in (1, 2)
    )
    earliest_start = F.date_add(F.lead("latest_start").over(desc_window), 1)
    return recency_rank(metrics, "real_rate_10y", ENTITY).select(
        *ENTITY,
        F.coalesce(earliest_start, F.lit(DEFAULT_START)).alias("valid_from"),
        F.col("latest_start").alias("valid_through"),
        F.col("recency").cast("bigint").alias("valid_months"),
        F.col("date").alias("first_month"),
        F.first("date").over(running_window).alias("last_observation_date"),
        F.first(rate).over(running_window).alias("current_real_rate_10y"),
        (recent_avg - prior_avg).alias("trend_delta"),
    )
