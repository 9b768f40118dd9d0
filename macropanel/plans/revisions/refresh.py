"""Incrementally refresh a published report from the update feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.dates import month_start
from macropanel.operators.filters import filter_valid
from macropanel.operators.lookups import possible_matches
from macropanel.operators.resample import merge_latest_quotes
from macropanel.plans.report.panel import (
    monthly_quotes,
    filter_report_input,
    compute_monthly_metrics_from_quotes,
)
from macropanel.plans.report.publish import (
    UNPUBLISHED_COLUMNS,
    Report,
    get_current_report,
    write_report,
)
from macropanel.plans.report.summaries import fisher_gap, build_report_tables
from macropanel.plans.revisions.merge import apply_updates
from macropanel.plans.revisions.month_ends import split_snapshot, with_precedence
from macropanel.schemas import ENTITY, REPORT_SERIES
from macropanel.scratch import cached, materialize
from macropanel.sources.tables import Location, Source, open_source


def refresh_report(
    spark: SparkSession, source: Source, feed: Source, out_dir: Location
) -> Report:
    """Refresh the report in ``out_dir`` to match a full recompute of ``source`` with ``feed`` applied.

    ``source`` is the report's original input and ``feed`` contains all subsequent updates. Only updated panels
    are recomputed; the others keep their existing rows. A report without grouping keys is a single panel.
    ``source`` is scanned once. The previous report remains current until the new one is fully written.
    """
    previous_report = get_current_report(spark, out_dir)
    by = list(previous_report.by)
    observations, updates = (
        filter_report_input(open_source(spark, src), previous_report.start_date)
        for src in (source, feed)
    )
    updated_months = materialize(
        updates.select(*by, month_start("date").alias("date"), "withdrawn").distinct(),
        "touched",
    )
    if by:
        updated_panels = materialize(updated_months.select(*by).distinct(), "panels")
        candidates = possible_matches(
            filter_valid(observations, not_null=by), updated_panels, by
        )
        monthly_metrics = _filter_to_panels(
            _recompute_monthly_metrics(candidates, updates, updated_months, by),
            updated_panels,
            by,
        )
    else:
        monthly_metrics = _recompute_monthly_metrics(
            observations, updates, updated_months, by
        )

    with cached(monthly_metrics.drop(*UNPUBLISHED_COLUMNS)) as metrics:
        tables = build_report_tables(metrics, by)
        if by:
            for name, existing_rows in previous_report.read(spark).items():
                tables[name] = existing_rows.join(
                    updated_panels, by, "left_anti"
                ).unionByName(tables[name])
            tables["fisher_gap"] = fisher_gap(tables["fisher_gap"].repartition(*by), by)
        return write_report(
            tables, out_dir, [source, feed], previous_report.start_date, by
        )


def _recompute_monthly_metrics(
    observations: DataFrame,
    updates: DataFrame,
    updated_months: DataFrame,
    by: Sequence[str],
) -> DataFrame:
    """Apply ``updates`` and compute metrics for valid months. Only months with a withdrawal need daily rows."""
    month_end_quotes, daily_rows = split_snapshot(observations, updated_months, by)
    updated_quotes = monthly_quotes(apply_updates(daily_rows, updates, by), by)
    quotes = with_precedence(month_end_quotes, F.lit(False)).unionByName(
        with_precedence(updated_quotes, F.lit(True))
    )
    if by:
        # Repartition by panel so the monthly quote aggregation and the window functions share one shuffle.
        quotes = quotes.repartition(*by)
    return compute_monthly_metrics_from_quotes(
        merge_latest_quotes(quotes, REPORT_SERIES.values(), by), by
    )


def _filter_to_panels(
    monthly_metrics: DataFrame, panels: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Filter ``monthly_metrics`` to ``panels``. Rows with a null key are kept, as they can only come from updates."""
    has_null_key = F.array_contains(F.array(*map(F.isnull, by)), True)
    flagged = monthly_metrics.join(
        panels.withColumn("_touched", F.lit(True)), list(by), "left"
    )
    return flagged.filter(F.col("_touched") | has_null_key).drop("_touched")


def find_changed_months(
    before: DataFrame, after: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Compare two ``fisher_gap`` datasets and return the months that were 'added', 'removed' or 'revised'."""
    join_keys = [*ENTITY, "date"]
    old_rate = F.col("old_real_rate")
    new_rate = F.col("new_real_rate")
    change_type = (
        F.when(old_rate.isNull(), "added")
        .when(new_rate.isNull(), "removed")
        .when(F.abs(new_rate - old_rate) > tolerance, "revised")
    )
    return (
        before.select(*join_keys, F.col("real_rate_10y").alias("old_real_rate"))
        .join(
            after.select(*join_keys, F.col("real_rate_10y").alias("new_real_rate")),
            join_keys,
            "full",
        )
        .select(*join_keys, change_type.alias("change"), old_rate, new_rate)
        .filter(F.col("change").isNotNull())
    )
