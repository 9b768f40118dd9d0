"""Pre-aggregate a snapshot to month-end quotes before applying the update feed.

An upsert never removes a date, so it either supersedes the month's last quote or has no effect on it. Only
a withdrawal can move the last quote to an earlier date, so only months with withdrawals need daily rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.dates import month_start
from macropanel.operators.lookups import (
    FILTER_KEYS,
    lookup,
    mark_possible_matches,
    may_broadcast,
)
from macropanel.plans.report.panel import monthly_quotes
from macropanel.schemas import REPORT_SERIES
from macropanel.scratch import materialize, materialize_measuring
from macropanel.session import small_scans


def split_snapshot(
    observations: DataFrame, updates: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return ``monthly_quotes`` for months without a withdrawal and daily rows for the rest, in a single scan.

    Each month appears in exactly one output. The second may include a few months without a withdrawal.
    """
    day = F.when(F.col("_has_withdrawal"), F.col("date"))
    flagged = _mark_withdrawals(observations, updates, by).withColumn("day", day)
    with small_scans(observations.sparkSession):
        quotes = materialize(monthly_quotes(flagged, [*by, "day"]), "quotes")

    series_cols = [
        F.col(name).alias(series_id) for series_id, name in REPORT_SERIES.items()
    ]
    daily_rows = (
        quotes.filter(F.col("day").isNotNull())
        .unpivot(list(by), series_cols, "series_id", "quote")
        .filter(F.col("quote").isNotNull())
        .select(*by, "series_id", "quote.*")
    )
    return quotes.filter(F.col("day").isNull()).drop("day"), daily_rows


def _mark_withdrawals(
    observations: DataFrame, updates: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add a ``_has_withdrawal`` flag for each panel's months with a withdrawal. False positives are possible."""
    join_keys = [*by, "month"]
    month = month_start("date").alias("month")
    # A null ``withdrawn`` flag also removes the observation, so treat it as a withdrawal.
    withdrawals = (
        updates.filter(F.coalesce("withdrawn", F.lit(True)))
        .select(*by, month)
        .distinct()
    )
    withdrawal_months, stats = materialize_measuring(
        withdrawals, "withdrawals", count=F.count(F.lit(1))
    )
    observations_with_month = observations.withColumn("month", month)
    if may_broadcast(observations.sparkSession) and stats["count"] <= FILTER_KEYS:
        return mark_possible_matches(
            observations_with_month, withdrawal_months, join_keys, "_has_withdrawal"
        )
    # This shuffles the observations but co-locates each month's rows, so partial aggregation remains effective.
    return lookup(
        observations_with_month,
        withdrawal_months.withColumn("_has_withdrawal", F.lit(True)),
        join_keys,
    )


def with_precedence(quotes: DataFrame, supersedes: Column) -> DataFrame:
    """Add a tie-breaker so ``merge_latest_quotes`` prefers quotes where ``supersedes`` is true on the same date."""

    def add_tie_breaker(quote: Column) -> Column:
        fields = (
            quote["date"].alias("date"),
            supersedes.alias("supersedes"),
            quote["value"].alias("value"),
        )
        return F.when(quote.isNotNull(), F.struct(*fields))

    return quotes.withColumns(
        {name: add_tie_breaker(F.col(name)) for name in REPORT_SERIES.values()}
    )
