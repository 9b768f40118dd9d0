"""Live tables over the update feed: current values, daily activity and revision alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.dates import time_bucket, whole_seconds_between
from macropanel.operators.blocked import max_before, with_running_aggregates
from macropanel.plans.revisions.history import RELEASE_BLOCK_SECONDS, valued_releases
from macropanel.plans.revisions.merge import RELEASE_COLUMNS, in_force, newest_releases
from macropanel.schemas import OBSERVATION_KEY
from macropanel.sources.merged_table import MergeStrategy
from macropanel.streaming.live_table import DerivedTable, LiveTable, first_arrivals

LATE_AFTER_SECONDS = 3600
_SERIES_DAY_KEY = ("series_id", "published_day")


def _prepare_update_activity(updates: DataFrame) -> DataFrame:
    delay = whole_seconds_between(F.col("received_at"), F.col("published_at"))
    return updates.select(
        "series_id",
        F.col("published_at").cast("date").alias("published_day"),
        F.lit(1).alias("update_count"),
        F.col("withdrawn").cast("int").alias("withdrawn_count"),
        (delay > LATE_AFTER_SECONDS).cast("int").alias("late_count"),
        delay.alias("max_delay_seconds"),
    )


def _aggregate_daily_activity(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_SERIES_DAY_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in ("update_count", "withdrawn_count", "late_count")
        ),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )


def revision_alerts(releases: DataFrame, threshold: float = 0.005) -> DataFrame:
    """Filter deduplicated ``releases`` to those whose relative change from the previous value exceeds ``threshold``."""
    order_cols = ["published_at", "update_id"]
    with_previous = with_running_aggregates(
        releases,
        by=OBSERVATION_KEY,
        order=order_cols,
        block=time_bucket(F.col("published_at"), RELEASE_BLOCK_SECONDS),
        previous=max_before(F.struct(*order_cols, "value")),
    )
    previous_value = F.col("previous.value")
    return with_previous.filter(
        F.abs(F.col("value") - previous_value) > threshold * F.abs(previous_value)
    ).select(
        "update_id", *OBSERVATION_KEY, previous_value.alias("previous_value"), "value"
    )


# The latest value of every observation in the feed. A withdrawal deletes its row from the table
# and leaves a tombstone in the state, so older updates that arrive late cannot reinsert it.
CURRENT_VALUES = LiveTable(
    source="observation_updates",
    prepare=lambda updates: updates.select(*OBSERVATION_KEY, *RELEASE_COLUMNS),
    folding=MergeStrategy(OBSERVATION_KEY, newest_releases),
    partition="year(date)",
    view=in_force,
)

# Update volume, withdrawals and delivery delays per series and publication day.
UPDATE_ACTIVITY = LiveTable(
    source="observation_updates",
    intake=first_arrivals,
    prepare=_prepare_update_activity,
    folding=MergeStrategy(_SERIES_DAY_KEY, _aggregate_daily_activity),
    partition="year(published_day)",
)

# Releases that revise a previously published value by more than 0.5%.
REVISION_ALERTS = LiveTable(
    source="observation_updates",
    prepare=valued_releases,
    folding=MergeStrategy(["update_id"], lambda releases: releases.distinct()),
    partition="year(date)",
    derived=DerivedTable(OBSERVATION_KEY, revision_alerts),
)
