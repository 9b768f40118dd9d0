"""A live table of release sessions: groups of an entity's updates separated by an inactivity gap.

Spark's session windows need a watermark to emit results, which would drop late updates. Instead, the
state stores aggregates per fixed time slot. A slot is no longer than the session gap, so its updates
always belong to the same session, and sessions can be built from the slot aggregates alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.dates import seconds_between, time_bucket
from macropanel.schemas import ENTITY, ENTITY_SERIES
from macropanel.sources.merged_table import MergeStrategy
from macropanel.streaming.live_table import (
    DerivedTable,
    LiveTable,
    first_arrivals,
    hash_buckets,
)

SESSION_GAP_SECONDS = 30 * 60
_SERIES_SLOT_KEY = (*ENTITY_SERIES, "slot")


def _to_intervals(updates: DataFrame) -> DataFrame:
    return updates.select(
        *ENTITY_SERIES,
        time_bucket(F.col("published_at"), SESSION_GAP_SECONDS).alias("slot"),
        F.col("published_at").alias("started_at"),
        F.col("published_at").alias("ended_at"),
        F.lit(1).alias("update_count"),
        F.col("date").alias("earliest_date"),
    )


def _aggregate_by_slot(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*_SERIES_SLOT_KEY).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("update_count").alias("update_count"),
        F.min("earliest_date").alias("earliest_date"),
    )


def _sessionize_releases(slots: DataFrame) -> DataFrame:
    entity_window = Window.partitionBy(*ENTITY).orderBy("started_at", "series_id")
    previous_end = F.max("ended_at").over(
        entity_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        seconds_between(F.col("started_at"), previous_end) > SESSION_GAP_SECONDS
    )
    return (
        slots.withColumn("after_pause", is_new_session)
        .withColumn("release", F.count_if("after_pause").over(entity_window))
        .groupBy(*ENTITY, "release")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("update_count").alias("update_count"),
            F.count_distinct("series_id").alias("series_count"),
            F.min("earliest_date").alias("earliest_date"),
        )
        .drop("release")
    )


RELEASE_SESSIONS = LiveTable(
    source="observation_updates",
    intake=first_arrivals,
    prepare=_to_intervals,
    folding=MergeStrategy(_SERIES_SLOT_KEY, _aggregate_by_slot),
    partition=hash_buckets("entity_id"),
    derived=DerivedTable(ENTITY, _sessionize_releases),
)
