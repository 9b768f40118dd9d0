"""Merge the update feed into observations.

The latest update for each observation is kept, ordered by ``published_at`` and then ``update_id``. The max
aggregation is order-independent and idempotent, so the feed can be batched arbitrarily or replayed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.operators.resample import daily_values
from macropanel.schemas import ENTITY, OBSERVATION_KEY
from macropanel.sources.merged_table import MergeStrategy, MergedTable
from macropanel.sources.tables import Location

# In order of precedence. The first two columns are null in snapshot rows, so any update supersedes them.
RELEASE_COLUMNS = ("published_at", "update_id", "withdrawn", "value")


def newest_releases(
    releases: DataFrame, key: Sequence[str] = OBSERVATION_KEY
) -> DataFrame:
    """Return the latest release for each observation, which may be a withdrawal."""
    latest_release = F.max(F.struct(*RELEASE_COLUMNS)).alias("newest")
    return releases.groupBy(*key).agg(latest_release).select(*key, "newest.*")


def in_force(releases: DataFrame) -> DataFrame:
    """Return the active observations by filtering withdrawals out of the ``newest_releases`` output."""
    active_releases = releases.filter(~F.col("withdrawn"))
    return active_releases.select(
        *OBSERVATION_KEY, "value", "update_id", "published_at"
    )


def apply_updates(
    observations: DataFrame, updates: DataFrame, by: Sequence[str] = ENTITY
) -> DataFrame:
    """Apply the feed's upserts and withdrawals, returning one row per panel, series and date."""
    join_keys = [*by, "series_id", "date"]
    latest_updates = newest_releases(updates, join_keys).select(
        *join_keys, F.struct("withdrawn", "value").alias("release")
    )
    has_no_update = F.col("release").isNull()
    return (
        daily_values(observations, by)
        .join(latest_updates, join_keys, "full")
        .filter(has_no_update | ~F.col("release.withdrawn"))
        .select(
            *join_keys,
            F.when(has_no_update, F.col("value"))
            .otherwise(F.col("release.value"))
            .alias("value"),
        )
    )


class ObservationStore:
    """A keyed observation table under ``root`` that is partitioned by year and supports upserts.

    Withdrawals are stored as tombstones so that an older update cannot restore a withdrawn key.
    """

    def __init__(self, spark: SparkSession, root: Location):
        self._table = MergedTable(
            spark, root, "year(date)", MergeStrategy(OBSERVATION_KEY, newest_releases)
        )

    def create(self, observations: DataFrame) -> None:
        """Write the initial snapshot if the table does not already exist."""
        if self._table.exists:
            return
        snapshot = daily_values(observations, ENTITY).select(
            *OBSERVATION_KEY,
            F.lit(None).cast("timestamp_ntz").alias("published_at"),
            F.lit(None).cast("bigint").alias("update_id"),
            F.lit(False).alias("withdrawn"),
            "value",
        )
        self._table.create(snapshot)

    def merge(self, updates: DataFrame) -> None:
        """Merge ``updates`` into the table. Cost scales with the size of the updates rather than the table."""
        self._table.merge(updates)

    def read(self) -> DataFrame:
        """Return the current observations, each with the ``update_id`` that set its value, if any."""
        return in_force(self._table.read()).drop("published_at")
