"""Run each live table over all data in an input directory. Output is written to a new shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macropanel.scratch import new_folder
from macropanel.sources.tables import table_path
from macropanel.streaming.feed import CURRENT_VALUES, REVISION_ALERTS, UPDATE_ACTIVITY
from macropanel.streaming.live_table import LiveTable
from macropanel.streaming.mortgage_spread import MORTGAGE_SPREAD
from macropanel.streaming.observations import KPIS, MONTHLY_LAST
from macropanel.streaming.run_progress import RUN_PROGRESS
from macropanel.streaming.sessions import RELEASE_SESSIONS

LIVE_TABLES = {
    "monthly_last": MONTHLY_LAST,
    "kpis": KPIS,
    "apply_updates": CURRENT_VALUES,
    "update_activity": UPDATE_ACTIVITY,
    "release_sessions": RELEASE_SESSIONS,
    "revision_alerts": REVISION_ALERTS,
    "mortgage_spread": MORTGAGE_SPREAD,
    "run_progress": RUN_PROGRESS,
}


def _catch_up_table(table: LiveTable, spark: SparkSession, data_dir: str) -> DataFrame:
    return table.catch_up(
        spark, table_path(data_dir, table.source), new_folder(spark, "live")
    )


def stream_monthly_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest observation per series and month from the observations stream."""
    return _catch_up_table(MONTHLY_LAST, spark, data_dir)


def stream_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's KPIs incrementally from the observations stream."""
    return _catch_up_table(KPIS, spark, data_dir)


def stream_apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the update feed and return the current value of every observation in it."""
    return _catch_up_table(CURRENT_VALUES, spark, data_dir)


def stream_update_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed's daily update volume, withdrawals and delays per series."""
    return _catch_up_table(UPDATE_ACTIVITY, spark, data_dir)


def stream_release_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each entity's updates into release sessions."""
    return _catch_up_table(RELEASE_SESSIONS, spark, data_dir)


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the releases that revise a published value by more than 0.5%."""
    return _catch_up_table(REVISION_ALERTS, spark, data_dir)


def stream_mortgage_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread between each mortgage-rate release and the latest ten-year yield release."""
    return _catch_up_table(MORTGAGE_SPREAD, spark, data_dir)


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each report run's progress from its log stream."""
    return _catch_up_table(RUN_PROGRESS, spark, data_dir)
