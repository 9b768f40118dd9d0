"""Revision jobs over a directory of input tables. Output is written to a new shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macropanel.plans.report.dashboard import union_datasets
from macropanel.plans.report.publish import publish_report
from macropanel.plans.revisions import history, merge, refresh
from macropanel.scratch import new_folder
from macropanel.sources.datasets import write_dataset
from macropanel.sources.tables import read_table, read_tables, table_path

_SNAPSHOT_AND_FEED = ("observations", "observation_updates")


def merge_observation_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update feed into the stored snapshot and return the current observations."""
    observations, updates = read_tables(spark, data_dir, *_SNAPSHOT_AND_FEED)
    store = merge.ObservationStore(spark, new_folder(spark, "store"))
    store.create(observations)
    store.merge(updates)
    return store.read()


def observation_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of every updated observation and read it back."""
    vintages = history.build_observation_vintages(
        *read_tables(spark, data_dir, *_SNAPSHOT_AND_FEED)
    )
    return write_dataset(vintages, new_folder(spark, "history"), "vintages").read(spark)


def revision_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and direction of revisions to each series' first releases."""
    return history.revision_stats(read_table(spark, data_dir, "observation_updates"))


def real_rate_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time headline real rate as of each month end."""
    return history.real_rate_as_known(
        *read_tables(spark, data_dir, *_SNAPSHOT_AND_FEED)
    )


def refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report, refresh it from the feed and return the months whose real rate changed."""
    source, feed = (table_path(data_dir, name) for name in _SNAPSHOT_AND_FEED)
    out_dir = new_folder(spark, "report")
    before = publish_report(spark, source, out_dir).datasets["fisher_gap"]
    after = refresh.refresh_report(spark, source, feed, out_dir).datasets["fisher_gap"]
    return refresh.find_changed_months(before.read(spark), after.read(spark))


def refresh_single_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a report with all observations in one panel, refresh it from the feed and read it back."""
    source, feed = (table_path(data_dir, name) for name in _SNAPSHOT_AND_FEED)
    out_dir = new_folder(spark, "report")
    publish_report(spark, source, out_dir, by=())
    return union_datasets(
        refresh.refresh_report(spark, source, feed, out_dir).read(spark), ()
    )
