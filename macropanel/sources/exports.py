"""Export observations as a catalog table, a dataset partitioned by year, or nested records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.schemas import OBSERVATIONS_SCHEMA
from macropanel.sources.catalog import create_table, insert_rows
from macropanel.sources.datasets import Dataset, write_dataset
from macropanel.sources.tables import Location


def build_ledger(
    observations: DataFrame, updates: DataFrame, table: str, out_dir: Location
) -> None:
    """Create a catalog table from the snapshot, then append the deduplicated feed updates, excluding withdrawals."""
    create_table(observations.withColumn("origin", F.lit("snapshot")), table, out_dir)
    published_updates = (
        updates.filter(~F.col("withdrawn"))
        .select("update_id", *OBSERVATIONS_SCHEMA.names)
        .distinct()
    )
    insert_rows(published_updates.withColumn("origin", F.lit("feed")), table)


def summarize_ledger(ledger: DataFrame) -> DataFrame:
    """Compute the ledger's counts and date range per origin (snapshot or feed) and series."""
    return ledger.groupBy("origin", "series_id").agg(
        F.count("*").alias("row_count"),
        F.count("value").alias("value_count"),
        F.count_distinct("entity_id").alias("entity_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def export_by_year(observations: DataFrame, out_dir: Location, name: str) -> Dataset:
    """Write all observations unchanged, partitioned by year, without a shuffle."""
    with_year_df = observations.withColumn("calendar_year", F.year("date"))
    return write_dataset(with_year_df, out_dir, name, partition_by=["calendar_year"])


def compute_control_totals(export_df: DataFrame) -> DataFrame:
    """Compute control totals per year and series so that consumers can reconcile an export."""
    return export_df.groupBy("calendar_year", "series_id").agg(
        F.count("*").alias("row_count"),
        F.count("value").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("value_sum"),
    )


def build_entity_bundles(entities: DataFrame, observations: DataFrame) -> DataFrame:
    """Build one nested record per registered entity, including the series it reports."""
    entity_stats = (
        observations.groupBy("entity_id", "series_id")
        .agg(F.count("*").alias("row_count"), F.max("date").alias("last_date"))
        .groupBy("entity_id")
        .agg(
            F.sort_array(F.collect_list("series_id")).alias("series_ids"),
            F.sum("row_count").alias("observation_count"),
            F.max("last_date").alias("latest_date"),
        )
    )
    return entities.join(entity_stats, "entity_id", "left").select(
        "entity_id",
        "entity_name",
        "tags",
        "publisher",
        F.coalesce("series_ids", F.array().cast("array<string>")).alias("series_ids"),
        F.zeroifnull("observation_count").alias("observation_count"),
        "latest_date",
    )
