"""Run ingestion checks on a directory of input tables. Output is written to a new shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macropanel.plans.intake import downloads, reconciliation, validation
from macropanel.scratch import new_folder
from macropanel.sources.json_records import parse_response_records
from macropanel.sources.tables import open_source, read_table, read_tables, table_path


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate observations and return the quarantined rows with their rejection reasons."""
    raw_df = open_source(spark, table_path(data_dir, "observations"))
    reference_tables = read_tables(spark, data_dir, "series_catalog", "entities")
    result = validation.validate_observations(
        raw_df, *reference_tables, new_folder(spark, "validated")
    )
    return result.quarantine.read(spark)


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile observations fetched as JSON against the stored observations."""
    responses, observations = read_tables(
        spark, data_dir, "query_responses", "observations"
    )
    return reconciliation.reconcile(parse_response_records(responses), observations)


def screen_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each requested URL points to a public web host."""
    tables = read_tables(spark, data_dir, "fetch_requests", "host_addresses")
    return downloads.validate_urls(*tables).select("request_id", "host", "verdict")


def landing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sanitized filename for each download request."""
    requests = read_table(spark, data_dir, "fetch_requests")
    return downloads.add_landing_filenames(requests).select("request_id", "filename")


def plan_url_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``ingest`` and ``refused`` datasets and return each download request's outcome."""
    plan = downloads.plan_ingest(
        *read_tables(spark, data_dir, "fetch_requests", "host_addresses")
    )
    downloads.write_ingest_lists(plan, new_folder(spark, "ingest"))
    return plan.drop("url")
