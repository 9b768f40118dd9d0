"""Report queries over a directory of input tables. Output is written to a new shared directory."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.plans.report import (
    dashboard,
    panel,
    provenance,
    publish,
    requests,
    summaries,
)
from macropanel.schemas import DEFAULT_START, ENTITY
from macropanel.scratch import new_folder
from macropanel.sources.datasets import write_dataset
from macropanel.sources.json_records import parse_response_records
from macropanel.sources.tables import Source, read_table, table_path


def _publish_one(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = summaries.DATASET_BUILDERS[name](real_rate_metrics(spark, data_dir))
    return write_dataset(df, new_folder(spark, "report"), name).read(spark)


def _publish_all(
    spark: SparkSession, source: Source, by: Sequence[str] = ENTITY
) -> dict[str, DataFrame]:
    return publish.publish_report(
        spark, source, new_folder(spark, "report"), by=by
    ).read(spark)


def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free, forward-filled monthly panel of each entity's five series."""
    return panel.monthly_panel(read_table(spark, data_dir, "observations"))


def real_rate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inflation and real rates for each entity's valid months."""
    return panel.compute_monthly_metrics(read_table(spark, data_dir, "observations"))


def fisher_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the monthly yield, inflation and real rate."""
    return _publish_one(spark, data_dir, "fisher_gap")


def deposit_vs_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the latest mortgage and deposit yields."""
    return _publish_one(spark, data_dir, "deposit_vs_loan")


def rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the six-month real rate trend."""
    return _publish_one(spark, data_dir, "trend")


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the headline metrics."""
    return _publish_one(spark, data_dir, "kpis")


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the headline metrics for display."""
    return summaries.kpi_summary(summaries.kpis(real_rate_metrics(spark, data_dir)))


def headline_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation date of each input to the headline metrics."""
    return provenance.build_headline_provenance(
        read_table(spark, data_dir, "observations")
    )


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full report for every entity and return the union of its four datasets."""
    return dashboard.union_datasets(
        _publish_all(spark, table_path(data_dir, "observations"))
    )


def publish_single_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report with all observations as one panel and return the union of its four datasets."""
    return dashboard.union_datasets(
        _publish_all(spark, table_path(data_dir, "observations"), ()), ()
    )


def report_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report and build the dashboard's chart rows from its datasets."""
    return dashboard.build_chart_rows(
        _publish_all(spark, table_path(data_dir, "observations"))
    )


def dashboard_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish reports starting in 2010 and 2015 to one directory, running the dashboard queries after each."""
    out_dir = new_folder(spark, "report")

    def publish_and_query(start_date: dt.date) -> DataFrame:
        publish.publish_report(
            spark, table_path(data_dir, "observations"), out_dir, start_date
        )
        tables = {
            name: dashboard.query_report(spark, out_dir, sql)
            for name, sql in dashboard.STATEMENTS.items()
        }
        return dashboard.union_datasets(tables).select(
            F.lit(start_date).alias("start_date"), "*"
        )

    return publish_and_query(DEFAULT_START).union(
        publish_and_query(dt.date(2015, 1, 1))
    )


def report_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a report from the JSON responses and return its monthly ``fisher_gap`` dataset."""
    records = parse_response_records(read_table(spark, data_dir, "query_responses"))
    return _publish_all(spark, records)["fisher_gap"]


def report_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each report request, using the request's start date."""
    return requests.process_report_requests(
        read_table(spark, data_dir, "report_runs"),
        read_table(spark, data_dir, "observations"),
    )
