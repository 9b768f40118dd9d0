"""Load and export queries over a directory of input tables. Output is written to a new shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macropanel.operators.resample import daily_points, monthly_values
from macropanel.schemas import DEFAULT_START, ENTITY, REPORT_SERIES
from macropanel.scratch import new_folder
from macropanel.sources import (
    catalog,
    exports,
    inferred_tables,
    json_records,
    row_batches,
)
from macropanel.sources.datasets import write_dataset
from macropanel.sources.tables import open_source, read_table, table_path

YEARLY_MEANS_BY_KIND_SQL = """
    WITH entity_years AS (
        SELECT entity_id, series_id, year(month) AS calendar_year,
               count(*) AS value_count, sum(value) AS value_sum
        FROM monthly_values
        GROUP BY ALL
    )
    SELECT kind, series_id, calendar_year, title,
           count(*) AS entity_count,
           sum(value_count) AS value_count,
           sum(value_sum) / sum(value_count) AS mean_value
    FROM entity_years
    JOIN entities USING (entity_id)
    JOIN series_catalog USING (series_id)
    GROUP BY ALL
"""

ENRICHED_RATES_SQL = """
    SELECT entity_id, date, series_id, value, title, entity_name, tags, publisher
    FROM IDENTIFIER(:observations)
    JOIN IDENTIFIER(:series_catalog) USING (series_id)
    LEFT JOIN IDENTIFIER(:entities) USING (entity_id)
    WHERE unit = 'percent' AND date >= DATE '2010-01-01'
"""


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read selected columns of the observations table by its catalog name."""
    table = catalog.register_table(spark, data_dir, "observations")
    return open_source(spark, table).select("date", "series_id", "value")


def read_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entities table by path, using the nested schema stored in its files."""
    return open_source(spark, table_path(data_dir, "entities"))


def load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the report series since the default start date from the catalog into a staging table."""
    table = catalog.register_table(spark, data_dir, "observations")
    return catalog.load_series(
        spark, "report_input", table, REPORT_SERIES, DEFAULT_START
    )


def load_caller_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all rates since 2010, enriched with series and entity attributes, using caller-supplied SQL."""
    names = ("observations", "series_catalog", "entities")
    tables = {name: catalog.register_table(spark, data_dir, name) for name in names}
    return catalog.load_query(spark, "described_rates", ENRICHED_RATES_SQL, tables)


def stage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly values of every series in the staging table ``monthly_values``."""
    observations = read_table(spark, data_dir, "observations")
    return catalog.stage_table(monthly_values(observations, ENTITY), "monthly_values")


def query_tables(
    spark: SparkSession, data_dir: str, sql: str = YEARLY_MEANS_BY_KIND_SQL
) -> DataFrame:
    """Run ``sql`` against the staged monthly values and the entity and series dimension tables."""
    stage_table(spark, data_dir)
    dimensions = {
        name: read_table(spark, data_dir, name)
        for name in ("entities", "series_catalog")
    }
    return catalog.query_tables(spark, sql, **dimensions)


def create_and_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a catalog table from the snapshot, insert the update feed and summarize the result."""
    table = "macropanel_ledger"
    exports.build_ledger(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "observation_updates"),
        table,
        new_folder(spark, "ledger"),
    )
    return exports.summarize_ledger(spark.table(table))


def write_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily points of every series as a named dataset and read it back."""
    points = daily_points(read_table(spark, data_dir, "observations"), ENTITY)
    return write_dataset(points, new_folder(spark, "export"), "daily_points").read(
        spark
    )


def export_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the observations by year and compute control totals from the exported data."""
    observations = read_table(spark, data_dir, "observations")
    export = exports.export_by_year(
        observations, new_folder(spark, "export"), "observations"
    )
    return exports.compute_control_totals(export.read(spark))


def export_entity_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dataset with one nested record per entity and read it back."""
    bundles = exports.build_entity_bundles(
        read_table(spark, data_dir, "entities"),
        read_table(spark, data_dir, "observations"),
    )
    return write_dataset(bundles, new_folder(spark, "export"), "entity_bundles").read(
        spark
    )


def read_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON responses into typed observations, quarantining malformed bodies."""
    responses = read_table(spark, data_dir, "query_responses")
    return json_records.load_responses(responses, new_folder(spark, "load"))[
        "records"
    ].read(spark)


def audit_json_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which JSON responses are malformed, empty or possibly truncated."""
    return json_records.audit_responses(read_table(spark, data_dir, "query_responses"))


def infer_json_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types of each staging table loaded from JSON."""
    return json_records.infer_field_types(
        read_table(spark, data_dir, "query_responses")
    )


def load_inferred_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON into staging tables with inferred schemas and return their unpivoted cells."""
    tables = inferred_tables.load_inferred_tables(
        read_table(spark, data_dir, "query_responses")
    )
    return inferred_tables.unpivot_tables(spark, tables)


def unnest_json_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every batch of positional rows into rows with named, typed columns."""
    return row_batches.unnest_json_rows(read_table(spark, data_dir, "row_batches"))


def write_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the positional rows as one dataset per name and read them back."""
    batches = read_table(spark, data_dir, "row_batches")
    written_df = row_batches.write_row_batches(batches, new_folder(spark, "rows"))
    return written_df.select(
        "batch_id",
        "row_no",
        "dataset",
        *row_batches.OBSERVATIONS_WITH_NOTE_SCHEMA.names,
    )
