"""Catalog tables and working tables (temporary views) for ad-hoc SQL."""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import time
import uuid
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from macropanel.functions.dates import date_parameter
from macropanel.operators.filters import filter_series, filter_since
from macropanel.schemas import TABLE_SCHEMAS
from macropanel.scratch import materialize, get_scratch_dir
from macropanel.sources.files import qualify_path
from macropanel.sources.tables import Location, table_path

log = logging.getLogger(__name__)


def register_table(spark: SparkSession, data_dir: Location, name: str) -> str:
    """Register an input table as an external table and return its catalog name.

    The name includes a hash of the path to avoid collisions with other tables.
    """
    path = qualify_path(spark, table_path(data_dir, name))
    table = f"{name}_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    if spark.catalog.tableExists(table):
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(
            table, path=path, source="parquet", schema=TABLE_SCHEMAS[name]
        )
    return table


def register_working_table(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the temporary view ``name`` from ``df`` and log its row count."""
    df.createOrReplaceTempView(name)
    log.info("loaded %s: %d rows", name, df.count())
    return df.sparkSession.table(name)


def load_query(
    spark: SparkSession,
    name: str,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run ``sql`` with ``parameters`` bound to its ``:markers`` and register the full result as ``name``.

    The result is materialized first, so later source changes do not affect it, and a failed statement
    leaves the existing temporary view in place.
    """
    start_time = time.perf_counter()
    snapshot_df = _snapshot(spark.sql(sql, args=dict(parameters or {})))
    log.info(
        "ran in %.1f s: %s", time.perf_counter() - start_time, " ".join(sql.split())
    )
    return register_working_table(snapshot_df, name)


def _snapshot(df: DataFrame) -> DataFrame:
    """Materialize columns by position to allow duplicate names; checkpoint if Parquet does not support a type."""
    try:
        return materialize(
            df.toDF(*map("c{}".format, range(len(df.columns)))), "loaded"
        ).toDF(*df.columns)
    except AnalysisException as error:
        if error.getCondition() != "UNSUPPORTED_DATA_TYPE_FOR_DATASOURCE":
            raise
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_scratch_dir(df.sparkSession))
    return df.checkpoint()


def load_series(
    spark: SparkSession,
    name: str,
    table: str,
    series_ids: Iterable[str],
    start_date: str | dt.date,
) -> DataFrame:
    """Register the selected series of ``table``, from ``start_date`` onward, as the temporary view ``name``."""
    start = date_parameter(start_date)
    return register_working_table(
        filter_since(filter_series(spark.table(table), series_ids), start), name
    )


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` and register it as the temporary view ``name``, replacing any existing view."""
    staged_df = materialize(df, "staged")
    staged_df.createOrReplaceTempView(name)
    return staged_df


def drop_working_table(spark: SparkSession, name: str) -> bool:
    """Drop the temporary view ``name`` and return whether it existed."""
    return spark.catalog.dropTempView(name)


def query_tables(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register ``tables`` as temporary views alongside the existing ones, then run ``sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def create_table(df: DataFrame, table: str, out_dir: Location) -> None:
    """Create an external table from ``df`` in a new subdirectory of ``out_dir``.

    An existing external table of the same name is replaced, but its files are kept. Raises
    ``ValueError`` for a managed table, because dropping it would delete its data.
    """
    spark = df.sparkSession
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType != "EXTERNAL"
    ):
        raise ValueError(f"{table} exists and is not an external table")
    path = qualify_path(spark, f"{out_dir}/table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", args={"table": table})
    spark.catalog.createTable(
        table, path=path, source="parquet", schema=df.schema.toNullable()
    )


def insert_rows(df: DataFrame, table: str) -> None:
    """Append ``df`` to an existing catalog table, matching columns by name."""
    df.select(*df.sparkSession.table(table).columns).write.insertInto(table)
