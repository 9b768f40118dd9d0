"""Helpers for building test tables and comparing results."""

import datetime as dt
import json
import math
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macropanel.schemas import TABLE_SCHEMAS
from macropanel.sources.versions import Versions
from macropanel.sql_text import load_sql

parse_date = dt.date.fromisoformat
parse_timestamp = dt.datetime.fromisoformat


def month(number, day_of_month=1):
    """Return a date ``number`` months after January 2010."""
    return dt.date(2010 + number // 12, number % 12 + 1, day_of_month)


def make_arrow_table(schema, rows):
    """Build an Arrow table, padding short rows with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(spark, rows, schema_ddl):
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def table(spark, name, rows):
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(TABLE_SCHEMAS[name], rows), TABLE_SCHEMAS[name]
    )


def write_tables(data_dir, **tables):
    """Write all input tables as Parquet to ``data_dir``; omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def _sort_key(row):
    non_float_key = [repr(cell) if not isinstance(cell, float) else "" for cell in row]
    return non_float_key, [cell for cell in row if isinstance(cell, float)]


def collect_sorted_rows(df):
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that two multisets of rows are equal, ignoring order. Either may be a DataFrame."""
    actual, expected = (
        (
            collect_sorted_rows(rows)
            if hasattr(rows, "collect")
            else sorted(map(tuple, rows), key=_sort_key)
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _rows_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _rows_close(actual, expected, tolerance):
    return len(actual) == len(expected) and all(
        (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual, expected)
    )


def assert_matches_sql(df, query_name, data_dir):
    """Assert that columns, types and rows match the reference SQL in DuckDB; return the row count."""
    actual = _sort_for_comparison(df.toArrow())
    expected = _sort_for_comparison(
        connect_duckdb(data_dir).sql(load_sql(query_name)).to_arrow_table()
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for column_name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_nested(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), column_name
        elif column_name == "json_value":
            actual_col, expected_col = (
                [text and json.loads(text) for text in col.to_pylist()]
                for col in (actual_col, expected_col)
            )
            assert actual_col == expected_col, column_name
        elif actual_col.type == expected_col.type == pa.float64():
            assert actual_col.is_null() == expected_col.is_null(), column_name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=column_name
            )
        else:
            assert actual_col == expected_col, column_name
    return actual.num_rows


def _sort_for_comparison(arrow_table):
    """Sort by non-float columns first so that rounding differences do not misalign rows."""
    sort_fields = [
        field for field in arrow_table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return arrow_table.sort_by([(field.name, "ascending") for field in sort_fields])


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df):
    """Execute ``df`` and count the shuffle records written. Reused exchanges are counted once."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


@contextmanager
def written_plans():
    """Capture the physical plan of each DataFrame written as Parquet, including streaming micro-batches."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def failing_commit(after_writing=False):
    """Inject a failure at the next commit, either just before or just after the version is recorded."""
    original_commit = Versions.commit

    def fail_commit(*args, **kwargs):
        if after_writing:
            original_commit(*args, **kwargs)
        raise OSError("stopped by the test")

    with mock.patch.object(Versions, "commit", fail_commit):
        yield
