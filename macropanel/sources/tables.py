"""Batch and streaming readers for input tables."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from macropanel.schemas import TABLE_SCHEMAS
from macropanel.sources import files

Location = str | os.PathLike[str]
Source = Location | DataFrame


def table_path(data_dir: Location, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: Location, name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: Location, *names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, path: Location, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive at ``path`` with the schema of the table ``name``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, str(path)):
        # The streaming file source rejects a single file path, but accepts a glob matching only that file.
        path = re.sub(r"[^/]+\Z", r"{\g<0>}", str(path))
    return reader.parquet(str(path))


def open_source(spark: SparkSession, source: Source) -> DataFrame:
    """Return a DataFrame unchanged, or read ``source`` as a Parquet path if it has a slash, else as a table name."""
    if isinstance(source, DataFrame):
        return source
    return (
        spark.read.parquet(str(source))
        if "/" in str(source)
        else spark.table(str(source))
    )


def describe_source(source: Source) -> str:
    return "<DataFrame>" if isinstance(source, DataFrame) else str(source)
