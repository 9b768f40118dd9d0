"""Parse and write batches of positional rows: a JSON array of arrays with a separate list of column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from macropanel.functions import json_values
from macropanel.schemas import OBSERVATIONS_SCHEMA
from macropanel.sources.datasets import SAFE_NAME_PATTERN, commit_manifest
from macropanel.sources.tables import Location
from macropanel.sources.versions import Versions

OBSERVATIONS_WITH_NOTE_SCHEMA = StructType(
    [*OBSERVATIONS_SCHEMA, StructField("note", StringType())]
)


def unnest_json_rows(
    batches: DataFrame,
    schema: StructType = OBSERVATIONS_WITH_NOTE_SCHEMA,
    passthrough_cols: Sequence[str] = ("batch_id", "dataset"),
) -> DataFrame:
    """Explode ``rows_json`` into one row per inner array, with its index ``row_no`` and ``passthrough_cols``.

    Each field of ``schema`` is read from the position of its name in ``column_names``. It is null if
    the name is missing, the row is too short or the cell has the wrong type. A batch that is not an
    array of arrays produces no rows.
    """
    document = json_values.parse_document(F.col("rows_json"))
    elements = json_values.get_root_value(document, "array<array<variant>>")
    rows = F.get(
        F.filter(
            F.array(elements), lambda batch_rows: F.forall(batch_rows, F.isnotnull)
        ),
        0,
    )
    positions = F.array(
        *(F.array_position("column_names", name) - 1 for name in schema.names)
    )
    cells = (F.get("cells", F.col("places")[index]) for index in range(len(schema)))
    return (
        json_values.configure_json_parsing(batches)
        .withColumn("places", positions.cast("array<int>"))
        .select(
            *passthrough_cols, "places", F.posexplode(rows).alias("row_no", "cells")
        )
        .select(*passthrough_cols, "row_no", *map(json_values.as_field, cells, schema))
    )


def write_row_batches(
    batches: DataFrame,
    out_dir: Location,
    schema: StructType = OBSERVATIONS_WITH_NOTE_SCHEMA,
) -> DataFrame:
    """Write one dataset per ``dataset`` name in a single pass and read the rows back.

    Each dataset replaces any existing one with the same name, even if the new one is empty.
    """
    spark = batches.sparkSession
    rows = unnest_json_rows(batches, schema)
    versions = Versions(spark, out_dir)
    folder = versions.new_folder()
    partition_value = _folder_name(F.col("dataset"))
    path = f"{versions.root}/{folder}/rows"
    # Rebalancing coalesces a small dataset into one file and splits a large one across tasks.
    rows.withColumn("_name", partition_value).hint("rebalance", "_name").write.parquet(
        path, partitionBy="_name"
    )
    written_df = spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    counts = (
        written_df.unionByName(batches.select("dataset"), allowMissingColumns=True)
        .groupBy("dataset")
        .agg(F.count("row_no").alias("row_count"))
    )
    metadata = {
        "path": F.concat(F.lit(f"{folder}/rows/_name="), partition_value),
        "schema": F.lit(rows.schema.toDDL()),
    }
    commit_manifest(
        versions,
        folder,
        counts.withColumns(metadata).withColumnRenamed("dataset", "name"),
    )
    return written_df


def _folder_name(dataset: Column) -> Column:
    """Return the dataset name if it is path-safe, otherwise a hash that cannot collide with a safe name."""
    is_safe = dataset.rlike(rf"\A{SAFE_NAME_PATTERN}\z")
    return F.when(is_safe, dataset).otherwise(
        F.concat(F.lit("-"), F.sha2(dataset, 256))
    )
