"""Parse JSON records from files or from a table of query responses.

A response's ``body`` looks like ``{"columns": [...], "rows": [{...}, ...]}``. It is valid only if it
is one complete JSON object. A truncated body yields no records, since there is no way to tell what is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macropanel.functions import json_values
from macropanel.functions.json_values import configure_json_parsing
from macropanel.operators.filters import compute_once
from macropanel.schemas import UNKEYED_OBSERVATIONS_SCHEMA
from macropanel.sources.datasets import Dataset, write_split
from macropanel.sources.tables import Location

# The query service silently truncates JSON responses at this many records.
RESPONSE_ROW_CAP = 1000
_RECORD_ID_COLUMNS = ("response_id", "row_no", "entity_id")


def read_json_files(
    spark: SparkSession,
    path: Location,
    schema: StructType | None = None,
    lines: bool = False,
) -> DataFrame:
    """Read files that each contain a JSON array of records, or JSON Lines files if ``lines`` is set.

    Types are inferred unless ``schema`` is given. Only JSON Lines files are splittable across tasks.
    """
    return spark.read.json(
        str(path), schema=schema, multiLine=not lines, mode="FAILFAST"
    )


def parse_response_records(
    responses: DataFrame, schema: StructType = UNKEYED_OBSERVATIONS_SCHEMA
) -> DataFrame:
    """Return one row per record, cast to ``schema``. Fields that are missing or cannot be cast are null."""
    records = F.posexplode(
        _extract_records(json_values.parse_object(F.col("body")), schema)
    ).alias("row_no", "record")
    return (
        configure_json_parsing(responses)
        .select("response_id", "entity_id", records)
        .filter(F.col("record").isNotNull())
        .select(*_RECORD_ID_COLUMNS, *_cast_record_fields(schema))
    )


def _extract_records(document: Column, schema: StructType) -> Column:
    fields_ddl = ", ".join(f"`{name}`: variant" for name in schema.names)
    return json_values.get_field(document, "rows", f"array<struct<{fields_ddl}>>")


def _cast_record_fields(schema: StructType) -> list[Column]:
    return [
        json_values.as_field(F.col("record")[field.name], field) for field in schema
    ]


def load_responses(responses: DataFrame, out_dir: Location) -> dict[str, Dataset]:
    """Write parsed records to the ``records`` dataset and malformed responses to ``quarantine`` in one pass."""
    schema = UNKEYED_OBSERVATIONS_SCHEMA
    is_malformed = F.col("document").isNull()
    records = F.posexplode_outer(_extract_records(F.col("document"), schema)).alias(
        "row_no", "record"
    )
    df = (
        compute_once(
            configure_json_parsing(responses),
            "document",
            json_values.parse_object(F.col("body")),
        )
        .withColumn("dataset", F.when(is_malformed, "quarantine").otherwise("records"))
        .withColumn("body", F.when(is_malformed, F.col("body")))
        .select(*responses.columns, "dataset", records)
        .filter("dataset = 'quarantine' OR record IS NOT NULL")
        .select(*responses.columns, "dataset", "row_no", *_cast_record_fields(schema))
    )
    return write_split(
        df,
        out_dir,
        {
            "records": [*_RECORD_ID_COLUMNS, *schema.names],
            "quarantine": responses.columns,
        },
    )


def audit_responses(responses: DataFrame) -> DataFrame:
    """Classify each response as 'malformed', 'empty', 'at_cap' (possibly truncated) or 'ok'."""
    document = F.col("document")
    row_count = F.col("row_count")
    count_columns = {
        name: F.when(document.isNotNull(), json_values.array_length(document, json_key))
        for name, json_key in (("row_count", "rows"), ("column_count", "columns"))
    }
    status = (
        F.when(row_count.isNull(), "malformed")
        .when(row_count == 0, "empty")
        .when(row_count == RESPONSE_ROW_CAP, "at_cap")
        .otherwise("ok")
    )
    return (
        compute_once(
            configure_json_parsing(responses),
            "document",
            json_values.parse_object(F.col("body")),
        )
        .withColumns(count_columns)
        .select("response_id", status.alias("status"), *count_columns)
    )


def parse_untyped_records(body: Column) -> Column:
    """Parse a body's 'rows' array into maps of field name to variant. Non-object elements become null."""
    return json_values.get_field(
        json_values.parse_object(body), "rows", "array<map<string, variant>>"
    )


def infer_field_types(responses: DataFrame) -> DataFrame:
    """Infer the field types of each target table from all of its records, without sampling."""
    type_counts = (
        configure_json_parsing(responses)
        .withColumn("body", json_values.truncate_long_numbers(F.col("body")))
        .select(
            "target_name",
            F.explode(parse_untyped_records(F.col("body"))).alias("record"),
        )
        .select("target_name", F.explode("record").alias("field", "value"))
        .groupBy(
            "target_name", "field", json_values.value_kind(F.col("value")).alias("kind")
        )
        .count()
    )
    observed_types = F.array_sort(F.collect_list("kind"))
    inferred_type = (
        F.when(F.size(observed_types) == 0, "unknown")
        .when(F.size(observed_types) == 1, F.get(observed_types, 0))
        .when(observed_types == F.lit(["bigint", "double"]), "double")
        .when(observed_types == F.lit(["date", "string"]), "string")
        .otherwise("json")
    )
    return type_counts.groupBy("target_name", "field").agg(
        F.sum("count").alias("present_count"),
        F.sum(F.when(F.col("kind").isNull(), 0).otherwise(F.col("count"))).alias(
            "filled_count"
        ),
        inferred_type.alias("inferred_type"),
    )
