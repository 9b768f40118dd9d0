"""Load JSON responses into temporary views, with schemas inferred from their records."""

from __future__ import annotations

import functools
import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions import json_values
from macropanel.scratch import materialize
from macropanel.sources.catalog import register_working_table
from macropanel.sources.json_records import infer_field_types, parse_untyped_records

# Every inferred table starts with these columns, which identify the source of each record.
LINEAGE_COLUMNS = ("_response_id", "_row_no")


class InferredTable(NamedTuple):
    """A temporary view's SQL-quoted name and the inferred type of each column after ``LINEAGE_COLUMNS``."""

    name: str
    types: Mapping[str, str]


def _parse_finite_number(value: Column) -> Column:
    number = F.try_variant_get(value, "$", "double")
    return F.when(F.abs(number) < math.inf, number)


_PARSERS = {
    "boolean": json_values.as_boolean,
    "bigint": json_values.as_bare_integer,
    "double": _parse_finite_number,
    "date": json_values.as_date,
    "string": json_values.as_string,
    "json": lambda value: F.when(~F.is_variant_null(value), F.to_json(value)),
}
_CELL_TYPES = {dtype: dtype for dtype in _PARSERS} | {"json": "string"}


def load_inferred_tables(responses: DataFrame) -> dict[str, InferredTable]:
    """Register a temporary view for each ``target_name``, with a row per record and a typed column per field.

    'json' and 'unknown' columns are stored as strings. A target without records gets an empty view with
    the columns declared in its response bodies, typed as strings. Spark table names are case-insensitive,
    so underscores are appended to a name that differs from an earlier one only by case.
    """
    types_by_target = {
        row.target_name: {}
        for row in responses.select("target_name").distinct().collect()
    }
    for row in sorted(infer_field_types(responses).collect()):
        types_by_target[row.target_name][row.field] = row.inferred_type
    exploded = F.posexplode(parse_untyped_records(F.col("body"))).alias(
        "row_no", "record"
    )
    # Sort by target so that predicate pushdown can skip other targets' records when reading one table.
    sorted_df = responses.sortWithinPartitions("target_name")
    records = materialize(
        sorted_df.select("target_name", "response_id", exploded).dropna(
            subset="record"
        ),
        "records",
    )

    tables, used_names = {}, set()
    for target, fields in sorted(types_by_target.items()):
        df = records.filter(F.col("target_name") == target)
        name = target
        if not fields and df.isEmpty():
            fields = dict.fromkeys(
                _get_declared_columns(responses.filter(F.col("target_name") == target)),
                "string",
            )
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        tables[target] = InferredTable("`{}`".format(name.replace("`", "``")), fields)
        cols = (
            _PARSERS.get(dtype, json_values.as_string)(F.col("record")[field])
            for field, dtype in fields.items()
        )
        register_working_table(
            df.select("response_id", "row_no", *cols).toDF(*LINEAGE_COLUMNS, *fields),
            tables[target].name,
        )
    return tables


def unpivot_tables(
    spark: SparkSession, tables: Mapping[str, InferredTable]
) -> DataFrame:
    """Unpivot ``tables`` to one row per non-null cell, with the value in the matching ``<type>_value`` column."""

    def build_cell_struct(position: int, field: str, inferred_type: str) -> Column:
        value = F.col(f"c{position}")
        values = (
            (value if dtype == inferred_type else F.lit(None)).cast(sql_type)
            for dtype, sql_type in _CELL_TYPES.items()
        )
        return F.when(
            value.isNotNull(),
            F.struct(F.lit(field), F.lit(inferred_type), *values).cast(
                f"struct<{cell_schema}>"
            ),
        )

    def unpivot_table(target: str, table: InferredTable) -> DataFrame:
        positional_df = spark.table(table.name).toDF(
            *LINEAGE_COLUMNS, *map("c{}".format, range(len(table.types)))
        )
        cell_array = F.array(
            *(
                build_cell_struct(position, *field)
                for position, field in enumerate(table.types.items())
            )
        )
        return positional_df.select(
            F.lit(target), *LINEAGE_COLUMNS, F.inline(cell_array)
        ).dropna(subset="field")

    value_columns = ", ".join(
        f"{dtype}_value {sql_type}" for dtype, sql_type in _CELL_TYPES.items()
    )
    cell_schema = f"field string, inferred_type string, {value_columns}"
    empty_df = spark.read.schema(
        f"target_name string, response_id bigint, row_no int, {cell_schema}"
    ).parquet()
    return functools.reduce(
        DataFrame.union,
        (unpivot_table(*item) for item in tables.items() if item[1].types),
        empty_df,
    )


def _get_declared_columns(responses: DataFrame) -> list[str]:
    declared_columns = json_values.get_field(
        json_values.parse_object(F.col("body")), "columns", "array<variant>"
    )
    names = responses.select(
        F.posexplode(F.transform(declared_columns, json_values.as_string)).alias(
            "place", "name"
        )
    )
    return [
        row.name
        for row in names.dropna()
        .groupBy("name")
        .min("place")
        .orderBy("min(place)", "name")
        .collect()
    ]
