"""Input table schemas and the series used in the report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ENTITY = ("entity_id",)
ENTITY_SERIES = ("entity_id", "series_id")
OBSERVATION_KEY = ("entity_id", "series_id", "date")

# Report series IDs mapped to their panel columns: ten-year government yield, consumer price index,
# policy rate, thirty-year mortgage rate and deposit yield.
REPORT_SERIES = {
    "DGS10": "dgs10",
    "CPIAUCSL": "cpiaucsl",
    "FEDFUNDS": "fedfunds",
    "MORTGAGE30US": "mortgage30us",
    "MMNRNJ": "mmnrnj",
}
YIELD_10Y, PRICE_INDEX, POLICY_RATE, MORTGAGE_RATE, DEPOSIT_YIELD = REPORT_SERIES

# The first day of the report's calendar, and the default report start date.
DEFAULT_START = dt.date(2010, 1, 1)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TABLE_SCHEMAS = {
    "observations": _struct(
        entity_id=LongType(),
        date=DateType(),
        series_id=StringType(),
        value=DoubleType(),
    ),
    "observation_updates": _struct(
        update_id=LongType(),
        entity_id=LongType(),
        date=DateType(),
        series_id=StringType(),
        value=DoubleType(),
        withdrawn=BooleanType(),
        published_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
    ),
    "entities": _struct(
        entity_id=LongType(),
        entity_name=StringType(),
        kind=StringType(),
        zone_name=StringType(),
        parent_id=LongType(),
        weight=DoubleType(),
        tags=ArrayType(StringType()),
        publisher=_struct(agency=StringType(), since_year=IntegerType()),
    ),
    "series_catalog": _struct(
        series_id=StringType(),
        title=StringType(),
        unit=StringType(),
        cadence=StringType(),
        successor_id=StringType(),
    ),
    "report_runs": _struct(
        run_id=LongType(),
        entity_id=LongType(),
        user_id=LongType(),
        submitted_at=TimestampNTZType(),
        start_date=StringType(),
    ),
    "run_logs": _struct(
        run_id=LongType(),
        line_no=IntegerType(),
        line_text=StringType(),
    ),
    "query_responses": _struct(
        response_id=LongType(),
        entity_id=LongType(),
        target_name=StringType(),
        fetched_at=TimestampNTZType(),
        body=StringType(),
    ),
    "row_batches": _struct(
        batch_id=LongType(),
        dataset=StringType(),
        rows_json=StringType(),
        column_names=ArrayType(StringType()),
    ),
    "fetch_requests": _struct(
        request_id=LongType(),
        user_id=LongType(),
        requested_at=TimestampNTZType(),
        url=StringType(),
        override_name=StringType(),
        max_bytes=LongType(),
        size_bytes=LongType(),
    ),
    "host_addresses": _struct(
        host=StringType(),
        address=StringType(),
    ),
}
OBSERVATIONS_SCHEMA = TABLE_SCHEMAS["observations"]
UNKEYED_OBSERVATIONS_SCHEMA = StructType(
    [field for field in OBSERVATIONS_SCHEMA if field.name not in ENTITY]
)


def require_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema``, raising ``ValueError`` if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError("; ".join(errors))
    return df.select(*schema.names)
