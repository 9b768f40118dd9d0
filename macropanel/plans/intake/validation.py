"""Validate raw observations and split them into clean and quarantine datasets."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.operators.reshape import repeat_rows
from macropanel.schemas import OBSERVATION_KEY, OBSERVATIONS_SCHEMA, require_schema
from macropanel.scratch import materialize
from macropanel.sources.datasets import Dataset, write_datasets
from macropanel.sources.tables import Location

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """Validation outputs and rejection counts. Every input row is in exactly one of the two datasets."""

    clean: Dataset
    quarantine: Dataset
    rejected_by_reason: dict[str, int]


def validate_observations(
    observations: DataFrame, catalog: DataFrame, entities: DataFrame, out_dir: Location
) -> ValidationResult:
    """Validate and deduplicate observations, writing the ``clean`` and ``quarantine`` datasets.

    ``clean`` has one row per entity, series and date. ``quarantine`` holds the rest with a ``reason``.
    Raises ``ValueError`` before processing if the input does not match the observation schema.
    """
    df = require_schema(observations, OBSERVATIONS_SCHEMA)
    key_stats = materialize(
        df.groupBy(*OBSERVATION_KEY)
        .agg(F.max("value").alias("best"), F.count("*").alias("quotes"))
        .join(catalog.select("series_id", "unit"), "series_id", "left")
        .join(
            entities.select("entity_id", F.lit(True).alias("registered")),
            "entity_id",
            "left",
        ),
        "keys",
    )
    is_valid = _row_rejection_reason(F.col("best")).isNull()
    clean_df = (
        key_stats.filter(is_valid)
        .withColumnRenamed("best", "value")
        .select(*df.columns)
    )
    quarantine_df = _get_rejected_rows(
        df, key_stats.filter(~is_valid | (F.col("quotes") > 1))
    )
    datasets = write_datasets({"clean": clean_df, "quarantine": quarantine_df}, out_dir)

    rejected_by_reason = dict(
        datasets["quarantine"].read(df.sparkSession).groupBy("reason").count().collect()
    )
    log.info("rejected rows by reason: %s", rejected_by_reason)
    return ValidationResult(
        datasets["clean"], datasets["quarantine"], rejected_by_reason
    )


def _row_rejection_reason(value: Column) -> Column:
    """Return the reason for the first failed row-level check, or null if all checks pass."""
    return (
        F.when(F.col("date").isNull(), "no_date")
        .when(F.col("unit").isNull(), "unknown_series")
        .when(F.col("registered").isNull(), "unknown_entity")
        .when(value.isNull(), "no_value")
        .when((F.col("unit") == "index") & (value <= 0), "not_positive")
    )


def _get_rejected_rows(df: DataFrame, flagged_keys: DataFrame) -> DataFrame:
    """Return the invalid, superseded and duplicate rows for ``flagged_keys``.

    One copy of each accepted row is excluded. Duplicates are counted and re-expanded, because
    numbering them with ``row_number`` would send them all to one task.
    """
    key_aliases = {name: f"suspect_{name}" for name in OBSERVATION_KEY}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    reason = F.coalesce(
        _row_rejection_reason(F.col("value")),
        F.when(F.col("value") < F.col("best"), "superseded"),
    )
    row_counts = (
        df.join(flagged_keys.withColumnsRenamed(key_aliases), join_conditions)
        .groupBy(*df.columns, F.coalesce(reason, F.lit("repeat")).alias("reason"))
        .count()
    )
    accepted_count = (F.col("reason") == "repeat").cast("int")
    return repeat_rows(
        row_counts.withColumn("count", F.col("count") - accepted_count), "count"
    )
