"""Corpus table schemas and document keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.sources.tables import Location, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

KEY = ("id_key", "text_key")
KEY_SCHEMA = "id_key bigint, text_key bigint"


def read_corpus_table(spark: SparkSession, data_dir: Location, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which is expected to have at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(table_path(data_dir, name))


def document_key_columns(docs: DataFrame) -> list[Column]:
    """Return the ``KEY`` hash columns, which identify a document even if its id is null or not unique."""
    return [
        F.xxhash64(docs[column]).alias(name)
        for column, name in zip(("doc_id", "text"), KEY)
    ]


def document_join_condition(docs: DataFrame, keyed_df: DataFrame) -> list[Column]:
    """Build the condition joining ``docs`` to stored rows on ``KEY``, regardless of its other columns."""
    return [
        doc_key == keyed_df[name]
        for doc_key, name in zip(document_key_columns(docs), KEY)
    ]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
