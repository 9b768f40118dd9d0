"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage consumes the previous stage's output. ``sf_dir`` is the input table directory, which also
holds the toxicity ``labels`` and the ``benchmark``. Handling of nulls, duplicate rows and empty tables
is documented on each stage's operator. Extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm import (
    decontamination,
    mixing,
    secret_scan,
    simhash,
    starter_examples,
    toxicity,
)
from macropanel.llm.batches import limit_arrow_batch_size
from macropanel.llm.documents import read_corpus_table
from macropanel.llm.queries import SOURCE_WEIGHTS, toxicity_model
from macropanel.llm.staging import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model."""
    return toxicity.drop_toxic(
        limit_arrow_batch_size(docs), toxicity_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return simhash.drop_near_duplicates(
        limit_arrow_batch_size(docs), shingle_words=3, radius=3
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders and update ``n_chars``. No documents are dropped."""
    model = secret_scan.fit_secret_model(starter_examples.secret_findings(spark))
    packed = limit_arrow_batch_size(docs).select(
        F.struct("*").alias("row"), "text", "source"
    )
    row = F.col("row")
    updated_row = row.withField("text", F.col("text")).withField(
        "n_chars", F.length("text").cast("bigint")
    )
    redacted = secret_scan.redact_secrets(packed, model, path_column="source")
    return redacted.select(
        F.when(F.size("secrets") > 0, updated_row).otherwise(row).alias("row")
    ).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, returning one row per sampled copy."""
    return mixing.explode_copies(
        mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each stage's output to Parquet for the next to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
