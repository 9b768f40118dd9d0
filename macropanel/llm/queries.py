"""Queries that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm import (
    decontamination,
    language_model,
    mixing,
    pii,
    repeats,
    secret_scan,
    simhash,
    toxicity,
    vector_search,
)
from macropanel.llm.batches import limit_arrow_batch_size
from macropanel.llm.documents import in_fold, read_corpus_table, text_or_empty

SOURCE_WEIGHTS = (5, 2, 1)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return limit_arrow_batch_size(read_corpus_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for every 50th embedding, with vectors quantized to steps of 1/256."""
    vector = vector_search.quantize(F.col("embedding"), 256).alias("vector")
    vectors = read_corpus_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return vector_search.top_k(
        vector_search.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    docs = _read_documents(spark, data_dir)
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, radius=3)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, and summarize the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.benchmark_overlap(docs, benchmark, window_words=13).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the same size as the corpus."""
    docs = _read_documents(spark, data_dir)
    mix_plan = mixing.plan_mix(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_copies=3
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "inclusion",
        "copies",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on six sevenths of the corpus."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    model = language_model.fit_language_model(docs.filter(~held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.total).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated passages of at least 400 bytes and summarize the result for each document."""
    deduplicated = repeats.remove_repeats(
        _read_documents(spark, data_dir), min_bytes=400
    )
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels for two thirds of the documents."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_toxicity_model(
        toxicity.labelled_sample(docs, labels.filter(~in_fold(3, 1)))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and whether it was held out from training."""
    score = toxicity.toxicity(F.col("text"), toxicity_model(spark, data_dir))
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", in_fold(3, 1).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))
    )
