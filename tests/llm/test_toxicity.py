"""Test the string kernel against enumerated subsequences, and the classifier on held-out text.

The insults are synthetic test data.
"""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from macropanel.llm import queries, string_kernel, toxicity
from macropanel.llm.documents import in_fold, read_corpus_table
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

SAMPLE_SCHEMA = "text string, toxic boolean"
INSULTS = ("nitwit", "blockhead", "scoundrel", "crétin")


def subsequences(word):
    weights, padded = Counter(), f" {word} "
    for order in string_kernel.ORDERS:
        for indices in itertools.combinations(range(len(padded)), order):
            if (
                skipped := indices[-1] - indices[0] + 1 - order
            ) <= string_kernel.MAX_SKIPPED:
                weights[tuple(padded[i] for i in indices)] += (
                    string_kernel.DECAY**skipped
                )
    return {
        subsequence: weight / math.hypot(*weights.values())
        for subsequence, weight in weights.items()
    }


def test_kernel_counts_gap_weighted_subsequences():
    words = ["nitwit", "niitwit", "twin", "aaaaaaa", "abababa", "a", "crétin", "日本語"]
    vectors = list(map(subsequences, words))
    expected = [
        [sum(weight * b.get(key, 0) for key, weight in a.items()) for b in vectors]
        for a in vectors
    ]
    np.testing.assert_allclose(
        string_kernel.kernel(pa.array(words), pa.array(words)), expected, atol=1e-5
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    toxic_rows = [
        (f"{generate_text(4, n)} {rng.choice(INSULTS)} {generate_text(3, -n)}.", True)
        for n in range(80)
    ]
    benign_rows = [
        (
            f"{generate_text(8, n)} {rng.choice(['twin', 'block', 'round', 'head'])}.",
            False,
        )
        for n in range(80, 500)
    ]
    return toxicity.fit_toxicity_model(
        make_df(
            spark,
            [*toxic_rows, *benign_rows, (None, True), ("", False), ("a", None)],
            SAMPLE_SCHEMA,
        )
    )


def test_detects_obfuscated_and_padded_insults(spark, model):
    toxic_texts = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "you b l o c k h e a d",
        "scouundrel",
        "blockxhead",
        "sco*un*drel",
        "Crétin",
    ]
    toxic_texts.append(f"{generate_text(30_000)} nitwit")
    benign_texts = ["a round block", "twin head", "what a day", generate_text(30_000)]
    filtered_df = toxicity.drop_toxic(
        make_documents_df(spark, enumerate(toxic_texts + benign_texts)), model
    )
    assert [row.doc_id for row in filtered_df.collect()] == list(
        range(len(toxic_texts), len(toxic_texts + benign_texts))
    )


def test_edge_case_rows_pass_through_unchanged(spark, model):
    docs = with_clashing_columns(
        make_documents_df(spark, [*make_edge_case_rows(), (1, "ka" * 100_000)])
    )
    assert_rows_equal(toxicity.drop_toxic(docs, model), docs)
    assert toxicity.drop_toxic(docs.limit(0), model).isEmpty()


def test_sample_size_is_capped_per_label(spark):
    docs = make_documents_df(
        spark,
        [
            *((doc_id, f"text {doc_id % 150:03}") for doc_id in range(300)),
            *make_edge_case_rows(),
        ],
    )
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(300)] * 2 + [
        (9001, 1),
        (9004, None),
    ]
    labels = make_df(spark, label_rows, "doc_id long, toxic int")
    for limits, expected_count in (
        ({}, 75),
        ({"max_per_label": 20}, 20),
        ({"max_bytes_per_label": 80}, 10),
    ):
        sample = toxicity.labelled_sample(with_clashing_columns(docs), labels, **limits)
        assert_rows_equal(
            sample.groupBy("toxic").count(),
            [(False, expected_count), (True, expected_count)],
        )


@pytest.mark.parametrize(
    ("rows", "chance"), [([], 0.5), ([("a b", False), ("c d", False)], 0.25)]
)
def test_predicts_base_rate_when_a_class_is_missing(spark, rows, chance):
    score = toxicity.toxicity(
        F.col("text"), toxicity.fit_toxicity_model(make_df(spark, rows, SAMPLE_SCHEMA))
    )
    assert_rows_equal(
        make_documents_df(spark, [(1, "nitwit"), (2, None)]).select(score),
        [(chance,)] * 2,
        1e-4,
    )


def test_query_is_accurate_on_held_out_data_without_label_leakage(
    spark, data_root, tmp_path
):
    labels = read_corpus_table(spark, data_root / "sf0.01", "labels")
    scores = queries.toxicity_scores(spark, data_root / "sf0.01")
    held_out = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.7
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.03

    (tmp_path / "documents.parquet").symlink_to(data_root / "sf0.01/documents.parquet")
    flipped_label = F.when(in_fold(3, 1), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_rows_equal(queries.toxicity_scores(spark, tmp_path), scores, 1e-4)
