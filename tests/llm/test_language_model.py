"""Test token counts against a plain Python reference and evaluate the model on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from macropanel.llm import queries
from macropanel.llm.language_model import fit_language_model, score_documents
from macropanel.llm.vocabulary import tokenize
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_all_rows,
    with_clashing_columns,
)


def tokens_of(text):
    return [word.decode() for word in (text or "").encode().lower().split()] + [""]


def count_tokens(rows):
    return Counter(token for _, text in rows for token in tokens_of(text))


def baseline_scores(rows, counts):
    denominator = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens_of(text)]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), sum(
            math.log10((count + 1) / denominator) for count in token_counts
        )


def test_query_computes_exact_baseline_and_outperforms_it_on_held_out_data(
    spark, data_root
):
    rows = read_all_rows(data_root / "sf0.01/documents.parquet", "doc_id", "text")
    counts = count_tokens(
        row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2
    )
    scores_pdf = queries.language_model_scores(spark, data_root / "sf0.01").toPandas()
    assert_rows_equal(
        scores_pdf[["doc_id", "n_tokens", "n_known", "base_score"]].itertuples(False),
        baseline_scores(rows, counts),
    )
    assert (
        set(scores_pdf.train_tokens)
        == {counts.total()}
        == {scores_pdf.n_tokens[~scores_pdf.held_out].sum()}
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert (
        held_out_pdf.score - held_out_pdf.base_score
    ).sum() / held_out_pdf.n_tokens.sum() > 0.05


@pytest.fixture(scope="module")
def training():
    """Generate training rows where ``x{n}`` is followed by ``y{n}``, a random word, then ``z{n}``."""
    rng = random.Random(0)
    phrases = [
        f"x{n} y{n} {generate_text(1, rng.random())} z{n}"
        for n in rng.choices(range(8), k=12_000)
    ]
    return [(doc_id, " ".join(phrases[doc_id::300])) for doc_id in range(300)]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(
        make_documents_df(spark, training).repartition(3), max_frequent=200
    )


def test_baseline_is_exact_for_rare_tokens_and_edge_case_rows(spark, training, model):
    rows = [*training[:20], *make_edge_case_rows(), (1, "w" * 100_000)]
    scored_rows = score_documents(
        with_clashing_columns(make_documents_df(spark, rows)), model
    ).collect()
    assert len(model.vocabulary.frequent) <= 200 < model.vocabulary.distinct
    assert_rows_equal(
        [row[:4] for row in scored_rows], baseline_scores(rows, count_tokens(training))
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_model_learns_bigrams_and_skip_grams(spark, model):
    rows = enumerate(["x1 y1", "x1 y2", "x1 y1 unseen z1", "x1 y1 unseen z2"])
    scores = (
        score_documents(make_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .toPandas()
        .score
    )
    bigram_score, wrong_bigram_score, skip_gram_score, wrong_skip_gram_score = scores
    assert (
        bigram_score > wrong_bigram_score + 1
        and skip_gram_score > wrong_skip_gram_score + 1
    )


def test_next_token_probabilities_sum_to_one(training, model):
    counts = count_tokens(training)
    candidate_tokens = [*counts, "unseen"]
    tokens, lengths = tokenize(
        pa.array([f"x3 y3 {token}" for token in candidate_tokens])
    )
    third_token_indices = np.cumsum(lengths) - lengths + 2
    log_gains = model.softmaxes.log_gains(
        model.weights, model.softmaxes.ranks(tokens), lengths
    )[third_token_indices]
    baseline_probs = np.array([counts[token] + 1 for token in candidate_tokens]) / (
        counts.total() + len(counts) + 1
    )
    assert baseline_probs @ np.exp(log_gains) == pytest.approx(1, abs=1e-4)


def test_handles_empty_inputs(spark, model):
    assert score_documents(make_documents_df(spark, []), model).isEmpty()
    empty_model = fit_language_model(make_documents_df(spark, []))
    assert_rows_equal(
        score_documents(make_documents_df(spark, [(1, "a b")]), empty_model),
        [(1, 3, 0, 0.0, 0.0)],
    )
