"""Test each pipeline stage on the output of the previous stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from macropanel.llm.decontamination import benchmark_overlap
from macropanel.llm.documents import read_corpus_table
from macropanel.llm.staging import store
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    benchmark_text = read_corpus_table(spark, data_dir, "benchmark").first().text
    # The toxic text and the credential are synthetic test data.
    injected_rows = [
        (8000, generate_text(900, 1)),
        (8001, f"{generate_text(50, 2)} worthless idiot"),
        (8002, generate_text(900, 1) + " again"),
        (8003, f"{generate_text(20, 3)} {benchmark_text}"),
        (
            8004,
            f'{generate_text(20, 4)} token = "5f2b9c0e7a1d4f3b8c6e2a9d0b7f1c3e5a8d4b6c"',
        ),
    ]
    docs_df = read_corpus_table(spark, data_dir, "documents").union(
        make_documents_df(spark, [*injected_rows, *make_edge_case_rows()])
    )
    stage_outputs = {"input": (docs_df := with_clashing_columns(docs_df))}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs_df = store(stage(spark, docs_df, data_dir), name)
    return stage_outputs


@pytest.mark.parametrize(
    ("before", "after", "dropped"),
    [
        ("input", "toxicity", 8001),
        ("toxicity", "near_duplicates", 8002),
        ("near_duplicates", "decontamination", 8003),
    ],
)
def test_filter_drops_expected_document_without_modifying_rows(
    stages, before, after, dropped
):
    dropped_df = stages[before].exceptAll(stages[after])
    assert_rows_equal(
        dropped_df.filter("doc_id BETWEEN 8000 AND 8999").select("doc_id"), [(dropped,)]
    )
    assert dropped_df.count() < 0.2 * stages[before].count()
    assert stages[after].exceptAll(stages[before]).isEmpty()


def test_redacts_secrets_without_dropping_documents(stages):
    input_df = stages["decontamination"]
    redacted_df = stages["secrets"]
    assert redacted_df.dtypes == stages["input"].dtypes
    assert_rows_equal(
        redacted_df.drop("text", "n_chars"), input_df.drop("text", "n_chars")
    )
    row = redacted_df.filter("doc_id = 8004").first()
    assert row.text.endswith('token = "[ASSIGNED_SECRET]"') and row.n_chars == len(
        row.text
    )


def test_mixing_resamples_filtered_documents_to_target_size(stages):
    mixed_df = stages["mixing"]
    assert (
        mixed_df.select("doc_id", "text")
        .subtract(stages["secrets"].select("doc_id", "text"))
        .isEmpty()
    )
    assert mixed_df.agg(F.max("copy")).first()[0] > 1
    source_totals_df = (
        mixed_df.filter("source IS NOT NULL")
        .groupBy("source", "target")
        .agg(F.sum("size").alias("taken"))
    )
    assert source_totals_df.filter("abs(taken - target) > 2600").isEmpty()


def test_end_to_end_output_has_no_contaminated_documents(spark, data_root):
    mixed_df = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    overlap_df = benchmark_overlap(
        mixed_df, read_corpus_table(spark, data_root / "sf0.001", "benchmark")
    )
    assert_rows_equal(overlap_df.select("contaminated").distinct(), [(False,)])


def test_all_stages_handle_empty_input(spark, data_root):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(
            spark, make_documents_df(spark, []), str(data_root / "sf0.001")
        ).isEmpty()
