"""Test mix targets against hand-computed values and sampling against each source's sorted Pareto ranks."""

import numpy as np
import pytest

from macropanel.llm import mixing, queries
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    run_and_assert_native,
    with_clashing_columns,
)

WEIGHTS_SCHEMA = "source string, weight double"


def make_sized_documents(spark, sizes_by_source):
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return make_documents_df(
        spark,
        [
            (doc_id, "w " * size, "en", source)
            for doc_id, (source, size) in enumerate(doc_specs)
        ],
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = make_sized_documents(
        spark, dict.fromkeys(["b", None, "😀", "B", "", "￿", "a10", "a2"], [1])
    )
    expected = zip(["", "B", "a10", "a2", "b", "￿", "😀", None], [5.0, 2.0, 1.0] * 3)
    assert_rows_equal(mixing.cyclic_weights(docs_df, (5, 2, 1)), expected)


def test_excess_is_redistributed_until_no_source_exceeds_cap(spark):
    docs_df = make_sized_documents(
        spark, {"a": [4, 6], "b": [10] * 7, "c": [10] * 72, "d": [0], None: [10] * 20}
    )
    plan_pdf = (
        mixing.plan_mix(docs_df, mixing.cyclic_weights(docs_df, (5, 2, 1)))
        .toPandas()
        .fillna({"source": "null"})
    )
    by_source = plan_pdf.assign(taken=plan_pdf["size"] * plan_pdf.copies).groupby(
        "source"
    )
    # "a" and "b" are capped at 3x their size; the remaining 760 of the 1000 words are split 1:2.
    expected_targets = {"a": 30, "b": 210, "c": 760 / 3, "d": 0, "null": 2 * 760 / 3}
    assert by_source.target.first().to_dict() == pytest.approx(expected_targets)
    assert by_source.taken.sum().to_dict() == {
        "a": 30,
        "b": 210,
        "c": 250,
        "d": 0,
        "null": 510,
    }


@pytest.mark.parametrize("fix", ["words", "documents"])
def test_sampling_selects_lowest_pareto_ranks(spark, fix):
    sizes = np.random.default_rng(0).lognormal(3, 1, 3000).astype(int) + 1
    docs_df = make_sized_documents(
        spark, {"hot": sizes[:2500], "small": sizes[2500:]}
    ).withColumn("odds", mixing._random_odds(0))
    plan_pdf = mixing.plan_mix(
        docs_df, make_df(spark, [("hot", 3.0), ("small", 2.0)], WEIGHTS_SCHEMA), fix=fix
    ).toPandas()
    assert plan_pdf.inclusion.max() == 1
    for _, group in plan_pdf.groupby("source"):
        target = group.target.iloc[0]
        base_copies = group.copies.min()
        group = group.assign(
            order=group.odds * (1 - group.inclusion) / group.inclusion
        ).sort_values("order")
        assert (
            group.copies.is_monotonic_decreasing
            and group.copies.max() == base_copies + 1
        )
        assert (base_copies + group.inclusion) @ group["size"] == pytest.approx(target)
        if fix == "words":
            cutoff_errors = np.abs(
                base_copies * group["size"].sum() + group["size"].cumsum() - target
            )
            assert abs(group.copies @ group["size"] - target) == pytest.approx(
                cutoff_errors.min()
            )
        else:
            assert (group.copies - base_copies).sum() == round(group.inclusion.sum())
        for _, size_bucket in group.groupby(group["size"] > 20):
            assert (size_bucket.copies - base_copies).mean() == pytest.approx(
                size_bucket.inclusion.mean(), abs=0.06
            )


def test_query_approximates_targets_and_is_deterministic(spark, data_root):
    first_df, second_df = (
        run_and_assert_native(queries.source_mix, spark, data_root / "sf0.01")
        for _ in range(2)
    )
    assert_rows_equal(first_df, second_df)
    mix_pdf = first_df.toPandas()
    by_source = mix_pdf.groupby("source")
    assert len(mix_pdf) == 1000 and (mix_pdf.taken <= 3 * mix_pdf["size"]).all()
    assert by_source.target.first().sum() == pytest.approx(mix_pdf["size"].sum())
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()


def test_handles_edge_case_rows_column_conflicts_and_unweighted_sources(spark):
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, [*make_edge_case_rows(), (1, "a b c", "en", "unweighted")]
        )
    )
    plan_df = mixing.plan_mix(
        docs_df,
        make_df(spark, [(None, 1.0), ("absent", 1.0), ("x", None)], WEIGHTS_SCHEMA),
        share=1.5,
    )
    rows = plan_df.collect()
    assert len(rows) == docs_df.count() and len(set(plan_df.columns)) == len(
        plan_df.columns
    )
    assert {(row["row"], row["rank"]) for row in rows} == {("other", "other")}
    assert {(row.doc_id, row.size, row.copies) for row in rows} >= {
        (9001, 0, 1),
        (9003, 0, 1),
        (1, 3, 0),
    }
    assert len({row.copies for row in rows if row.doc_id == 9006}) == 1
    assert mixing.explode_copies(plan_df).count() == sum(row.copies for row in rows)


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert mixing.plan_mix(docs_df, mixing.cyclic_weights(docs_df, (1,))).isEmpty()
