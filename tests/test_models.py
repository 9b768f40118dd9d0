"""Test the models against brute-force solutions, simulated ground truth and held-out months."""

import functools
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from macropanel import session
from macropanel.models import (
    cleaning,
    clusters,
    factors,
    mortgages,
    neighbours,
    nowcast,
    outlook,
    switching,
    trend,
)
from macropanel.models.neutral_rate import neutral_rate
from macropanel.models.savings import savings_outlook
from macropanel.plans.report.panel import compute_monthly_metrics
from macropanel.plans.series import coverage
from macropanel.sources.tables import read_table
from tests.awkward_tables import CATALOG
from tests.helpers import (
    assert_rows_equal,
    parse_date,
    make_df,
    month,
    settings,
    table,
    written_plans,
)


@pytest.fixture(scope="module")
def observations(spark, data_root):
    return read_table(spark, data_root / "sf0.01", "observations")


def make_real_rates_df(spark, histories):
    rows = [
        (entity, month(n), rate)
        for entity, rates in enumerate(histories)
        for n, rate in enumerate(rates)
    ]
    return make_df(spark, rows[::-1], "entity_id long, date date, real_rate_10y double")


def collect_by_entity(df, *sort_cols):
    return [
        group
        for _, group in df.orderBy("entity_id", *sort_cols)
        .toPandas()
        .groupby("entity_id")
    ]


def test_smooth_trend_solves_normal_equations(spark):
    rng = np.random.default_rng(1)
    histories = [
        rng.normal(size=num_months).cumsum()
        for num_months in (1, 2, 3, 4, 33, 50, 64, 170)
    ]
    for rates, fitted in zip(
        histories,
        collect_by_entity(
            trend.smooth_trend(make_real_rates_df(spark, histories)), "date"
        ),
    ):
        second_diff = np.diff(np.eye(len(rates)), 2, axis=0)
        expected = np.linalg.solve(
            np.eye(len(rates)) + 14_400 * second_diff.T @ second_diff, rates
        )
        np.testing.assert_allclose(fitted.trend_rate, expected, atol=1e-8)
        np.testing.assert_allclose(fitted.cycle_rate, rates - expected, atol=1e-8)


def find_optimal_segmentation(rates):
    """Return the segment lengths of the minimum-cost segmentation, found by exhaustive search."""

    @functools.cache
    def list_segmentations(num_months):
        return [(num_months,)] + [
            (n, *rest)
            for n in range(12, num_months - 11)
            for rest in list_segmentations(num_months - n)
        ]

    def cost(lengths):
        return sum(
            20 + len(segment) * segment.var()
            for segment in np.split(rates, np.cumsum(lengths)[:-1])
        )

    return min(
        list_segmentations(len(rates)),
        key=lambda lengths: (round(cost(lengths), 8), lengths),
    )


def test_level_shifts_match_optimal_segmentation(spark):
    rng = np.random.default_rng(2)
    histories = [
        rng.normal(size=num_months).cumsum()
        for num_months in (1, 11, 23, 24, 25, 40, 57, 64)
    ]
    tied_history = np.array([0.0] * 15 + [5.0] + [10.0] * 15)
    histories += [np.full(48, 0.1), tied_history]
    actual = collect_by_entity(
        trend.level_shifts(make_real_rates_df(spark, histories)), "segment_no"
    )
    assert [tuple(group.month_count) for group in actual] == [
        find_optimal_segmentation(rates) for rates in histories
    ]
    assert_rows_equal(
        actual[-1].itertuples(index=False),
        [
            (9, 1, month(0), month(14), 15, 0.0),
            (9, 2, month(15), month(30), 16, 155 / 16),
        ],
    )


def test_real_mortgage_cost_discounts_payments_to_principal(spark):
    rng = np.random.default_rng(3)
    prices = {
        1: np.full(63, 80.0),
        2: np.exp(rng.normal(0.01, 0.5, 66).cumsum()),
        3: np.full(60, 80.0),
    }
    prices[2][1] = 0
    rates = {1: [None, 0.0] + [6.0] * 61, 2: rng.uniform(0.001, 80, 66), 3: [6.0] * 60}
    rows = [
        (entity, month(n), *pair)
        for entity in prices
        for n, pair in enumerate(zip(rates[entity], prices[entity]))
    ]
    panel = make_df(
        spark, rows, "entity_id long, date date, mortgage30us double, cpiaucsl double"
    )
    stable, volatile = collect_by_entity(mortgages.real_cost(panel), "start_month")

    assert_rows_equal(stable.itertuples(index=False), [(1, month(2), 6.0, 6.0)])
    assert list(volatile.start_month) == [month(n) for n in range(2, 6)]
    for start, cost in enumerate(volatile.real_cost, start=2):
        monthly_rate = rates[2][start] / 1200
        balance = 1.0
        present_value = 0.0
        payment = monthly_rate / (1 - (1 + monthly_rate) ** -360)
        for n in range(1, 61):
            balance += balance * monthly_rate - payment
            cash_flow = payment + balance * (n == 60)
            present_value += (
                cash_flow
                * prices[2][start]
                / prices[2][start + n]
                / (1 + cost / 1200) ** n
            )
        assert present_value == pytest.approx(1, abs=1e-9)


def test_regime_switching_recovers_hidden_states(spark):
    rng = np.random.default_rng(4)
    states = (rng.random((20, 200)) < 0.04).cumsum(axis=1) % 2
    histories = [
        *(rng.normal(0, np.where(states, 0.8, 0.1)).cumsum(axis=1)),
        [1.0],
        [2.0] * 30,
    ]
    for rates in histories[:20]:
        rates[::40] += 100
    *simulated, single_month, constant = collect_by_entity(
        switching.regime_switching(make_real_rates_df(spark, histories)), "date"
    )

    assert (
        np.mean(
            [
                (group.state == "turbulent") == true_states
                for group, true_states in zip(simulated, states)
            ]
        )
        > 0.93
    )
    fitted_params = np.array(
        [group[list(switching.OUTPUTS[1:])].iloc[0] for group in simulated]
    )
    np.testing.assert_allclose(
        np.median(fitted_params, axis=0), [0.1, 0.8, 0.04, 0.04], rtol=0.3
    )
    assert 0 <= single_month.turbulent_probability.item() <= 1
    assert set(constant.state) == {"calm"}


def test_regime_switching_flags_sustained_volatility_but_not_single_outlier(spark):
    rng = np.random.default_rng(10)
    changes = rng.normal(0, 0.1, (2, 150))
    changes[0, 50:90] = rng.uniform(11, 25, 40) * rng.choice([-1, 1], 40)
    histories = changes[[0, 1, 1]].cumsum(axis=1)
    histories[1, 70] += 40
    volatile, with_outlier, baseline = collect_by_entity(
        switching.regime_switching(make_real_rates_df(spark, histories)), "date"
    )
    assert np.flatnonzero(volatile.state == "turbulent").tolist() == list(range(50, 90))
    assert 11 < volatile.turbulent_scale.iloc[0] < 25
    assert list(with_outlier.state) == list(baseline.state) and set(
        with_outlier.state[50:90]
    ) == {"calm"}


def test_regime_switching_converges_at_default_tolerance(observations):
    metrics = compute_monthly_metrics(observations)
    default_probs, strict_probs = (
        np.concatenate(
            [group.turbulent_probability for group in collect_by_entity(result, "date")]
        )
        for result in (
            switching.regime_switching(metrics),
            switching.regime_switching(metrics, tolerance=1e-8),
        )
    )
    assert np.abs(default_probs - strict_probs).max() < 0.005


def test_regime_switching_fits_entities_independently(spark):
    rng = np.random.default_rng(5)
    histories = [rng.standard_t(2, num_months).cumsum() for num_months in (40, 64)]
    single_entity_df = switching.regime_switching(
        make_real_rates_df(spark, histories[:1])
    )
    batched_rows = switching.regime_switching(
        make_real_rates_df(spark, histories)
    ).collect()
    assert_rows_equal(
        single_entity_df, [row for row in batched_rows if row.entity_id == 0]
    )


def test_neutral_rate_tracks_ground_truth_within_confidence_interval(spark):
    rng = np.random.default_rng(6)
    num_months = 160
    rows = []
    ground_truth = []
    for entity in range(12):
        neutral = 1 + rng.normal(0, 0.05, num_months).cumsum()
        gaps = rng.normal(0, 0.15, (num_months, 3))
        for n in range(1, num_months):
            gaps[n] += 0.95 * gaps[n - 1]
        nominal = 2 + neutral[:, None] + gaps + [0, 1.5, 0.5]
        output = {}
        for n, (policy, market, growth) in enumerate(nominal):
            output[n] = output.get(n - 12, 100) * (1 + growth / 100)
            rows += [(entity, month(n), "CPIAUCSL", 1.02 ** (n / 12))]
            if n not in range(60, 100):
                rows += [
                    (entity, month(n), "FEDFUNDS", policy * (10 if n == 30 else 1))
                ]
                rows += [
                    (entity, month(n, d), "DGS10", rng.normal(market, 0.1))
                    for d in (3, 12, 25)
                ]
                rows += [(entity, month(n), "OUTPUT", output[n])] * (n % 3 == 0)
        ground_truth.append((neutral, gaps[:, 0]))
    result = neutral_rate(
        table(spark, "observations", rows), table(spark, "series_catalog", CATALOG)
    )
    estimates = result.orderBy("entity_id", "date").toPandas()
    true_rate, policy_error = np.concatenate(ground_truth, axis=1)

    assert (
        np.abs(estimates.neutral_rate - true_rate).mean()
        < 0.8 * np.abs(policy_error).mean()
    )
    assert (
        (estimates.lower_90 <= true_rate) & (true_rate <= estimates.upper_90)
    ).mean() > 0.8
    assert set(estimates.signal_count) == {0, 2, 3}
    mean_standard_error = estimates.groupby("date").standard_error.mean()
    assert mean_standard_error[month(80)] > mean_standard_error[month(40)]


def test_recovers_constant_inflation_from_first_month_at_any_frequency_and_rate(spark):
    cases = {1: (1, 6.0), 2: (3, 6.0), 3: (12, 6.0), 4: (3, 80.0)}
    rows = []
    for entity, (interval_months, inflation) in cases.items():
        for n in range(-12, 157):
            rows += [
                (entity, month(n), series, inflation + 1)
                for series in ("FEDFUNDS", "DGS10")
            ]
            rows += [
                (entity, month(n), "CPIAUCSL", (1 + inflation / 100) ** (n / 12))
            ] * (n % interval_months == 0)
    input_df = table(spark, "observations", rows)
    estimates = neutral_rate(
        input_df, table(spark, "series_catalog", CATALOG)
    ).toPandas()
    np.testing.assert_allclose(estimates.neutral_rate, 1, atol=0.01)
    assert estimates.date.min() == parse_date("2009-01-01")
    for rows, (_, inflation) in zip(
        collect_by_entity(outlook.inflation_forecast(input_df).rows),
        cases.values(),
        strict=True,
    ):
        np.testing.assert_allclose(rows.forecast_6m, inflation, atol=0.01)


@pytest.mark.parametrize(
    ("predict", "bound"),
    [
        (outlook.inflation_forecast, 0.8),
        (outlook.negative_rate_odds, 0.7),
        (nowcast.deposit_yield_nowcast, 0.5),
    ],
)
def test_predictions_beat_baseline_without_lookahead(observations, predict, bound):
    result = predict(observations)
    assert result.scored_rows > 1000
    assert result.error < bound * result.baseline_error

    def collect_predictions(df):
        column_index = 2 if "estimated_yield" in df.columns else 3
        return {row[:2]: row[column_index] for row in df.collect()}

    full_predictions = collect_predictions(result.rows)
    as_of_predictions = collect_predictions(
        predict(observations.where(F.col("date") < parse_date("2021-03-01"))).rows
    )
    assert np.isfinite(list(full_predictions.values())).all()
    assert as_of_predictions and as_of_predictions == pytest.approx(
        {key: full_predictions[key] for key in as_of_predictions}
    )


@pytest.mark.parametrize(
    "first_month", [100, 130], ids=["nothing ever moved", "nothing to learn from"]
)
def test_constant_history_predicts_no_change(spark, first_month):
    rows = [
        (1, month(n), series, 4.0)
        for n in range(first_month, 150)
        for series in ("DGS10", "CPIAUCSL")
    ]
    constant_df = table(spark, "observations", rows)
    assert_rows_equal(
        outlook.inflation_forecast(constant_df).rows.select("forecast_6m").distinct(),
        [(0.0,)],
    )
    assert_rows_equal(
        outlook.negative_rate_odds(constant_df).rows.select("probability").distinct(),
        [(0.0,)],
    )


def test_nowcast_has_no_target_leakage(observations):
    is_held_out = (F.col("series_id") == "MMNRNJ") & (
        F.col("date") >= nowcast.DEFAULT_CUTOFF
    )
    with_held_out, without_held_out = map(
        nowcast.deposit_yield_nowcast, (observations, observations.where(~is_held_out))
    )
    assert without_held_out.scored_rows == 0
    assert_rows_equal(
        with_held_out.rows.drop("actual_yield"),
        without_held_out.rows.drop("actual_yield"),
    )


def test_nowcast_ignores_months_with_only_held_out_yields(spark):
    rows = [
        (1, month(n), series, n / 50)
        for n in range(60, 108)
        for series in ("FEDFUNDS", "MMNRNJ")
    ]
    rows += [(1, month(110), "FEDFUNDS", 9.0)]
    held_out = [(1, month(n), "MMNRNJ", 1.0) for n in (108, 109)]
    without_held_out, with_held_out = (
        table(spark, "observations", rows + extra_rows) for extra_rows in ([], held_out)
    )
    assert_rows_equal(
        nowcast.deposit_yield_nowcast(without_held_out).rows,
        nowcast.deposit_yield_nowcast(with_held_out).rows,
    )


def test_savings_outlook_matches_exact_distribution(spark):
    growth_factors = {1: [0.5, 0.97, 1.02, 1.3] * 6, 2: [1.01] * 24, 3: [1.01] * 23}
    rows = [(2, month(36), None), (2, month(37), -5.0)]
    for entity, entity_factors in growth_factors.items():
        balances = [100.0] * 12
        for factor in entity_factors:
            balances.append(balances[-12] * factor)
        rows += [(entity, month(n), balance) for n, balance in enumerate(balances)]
    balances = make_df(spark, rows, "entity_id long, date date, real_balance double")
    actual = savings_outlook(balances).collect()
    assert sorted(row[:3] for row in actual) == [
        (entity, years, 24) for entity in (1, 2) for years in (3, 5, 10)
    ]
    for row in actual:
        yearly_factors = itertools.repeat(
            np.unique(growth_factors[row.entity_id]), row.horizon_years
        )
        outcomes = 100 * functools.reduce(np.multiply.outer, yearly_factors)
        assert row.loss_probability == pytest.approx((outcomes < 100).mean(), abs=0.015)
        for quantile, value in zip((0.05, 0.5, 0.95), row[4:]):
            assert (
                (outcomes < value - 1e-7).mean() - 0.015
                <= quantile
                <= (outcomes <= value + 1e-7).mean() + 0.015
            )
    assert_rows_equal(savings_outlook(balances.repartition(3)), actual, 0)


def test_principal_components_match_svd_of_standardized_metrics(observations):
    metrics = compute_monthly_metrics(observations)
    features = metrics.select(*factors.VARIABLES).dropna().toPandas()
    _, singular_values, vectors = np.linalg.svd(
        (features - features.mean()) / features.std(), full_matrices=False
    )
    expected = [
        (
            component,
            name,
            float(loading * np.sign(max(vector, key=abs))),
            float(sigma**2 / (singular_values**2).sum()),
        )
        for component, (sigma, vector) in enumerate(
            zip(singular_values, vectors), start=1
        )
        for name, loading in zip(factors.VARIABLES, vector)
    ]
    assert_rows_equal(factors.principal_components(metrics), expected)
    assert factors.principal_components(
        metrics.withColumn("fedfunds", F.lit(0.1))
    ).isEmpty()


def test_rate_regimes_are_converged_k_means_clusters(observations):
    metrics = compute_monthly_metrics(observations)
    assignments = (
        clusters.rate_regimes(metrics).join(metrics, ["entity_id", "date"]).toPandas()
    )
    points = assignments[["inflation_yoy", "dgs10"]].clip(*clusters.RATE_RANGE)
    centroids = assignments.groupby("regime")[
        ["centre_inflation", "centre_dgs10"]
    ].first()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert len(assignments) == metrics.count()
    assert list(centroids.sort_values("centre_inflation").index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == assignments.regime).all()
    np.testing.assert_allclose(
        points.groupby(assignments.regime).mean(), centroids, atol=0.02
    )
    assert squared_distances.min(axis=1).mean() < 0.5 * points.var().sum()


def test_rate_regimes_with_fewer_distinct_points_than_clusters(spark):
    rows = [(1, month(n), 99.0 * (n % 2), 4.0) for n in range(6)]
    metrics = make_df(
        spark, rows, "entity_id long, date date, inflation_yoy double, dgs10 double"
    )
    regimes = clusters.rate_regimes(metrics).drop("entity_id", "date").distinct()
    assert_rows_equal(regimes, [(0, 0.0, 4.0), (1, 20.0, 4.0)])


def brute_force_neighbours(vectors):
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    return [
        (entity, rank, int(peer), float(row[peer]))
        for entity, row in enumerate(distances)
        for rank, peer in enumerate(
            [n for n in np.argsort(row, kind="stable") if n != entity][:5], start=1
        )
    ]


def run_nearest_neighbours(spark, vectors, **options):
    points = make_df(
        spark, enumerate(vectors.tolist()), "entity_id long, vector array<double>"
    )
    return neighbours.nearest_neighbours(points, 5, **options)


@pytest.mark.parametrize(
    ("count", "cell_size"), [(1, 128), (4, 1), (600, 3), (600, 40)]
)
def test_knn_is_exact_at_full_reach_with_duplicates_and_outliers(
    spark, count, cell_size
):
    vectors = np.random.default_rng(7).normal(size=(count, 8))
    vectors[::3], vectors[1::50, 0] = vectors[0], 100
    assert_rows_equal(
        run_nearest_neighbours(spark, vectors, reach=1, cell_size=cell_size),
        brute_force_neighbours(vectors),
    )


@pytest.mark.parametrize("dimensions", [2, 36])
def test_knn_has_high_recall_at_default_reach(spark, dimensions):
    vectors = np.random.default_rng(8).normal(size=(1500, dimensions)).cumsum(axis=1)
    actual_pairs = {
        (row.entity_id, row.peer_id)
        for row in run_nearest_neighbours(spark, vectors, cell_size=128).collect()
    }
    assert len(actual_pairs) == 7500
    assert (
        len(
            actual_pairs
            & {(entity, peer) for entity, _, peer, _ in brute_force_neighbours(vectors)}
        )
        > 0.97 * 7500
    )


def test_knn_is_exact_with_multilevel_cells_and_small_groups(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BRANCHING", 6)
    monkeypatch.setattr(neighbours, "GROUP_SIZE", 100)
    vectors = 1e6 + np.random.default_rng(11).normal(size=(500, 3))
    assert_rows_equal(
        run_nearest_neighbours(spark, vectors, reach=1, cell_size=10),
        brute_force_neighbours(vectors),
    )


def test_knn_has_high_recall_on_100k_vectors(spark):
    vectors = np.random.default_rng(12).normal(size=(100_000, 36)).cumsum(axis=1)
    sampled = collect_by_entity(
        run_nearest_neighbours(spark, vectors).where("entity_id < 200")
    )
    kth_distances = [
        np.partition(np.linalg.norm(vectors - vector, axis=1), 5)[5]
        for vector in vectors[:200]
    ]
    assert (
        np.mean(
            [
                group.distance <= kth_distance + 1e-9
                for group, kth_distance in zip(sampled, kth_distances, strict=True)
            ]
        )
        > 0.95
    )


def test_knn_returns_k_neighbours_for_isolated_pairs(spark):
    vectors = np.random.default_rng(9).normal(size=(300, 30))
    vectors[:60] += np.vstack([100 * np.eye(30), 130 * np.eye(30)])
    assert run_nearest_neighbours(spark, vectors, cell_size=8).count() == 1500


def test_sketch_estimates_are_within_error_bounds(observations):
    valid_pdf = observations.dropna().withColumn("year", F.year("date")).toPandas()
    yearly_groups = dict(list(valid_pdf.groupby(["series_id", "year"])))
    quantile_rows = coverage.estimate_value_quantiles(observations).collect()
    assert len(quantile_rows) == len(yearly_groups)
    for row in quantile_rows:
        values = yearly_groups[row[:2]].value
        assert row.value_count == len(values)
        for name, quantile in coverage.QUANTILES.items():
            assert (values < row[name]).sum() <= (quantile + 0.01) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.01) * len(values) - 1

    groups = yearly_groups | {
        (series, None): group for series, group in valid_pdf.groupby("series_id")
    }
    counts = coverage.estimate_coverage_counts(observations).collect()
    assert len(counts) == len(groups)
    for row in counts:
        group = groups[row[:2]]
        distinct_counts = (
            group.entity_id.nunique(),
            len(group.drop_duplicates(["entity_id", "date"])),
        )
        assert row.row_count == len(group)
        assert row[3:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_coverage_estimates_ignore_row_order_and_duplicates(observations):
    shuffled_df = observations.union(observations).repartition(7, "value")
    assert_rows_equal(
        *(
            coverage.estimate_coverage_counts(df).drop("row_count")
            for df in (observations, shuffled_df)
        )
    )


def count_feature_tasks(spark, monkeypatch, model, num_entities):
    """Return the feature computation's task count, given 30 months per entity and 30 months per task."""
    monkeypatch.setattr(cleaning, "MONTHS_PER_TASK", 30, raising=False)
    keys = itertools.product(range(num_entities), range(30), ("DGS10", "CPIAUCSL"))
    rows = [(entity, month(140 + n), series, 100.0 + n) for entity, n, series in keys]
    with written_plans() as plans:
        assert (
            model(table(spark, "observations", rows)).rows.count() == 18 * num_entities
        )
    (num_tasks,) = re.findall(
        r"Exchange hashpartitioning\(entity_id#\w+, (\d+)\), REPARTITION_BY_NUM",
        plans[-1],
    )
    return int(num_tasks)


@pytest.mark.parametrize("entities", [10, 20])
def test_forecast_task_count_scales_with_input_size(spark, monkeypatch, entities):
    assert (
        count_feature_tasks(spark, monkeypatch, outlook.inflation_forecast, entities)
        == entities
    )


@pytest.mark.parametrize("entities", [10, 20])
def test_classifier_task_count_scales_with_input_size(spark, monkeypatch, entities):
    assert (
        count_feature_tasks(spark, monkeypatch, outlook.negative_rate_odds, entities)
        == entities
    )


@pytest.mark.parametrize(
    "model",
    [
        outlook.inflation_forecast,
        outlook.negative_rate_odds,
        lambda df: neutral_rate(df, table(df.sparkSession, "series_catalog", CATALOG)),
    ],
    ids=["forecast", "classifier", "neutral rate"],
)
def test_scan_task_count_scales_with_input_size(spark, monkeypatch, tmp_path, model):
    rows = [
        (1, month(140 + n), series, 100.0 + n)
        for n in range(30)
        for series in ("DGS10", "CPIAUCSL")
    ]
    template_df = table(spark, "observations", rows).coalesce(1)
    table_path = tmp_path / "observations.parquet"
    large_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.files.openCostInBytes": "1",
    }
    cores = spark.sparkContext.defaultParallelism
    for num_files in (2 * cores, 4 * cores):
        replicated_df = template_df.withColumn(
            "entity_id", F.explode(F.lit(list(range(num_files - 2 * cores, num_files))))
        )
        writer = replicated_df.sortWithinPartitions("entity_id").write.option(
            "maxRecordsPerFile", len(rows)
        )
        writer.parquet(str(table_path), mode="append")
        max_file_bytes = max(
            path.stat().st_size for path in table_path.glob("*.parquet")
        )
        monkeypatch.setattr(session, "SCAN_BYTES", max_file_bytes, raising=False)

        scan_metrics = Observation()
        input_df = read_table(spark, tmp_path, "observations")
        with settings(spark, large_partition_conf):
            model(
                input_df.withColumn("task", F.spark_partition_id()).observe(
                    scan_metrics, F.max("task").alias("last")
                )
            )
        assert scan_metrics.get["last"] + 1 == num_files
