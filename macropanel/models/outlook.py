"""Six-month-ahead forecasts of inflation and the probability of a negative real rate.

Each model is fitted once over all entities, on observations before ``cutoff``, and applied to every
valid month from then on. A row's features come only from its own and earlier months.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.dates import date_parameter
from macropanel.models.cleaning import (
    despike,
    with_price_date,
    annualized_price_growth,
    repartition_by_entity,
    with_underlying_inflation,
    clip_to_entity_scale,
)
from macropanel.models.evaluation import EvaluationResult, evaluate
from macropanel.operators.resample import month_end_values
from macropanel.operators.spine import fill_calendar, lag_months, cumulative_window
from macropanel.plans.report.panel import (
    MONTHS_PER_YEAR,
    real_rate_metrics,
    filter_report_input,
)
from macropanel.schemas import ENTITY, REPORT_SERIES
from macropanel.scratch import materialize_measuring
from macropanel.session import small_scans

HORIZON_MONTHS = 6
DEFAULT_CUTOFF = dt.date(2021, 1, 1)

# Momentum is annualized price growth over each lookback period minus growth over the last year.
_MOMENTUM = {f"momentum_{months}m": months for months in (1, 3, 6, 24)}
_RATE_FEATURES = ("reported_rate", "underlying_rate", "usual_rate")
# Clip features and targets to this multiple of their entity's scale so outliers do not dominate the fit.
# The reported rate is not cleaned of data-entry errors, so it gets a tighter bound.
_SPREADS, _REPORTED_SPREADS = 4.0, 1.5


def inflation_forecast(
    observations: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF
) -> EvaluationResult:
    """Forecast inflation by ridge regression on price momentum; the baseline is no change.

    Half of the target's year-over-year window has already elapsed, which momentum captures.
    Falls back to underlying inflation when there is no training data.
    """
    features = list(_MOMENTUM)
    predicted_change = F.lit(0.0)
    train_df, test_df = _train_test_split(observations, cutoff, features)
    if train_df is not None:
        predicted_change = _fit_linear_model(
            LinearRegression(regParam=0.001, solver="normal"),
            train_df,
            features,
            F.col("change_6m"),
        )
    forecast = (F.col("underlying_inflation") + predicted_change).alias("forecast_6m")
    predictions = test_df.select(
        *ENTITY, "date", "inflation_yoy", forecast, "actual_6m"
    )
    return evaluate(predictions, "actual_6m", "forecast_6m", "inflation_yoy")


def negative_rate_odds(
    observations: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF
) -> EvaluationResult:
    """Predict a negative real rate by logistic regression; the baseline is no change of sign.

    Falls back to the baseline when there is no training data.
    """
    negative_now = F.col("real_rate_10y") < 0
    negative_6m = F.col("real_rate_6m") < 0
    features = [*_MOMENTUM, *_RATE_FEATURES]
    probability = negative_now.cast("double")
    train_df, test_df = _train_test_split(observations, cutoff, features)
    if train_df is not None:
        estimator = LogisticRegression(regParam=0.001, tol=1e-4, family="binomial")
        probability = 1 / (
            1 + F.exp(-_fit_linear_model(estimator, train_df, features, negative_6m))
        )
    predictions = test_df.select(
        *ENTITY,
        "date",
        negative_now.alias("negative_now"),
        probability.alias("probability"),
        negative_6m.alias("negative_6m"),
    )
    return evaluate(
        predictions,
        "negative_6m",
        "probability",
        "negative_now",
        lambda error: error * error,
    )


def _fit_linear_model(
    estimator: Estimator, train_df: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit a linear model and return its linear predictor as a column expression over ``features``."""
    vector = array_to_vector(F.array(*features))
    model = estimator.fit(
        train_df.select(vector.alias("features"), label.cast("double").alias("label"))
    )
    terms = (
        weight * F.col(name)
        for weight, name in zip(model.coefficients.toArray().tolist(), features)
    )
    return sum(terms, F.lit(model.intercept))


def _train_test_split(
    observations: DataFrame, cutoff: str | dt.date, features: Sequence[str]
) -> tuple[DataFrame | None, DataFrame]:
    """Build monthly ``features`` and split at ``cutoff`` into a training set (``None`` if empty) and a test set."""
    before_cutoff = F.col("date") < F.lit(date_parameter(cutoff).replace(day=1))
    observed = with_price_date(
        repartition_by_entity(
            month_end_values(filter_report_input(observations), REPORT_SERIES, ENTITY)
        )
    )
    # Avoid leakage: do not train on months that are in the panel only because of a post-cutoff observation.
    known_through = F.max(F.when(before_cutoff, F.col("date"))).over(
        Window.partitionBy(*ENTITY)
    )
    panel = fill_calendar(observed.withColumn("known_through", known_through), ENTITY)

    targets = {
        "actual_6m": ("inflation_yoy", -HORIZON_MONTHS),
        "underlying_6m": ("underlying_inflation", -HORIZON_MONTHS),
        "real_rate_6m": ("real_rate_10y", -HORIZON_MONTHS),
    }
    is_target_known = F.add_months("date", HORIZON_MONTHS) <= F.col("known_through")
    features_df = lag_months(_with_features(panel), targets, ENTITY, "date").select(
        *ENTITY,
        "date",
        *(source_col for source_col, _ in targets.values()),
        *targets,
        *features,
        clip_to_entity_scale(
            F.col("underlying_6m") - F.col("underlying_inflation"), _SPREADS
        ).alias("change_6m"),
        (is_target_known & F.col("actual_6m").isNotNull()).alias("learnable"),
    )
    # Keep scan partitions small: a task that shuffles the materialized rows buffers everything it reads.
    with small_scans(features_df.sparkSession):
        materialized_df, stats = materialize_measuring(
            features_df, "features", learnable=F.count_if("learnable")
        )
    return (
        materialized_df.filter("learnable") if stats["learnable"] else None
    ), materialized_df.filter(~before_cutoff)


def _with_features(panel: DataFrame) -> DataFrame:
    """Return valid months with all features, falling back to reported inflation when recent prices are missing."""
    momentum = {
        name: annualized_price_growth(months) - annualized_price_growth(MONTHS_PER_YEAR)
        for name, months in _MOMENTUM.items()
    }
    underlying_rate = F.col("steady_yield") - F.col("underlying_inflation")
    return (
        with_underlying_inflation(panel)
        .withColumns(momentum)
        .withColumns(
            {
                name: F.zeroifnull(clip_to_entity_scale(F.col(name), _SPREADS))
                for name in momentum
            }
        )
        .transform(despike, "dgs10", "steady_yield", span=3, tolerance=0.0)
        .transform(real_rate_metrics)
        .withColumn(
            "underlying_inflation", F.coalesce("underlying_inflation", "inflation_yoy")
        )
        .withColumn(
            "reported_rate",
            clip_to_entity_scale(F.col("real_rate_10y"), _REPORTED_SPREADS),
        )
        .withColumn("underlying_rate", clip_to_entity_scale(underlying_rate, _SPREADS))
        .withColumn(
            "usual_rate", F.avg("underlying_rate").over(cumulative_window(ENTITY))
        )
    )
