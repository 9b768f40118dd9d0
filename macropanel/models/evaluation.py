"""Evaluation of model predictions on held-out months."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions, with the mean loss of the model and of a naive baseline over rows with a known outcome."""

    rows: DataFrame
    scored_rows: int
    error: float | None
    baseline_error: float | None


def evaluate(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    baseline_col: str,
    loss: Callable[[Column], Column] = F.abs,
) -> EvaluationResult:
    """Compute and log the mean loss of ``prediction_col`` and ``baseline_col`` against ``label_col``."""
    label = F.col(label_col).cast("double")
    errors = (
        F.avg(loss(F.col(name).cast("double") - label))
        for name in (prediction_col, baseline_col)
    )
    result = EvaluationResult(df, *df.agg(F.count(label), *errors).first())
    log.info(
        "held-out error over %d rows: %s for %s, %s for %s",
        result.scored_rows,
        result.error,
        prediction_col,
        result.baseline_error,
        baseline_col,
    )
    return result
