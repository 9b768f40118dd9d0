"""Realized inflation-adjusted cost of a fixed-rate mortgage."""

from __future__ import annotations

import functools

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.models.histories import fit_per_entity
from macropanel.schemas import ENTITY

_MAX_NEWTON_STEPS = 100


def real_cost(
    panel: DataFrame, term_months: int = 360, held_months: int = 60
) -> DataFrame:
    """Compute the real annual rate of a fixed-rate loan originated each month and repaid after ``held_months``.

    The rate is the internal rate of return of the payments, deflated to start-month prices.
    A start month is included only if its rate is positive and prices are positive through repayment.
    """
    model = functools.partial(_real_costs, term=term_months, held=held_months)
    return (
        fit_per_entity(panel, model, ["mortgage30us", "cpiaucsl"], ["real_cost"])
        .filter(F.col("real_cost").isNotNull())
        .withColumnsRenamed({"date": "start_month", "mortgage30us": "nominal_rate"})
        .select(*ENTITY, "start_month", "nominal_rate", "real_cost")
    )


def _real_costs(
    _lengths: np.ndarray, rates: np.ndarray, prices: np.ndarray, term: int, held: int
) -> list[np.ndarray]:
    price_windows = sliding_window_view(
        np.pad(prices, ((0, held), (0, 0))), held + 1, axis=0
    )
    costs = np.full(rates.shape, np.nan)
    for start, is_valid in enumerate((rates > 0) & (price_windows > 0).all(axis=2)):
        payments = _real_payments(
            rates[start, is_valid] / 1200, price_windows[start, is_valid], term
        )
        costs[start, is_valid] = 1200 * _internal_rate_of_return(payments)
    return [costs]


def _real_payments(
    monthly_rate: np.ndarray, prices: np.ndarray, term: int
) -> np.ndarray:
    """Return monthly payments per unit of principal in start-month prices; the last pays off the balance."""

    def annuity_factor(months: int) -> np.ndarray:
        return -np.expm1(-months * np.log1p(monthly_rate)) / monthly_rate

    payments = prices[:, :1] / prices[:, 1:] / annuity_factor(term)[:, None]
    payments[:, -1] *= 1 + annuity_factor(term - payments.shape[1])
    return payments


def _internal_rate_of_return(payments: np.ndarray) -> np.ndarray:
    """Solve for the monthly rate at which each row of positive payments has a present value of 1.

    The log present value is convex and decreasing in ``log(1 + rate)``, so Newton's method
    converges from any initial guess.
    """
    months = np.arange(1.0, payments.shape[1] + 1)
    log_rate = np.zeros(len(payments))
    log_payments = np.log(payments)
    for _ in range(_MAX_NEWTON_STEPS):
        log_pv = log_payments - np.outer(log_rate, months)
        max_log_pv = log_pv.max(axis=1)
        weights = np.exp(log_pv - max_log_pv[:, None])
        total_weight = weights.sum(axis=1)
        step = (max_log_pv + np.log(total_weight)) * total_weight / (weights @ months)
        log_rate += step
        if not (np.abs(step) >= 1e-9).any():
            return np.expm1(log_rate)
    raise ArithmeticError("a mortgage's rate of return did not converge")
