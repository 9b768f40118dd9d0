"""Detect calm and turbulent real-rate regimes with a hidden Markov model per entity (Hamilton, 1989).

In both states the rate's monthly change follows a zero-mean Student t distribution; only the scale
differs. Each state also has a mixture component for rare outliers of any magnitude, so a data-entry
error does not trigger a regime switch. No observations are discarded.
"""

from __future__ import annotations

import functools
import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.models.histories import fit_per_entity

_DEGREES_OF_FREEDOM = 5
_PEAK_DENSITY = 8 / (3 * math.pi * math.sqrt(_DEGREES_OF_FREEDOM))
_MIN_SCALE = 0.01
# Minimum ratio of turbulent to calm scale, so a constant-volatility series is not split arbitrarily.
_MIN_STATE_RATIO = 2.0
# Outlier probability per unit of log magnitude, for each sign.
_OUTLIER_DENSITY = 0.002
# The turbulent scale is initialized from the most volatile window of this many months.
_REGIME_DURATION_MONTHS = 9
# Prior pseudo-counts, in months, which prevent overconfident or degenerate estimates on short histories.
_PRIOR_STAYS = 9.0
_PRIOR_SWITCHES = 0.5
_PRIOR_MONTHS = 2.0

OUTPUTS = (
    "turbulent_probability",
    "calm_scale",
    "turbulent_scale",
    "calm_to_turbulent",
    "turbulent_to_calm",
)


def regime_switching(metrics: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """Return each valid month's ``state`` and its probability of being turbulent, given the full history.

    Every row includes its entity's fitted parameters: the scale of monthly changes in each state, in
    percentage points, and both monthly transition probabilities. Fitting iterates per entity until no
    parameter's relative change exceeds ``tolerance``.
    """
    model = functools.partial(_baum_welch, tolerance=tolerance)
    state = F.when(F.col("turbulent_probability") > 0.5, "turbulent").otherwise("calm")
    return fit_per_entity(metrics, model, ["real_rate_10y"], OUTPUTS).withColumn(
        "state", state
    )


def _baum_welch(
    _lengths: np.ndarray, rates: np.ndarray, tolerance: float
) -> list[np.ndarray]:
    """Fit the model by expectation-maximization.

    Parameters have shape (states, entities), calm state first. Time-varying arrays add a leading month axis.
    """
    changes = np.diff(rates, axis=0, prepend=np.nan)[:, None]
    observed = ~np.isnan(changes)
    sq_changes = np.nan_to_num(changes**2)
    base_variance = (
        np.ma.median(np.ma.array(sq_changes, mask=~observed), axis=0).filled(0)
        + _MIN_SCALE**2
    )
    windows = sliding_window_view(
        np.pad(sq_changes[:, 0], ((0, _REGIME_DURATION_MONTHS), (0, 0))),
        _REGIME_DURATION_MONTHS,
        axis=0,
    )
    prior = np.vstack(
        [
            base_variance,
            np.maximum(6 * base_variance, np.median(windows, axis=2).max(axis=0)),
        ]
    )
    variance = prior.copy()
    switch_probs = np.full(
        prior.shape, _PRIOR_SWITCHES / (_PRIOR_STAYS + _PRIOR_SWITCHES)
    )

    active = np.arange(rates.shape[1])
    while len(active):
        active_sq_changes, active_observed, *prev_params = (
            arr[..., active] for arr in (sq_changes, observed, variance, switch_probs)
        )
        state_probs, switches, inlier_probs, weights = _expectation_step(
            active_sq_changes, active_observed, *prev_params
        )
        responsibilities = state_probs * inlier_probs * active_observed
        sum_squares = _PRIOR_MONTHS * prior[:, active] + (
            responsibilities * weights * active_sq_changes
        ).sum(axis=0)
        variance[:, active] = _estimate_variances(
            sum_squares, _PRIOR_MONTHS + responsibilities.sum(axis=0)
        )
        transition_counts = (
            _PRIOR_STAYS
            + _PRIOR_SWITCHES
            + (state_probs[:-1] * active_observed[1:]).sum(axis=0)
        )
        switch_probs[:, active] = (
            _PRIOR_SWITCHES + (switches * active_observed[1:]).sum(axis=0)
        ) / transition_counts
        relative_change = np.abs(
            np.array([variance[:, active], switch_probs[:, active]]) / prev_params - 1
        )
        active = active[relative_change.max(axis=(0, 1)) > tolerance]

    state_probs = _expectation_step(sq_changes, observed, variance, switch_probs)[0]
    return [state_probs[:, 1], *np.sqrt(variance), *switch_probs]


def _estimate_variances(sum_squares: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the maximum-likelihood state variances, subject to a scale ratio of at least ``_MIN_STATE_RATIO``."""
    unconstrained = sum_squares / counts
    variance_ratio = np.array([[1], [_MIN_STATE_RATIO**2]])
    constrained = (
        variance_ratio * (sum_squares / variance_ratio).sum(axis=0) / counts.sum(axis=0)
    )
    return np.where(
        unconstrained[1] >= variance_ratio[1] * unconstrained[0],
        unconstrained,
        constrained,
    )


def _expectation_step(
    sq_changes: np.ndarray,
    observed: np.ndarray,
    variance: np.ndarray,
    switch_probs: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the posterior state, switch and inlier probabilities and the Student t weights, per month and state."""
    weights = (_DEGREES_OF_FREEDOM + 1) / (_DEGREES_OF_FREEDOM + sq_changes / variance)
    kernel = (1 + sq_changes / variance / _DEGREES_OF_FREEDOM) ** (
        -(_DEGREES_OF_FREEDOM + 1) / 2
    )
    inlier_density = _PEAK_DENSITY * kernel / np.sqrt(variance)
    density = inlier_density + _OUTLIER_DENSITY / np.sqrt(
        sq_changes + variance.max(axis=0)
    )
    likelihood_ratio = np.where(observed[:, 0], density[:, 1] / density[:, 0], 1)

    # With two states, the forward and backward passes need only the odds of turbulent to calm.
    (to_turbulent, to_calm), (stay_calm, stay_turbulent) = (
        switch_probs,
        1 - switch_probs,
    )
    forward = likelihood_ratio.copy()
    backward = likelihood_ratio.copy()
    for earlier, later in zip(forward, forward[1:]):
        later *= (to_turbulent + stay_turbulent * earlier) / (
            stay_calm + to_calm * earlier
        )
    for later, earlier in zip(backward[::-1], backward[-2::-1]):
        earlier *= (to_calm + stay_turbulent * later) / (
            stay_calm + to_turbulent * later
        )
    odds = forward * backward / likelihood_ratio
    prev_odds = forward[:-1]
    next_odds = backward[1:]
    total = (
        stay_calm
        + to_turbulent * next_odds
        + prev_odds * (to_calm + stay_turbulent * next_odds)
    )
    state_probs = np.stack([1 / (1 + odds), odds / (1 + odds)], axis=1)
    return (
        state_probs,
        np.stack(
            [to_turbulent * next_odds / total, prev_odds * to_calm / total], axis=1
        ),
        inlier_density / density,
        weights,
    )
