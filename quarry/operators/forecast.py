"""Forecasts of monthly series from their own past."""

from __future__ import annotations

import numpy as np

YEAR = 12

# Months ahead that the methods are tried on, and how many such tries weigh them.
TRIAL_MONTHS, TRIALS = 6, 4


def level(past: np.ndarray, months: int) -> np.ndarray:
    """The mean of the last year, repeated."""
    return np.full(months, past[-YEAR:].mean())


def monthly_growth(past: np.ndarray) -> float:
    """Growth a month between the last two years, which a season can't tilt; 0 for a shorter past."""
    if len(past) < 2 * YEAR:
        return 0.0
    return (past[-YEAR:].mean() - past[-2 * YEAR : -YEAR].mean()) / YEAR


def trend(past: np.ndarray, months: int) -> np.ndarray:
    """The mean of the last year, grown on from its middle."""
    return past[-YEAR:].mean() + monthly_growth(past) * (np.arange(months) + (YEAR + 1) / 2)


def season(past: np.ndarray, months: int) -> np.ndarray:
    """The trend, raised or lowered by what each month of the year did in the last three years."""
    years = min(3, len(past) // YEAR)
    if years < 2:
        return trend(past, months)
    by_year = past[-years * YEAR :].reshape(years, YEAR)
    expected = by_year.mean(axis=1, keepdims=True) + monthly_growth(past) * (np.arange(YEAR) - (YEAR - 1) / 2)
    shares = np.where(expected > 0, by_year / np.where(expected > 0, expected, 1), 1)
    # A month's own share counts for half, so that chance in few years isn't taken for a season.
    index = (1 + shares.mean(axis=0)) / 2
    return trend(past, months) * index[np.arange(months) % YEAR]


METHODS = (level, trend, season)


def forecast_months(past: np.ndarray, months: int) -> np.ndarray:
    """The next ``months`` values of a series of one value a month; never negative.

    Three simple methods are mixed. Each is first tried on stretches at the end of ``past``, seen only
    from the months before, and weighs the more the smaller its errors were. A series without a past
    is forecast as 0.
    """
    if not len(past):
        return np.zeros(months)
    errors = np.zeros(len(METHODS))
    for end in range(len(past) - TRIAL_MONTHS, max(YEAR, len(past) - TRIAL_MONTHS * (TRIALS + 1)), -TRIAL_MONTHS):
        actual = past[end : end + TRIAL_MONTHS]
        errors += [np.abs(np.maximum(m(past[:end], len(actual)), 0) - actual).sum() for m in METHODS]
    weights = 1 / (errors + 1e-9 + errors.mean() / 100) ** 2
    forecasts = np.array([np.maximum(m(past, months), 0) for m in METHODS])
    return weights @ forecasts / weights.sum()
