"""Change point detection for daily series, controlling for trend, season, weekday and spikes.

A change point is a sustained level shift. Each series is fitted with a quasi-Poisson regression.
Change points are added greedily, each on the day with the highest score test statistic, until none
is significant. A series has at most one value per calendar day, so it always fits in one Spark task.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

_DAYS_PER_YEAR = 365.25
# Values more than this many standard deviations above the fitted mean are clipped as outliers.
_PEAK_DEVIATIONS = 4.0
# Prior scale of each kind of term in log space; these act as ridge penalties.
_TREND_SCALE = 0.15
_SEASON_SCALES = (0.5, 0.15, 0.05)
_WEEKDAY_SCALE = 1.0
_LEVEL_SCALE = 10.0
_FIT_ITERATIONS = 25
_WINDOW_DAYS = 14


@dataclass(frozen=True)
class ChangePointCriteria:
    """Thresholds for a change point: minimum segment length, level ratio and test score."""

    min_days: int = 42
    min_ratio: float = 1.2
    min_score: float = 4.5


def _build_calendar_features(days: np.ndarray) -> np.ndarray:
    years = (days - days.mean()) / _DAYS_PER_YEAR
    fourier_terms = [
        scale * basis_fn(2 * np.pi * harmonic * years)
        for harmonic, scale in enumerate(_SEASON_SCALES, start=1)
        for basis_fn in (np.sin, np.cos)
    ]
    weekday_terms = [_WEEKDAY_SCALE * (days % 7 == weekday) for weekday in range(7)]
    intercept = np.full(len(days), _LEVEL_SCALE)
    return np.column_stack(
        [intercept, _TREND_SCALE * years, *fourier_terms, *weekday_terms]
    )


class _ChangePointFit:
    """A ridge-penalised fit of one series, with change points at the given indices."""

    def __init__(
        self,
        values: np.ndarray,
        calendar_features: np.ndarray,
        change_points: list[int],
    ):
        step_indicators = np.arange(len(values))[:, None] >= np.array(
            change_points, dtype=int
        )
        self.terms = terms = np.hstack(
            [calendar_features, _LEVEL_SCALE * step_indicators]
        )
        self.values = values
        self.expected = np.full(len(values), values.mean())
        self.dispersion = np.median(values[values > 0])
        for _ in range(_FIT_ITERATIONS):
            penalty = self.dispersion * np.eye(terms.shape[1])
            self.information = terms.T @ (self.expected[:, None] * terms) + penalty
            weighted_response = (
                self.expected * np.log(self.expected) + self.values - self.expected
            )
            coefs = np.linalg.solve(self.information, terms.T @ weighted_response)
            self.expected = np.exp(terms @ coefs).clip(
                1e-9 * values.mean(), values.max()
            )
            std_dev = np.sqrt(self.dispersion * (self.expected + self.dispersion))
            self.values = np.minimum(values, self.expected + _PEAK_DEVIATIONS * std_dev)
            raw_dispersion = (
                (self.values - self.expected) ** 2
            ).sum() / self.expected.sum()
            self.dispersion = max(raw_dispersion, 1e-6 * self.values.mean())
        self.log_ratios = _LEVEL_SCALE * coefs[calendar_features.shape[1] :]

    def scores(self) -> np.ndarray:
        """Return the absolute z-score for an additional change point at each index."""
        cross_info = _reverse_cumsum(self.expected[:, None] * self.terms)
        explained = (
            cross_info * np.linalg.solve(self.information, cross_info.T).T
        ).sum(axis=1)
        variance = self.dispersion * (
            _reverse_cumsum(self.expected) - explained + self.dispersion
        )
        return abs(_reverse_cumsum(self.values - self.expected)) / np.sqrt(variance)

    def persistence(self) -> float:
        """Return the factor by which autocorrelation in the residuals inflates the scores."""
        residuals = self.values - self.expected
        rolling_sums = np.convolve(residuals, np.ones(_WINDOW_DAYS))
        long_run_dispersion = (
            (rolling_sums**2).sum() / _WINDOW_DAYS / self.expected.sum()
        )
        return np.sqrt(max(1.0, long_run_dispersion / self.dispersion))


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return values[::-1].cumsum(axis=0)[::-1]


def _detect_series_change_points(
    values: np.ndarray, days: np.ndarray, criteria: ChangePointCriteria
) -> pd.DataFrame:
    calendar_features = _build_calendar_features(days)
    change_points = []
    raw_scores = []
    fit = _ChangePointFit(values, calendar_features, change_points)
    while True:
        boundaries = np.array([0, len(days), *change_points])
        is_eligible = (
            abs(np.arange(len(days))[:, None] - boundaries).min(axis=1)
            >= criteria.min_days
        )
        scores = np.where(is_eligible, fit.scores(), 0.0)
        if not scores.max() >= criteria.min_score:
            break
        change_points.append(scores.argmax())
        raw_scores.append(scores.max())
        fit = _ChangePointFit(values, calendar_features, change_points)
    scores = np.array(raw_scores) / fit.persistence()
    candidates = pd.DataFrame(
        {"day": days[change_points], "ratio": np.exp(fit.log_ratios), "score": scores}
    )
    return candidates[
        (abs(fit.log_ratios) >= np.log(criteria.min_ratio))
        & (scores >= criteria.min_score)
    ]


def detect_change_points(
    series: DataFrame, key: str, days: np.ndarray, criteria: ChangePointCriteria
) -> DataFrame:
    """Return each key's change points: ``day``, ``ratio`` of new to old level, and ``score``.

    ``series`` has one non-negative ``value`` per key and ``day`` number. Only the given ``days`` are
    used, and missing days are filled with zero. A series that is too short for two segments, or too
    sparse to fit, yields a single row of nulls; a series with no change points yields no rows.
    """

    def detect_for_key(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf.set_index("day")["value"].reindex(days, fill_value=0.0).to_numpy()
        if (
            len(days) < 2 * criteria.min_days
            or np.count_nonzero(values) < criteria.min_days / 2
        ):
            change_points = pd.DataFrame(
                {"day": [None], "ratio": [None], "score": [None]}
            )
        else:
            change_points = _detect_series_change_points(values, days, criteria)
        return change_points.assign(**{key: pdf[key].iloc[0]})

    schema = f"{key} string, day int, ratio double, score double"
    return (
        series.select(key, "day", "value")
        .groupBy(key)
        .applyInPandas(detect_for_key, schema)
    )
