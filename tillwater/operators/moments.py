"""Single-pass means and covariances of a few columns, and linear models derived from them.

Only the matrix, whose size depends on the number of columns, is collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwater.functions.numbers import is_finite

# Columns are treated as collinear if their correlation matrix has an eigenvalue below this value.
_COLLINEARITY_TOLERANCE = 1e-11
_ORIGIN_SAMPLE_SIZE = 31


@dataclass(frozen=True)
class LinearFit:
    """A least-squares fit. ``coefficients`` holds the intercept, then one slope per feature."""

    coefficients: list[float]
    r_squared: float | None


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariances for a set of columns."""

    n_rows: int
    means: np.ndarray
    covariances: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the columns with a finite, positive variance."""
        variances = self.covariances.diagonal()
        return np.isfinite(variances) & (variances > 0)

    def correlations(self, n_columns: int | None = None) -> np.ndarray:
        """Return the correlation matrix of the first ``n_columns`` columns, which must all vary."""
        covariances = self.covariances[:n_columns, :n_columns]
        stddevs = np.sqrt(covariances.diagonal())
        return covariances / np.outer(stddevs, stddevs)

    def regress_last(self) -> LinearFit | None:
        """Regress the last column on the others, returning None if there is no unique solution."""
        if (
            not self.varies[:-1].all()
            or np.linalg.eigvalsh(self.correlations(-1))[0] < _COLLINEARITY_TOLERANCE
        ):
            return None
        if not self.varies[-1]:
            return LinearFit(
                [float(self.means[-1])] + [0.0] * (len(self.means) - 1), None
            )
        # Use the correlation matrix to keep the system well conditioned when column scales differ.
        stddevs = np.sqrt(self.covariances.diagonal()[:-1])
        target_cov = self.covariances[:-1, -1]
        slopes = np.linalg.solve(self.correlations(-1), target_cov / stddevs) / stddevs
        intercept = self.means[-1] - slopes @ self.means[:-1]
        r_squared = slopes @ target_cov / self.covariances[-1, -1]
        return LinearFit([float(intercept), *slopes.tolist()], float(r_squared))

    def principal_axes(self) -> list[tuple[float, np.ndarray]]:
        """Return the correlation matrix's eigenvalues and unit eigenvectors, largest first.

        Each vector is signed so that its largest-magnitude entry is positive. Returns an empty
        list if any column is constant or has a non-finite variance.
        """
        if not self.varies.all():
            return []
        eigenvalues, eigenvectors = np.linalg.eigh(self.correlations())
        return [
            (float(value), vector * np.sign(vector[abs(vector).argmax()]))
            for value, vector in zip(eigenvalues[::-1], eigenvectors.T[::-1])
        ]


def filter_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows where all the given columns are finite."""
    return df.filter(reduce(and_, map(is_finite, columns)))


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute moments over the rows where all the given columns are finite.

    Sums of products are several times faster than one covariance aggregate per pair. They are
    equally accurate once the data is centred on a typical value, estimated from a small sample.
    """
    df = filter_finite_rows(df, columns).select(*columns)
    n_columns = len(columns)
    sample = np.array(df.take(_ORIGIN_SAMPLE_SIZE) or [[0.0] * n_columns])
    origin = np.quantile(sample, 0.5, axis=0, method="nearest")
    centred_df = df.withColumns(
        {c: F.col(c) - value for c, value in zip(columns, origin.tolist())}
    )
    products = (
        f"sum(`{a}` * `{b}`)" for a, b in combinations_with_replacement(columns, 2)
    )
    n_rows, *sums = centred_df.agg(
        F.count("*"), *map(F.sum, columns), *map(F.expr, products)
    ).first()

    averages = np.array(sums, dtype=float) / max(n_rows, 1)
    mean_offsets = averages[:n_columns]
    second_moments = np.zeros((n_columns, n_columns))
    upper_idx = np.triu_indices(n_columns)
    second_moments[upper_idx] = second_moments.T[upper_idx] = averages[n_columns:]
    covariances = second_moments - np.outer(mean_offsets, mean_offsets)
    return Moments(n_rows, origin + mean_offsets, covariances)


def standardise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale finite columns to zero mean and unit population variance. Constant columns become 0."""
    moments = compute_moments(df, columns)
    means = moments.means.tolist()
    variances = moments.covariances.diagonal().tolist()

    def to_z_score(index: int, value: Column) -> Column:
        if not moments.varies[index]:
            return value - value  # A literal 0 cannot be used as a join key.
        return (value - means[index]) / math.sqrt(variances[index])

    return df.withColumns(
        {name: to_z_score(i, F.col(name)) for i, name in enumerate(columns)}
    )
