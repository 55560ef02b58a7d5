"""Non-negative factorisation of a tall matrix with missing entries, by alternating least squares.

Each row is approximated by a non-negative weighted sum of a few profiles. With the profiles fixed,
each row's weights are solved independently on the executors. With the weights fixed, the profiles
are solved from the aggregated normal equations, so an iteration shuffles only those partial sums,
regardless of the row count.

Columns should be scaled to a typical magnitude of one. Every row then contributes to the fit. Its
influence is capped at a few times that magnitude and grows with its number of observed entries.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The fit has converged when an iteration reduces the loss by less than this fraction of the total
# sum of squares. The loss is bounded below, so the loop always terminates.
_TOLERANCE = 2e-4
_SWEEPS = 12
_RIDGE = 1e-3
_INFLUENCE_CAP = 4.0


def fit_profiles(df: DataFrame, columns: Sequence[str], n_profiles: int) -> np.ndarray:
    """Fit profiles to the non-negative `columns`; return one per row, each summing to one."""
    clip_factor = F.greatest(*columns, F.lit(_INFLUENCE_CAP)) / _INFLUENCE_CAP
    matrix = df.select(*[(F.col(name) / clip_factor).alias(name) for name in columns])
    profiles = _init_profiles(matrix, n_profiles)
    loss = np.inf
    while True:
        sums = _normal_equations(matrix, profiles)
        gram, moment = sums[:, :-1, :-1], sums[:, :-1, -1]
        solution = _solve_nnls(gram, moment, profiles.T.copy()).T
        # Leave unused profiles unchanged so that later iterations can still assign them weight.
        scale = solution.sum(axis=1, keepdims=True)
        profiles = np.divide(solution, scale, out=profiles, where=scale > 0)

        sum_of_squares = sums[:, -1, -1].sum()
        explained = np.einsum(
            "kj,jk", solution, 2 * moment - np.einsum("jkl,lj->jk", gram, solution)
        )
        previous_loss = loss
        loss = sum_of_squares - explained
        if not previous_loss - loss > _TOLERANCE * sum_of_squares:
            return profiles


def with_contributions(
    df: DataFrame, columns: Sequence[str], profiles: np.ndarray
) -> DataFrame:
    """Add `contributions`, the amount each profile contributes to a row's observed entries."""

    @F.pandas_udf("array<double>")
    def compute_contributions(batch: pd.DataFrame) -> pd.Series:
        values = batch.to_numpy(float)
        return pd.Series(
            list(_fit_weights(values, profiles) * (~np.isnan(values) @ profiles.T))
        )

    return df.withColumn("contributions", compute_contributions(F.struct(*columns)))


def _init_profiles(matrix: DataFrame, n_profiles: int) -> np.ndarray:
    """Pick minimally correlated anchor columns and seed a profile from each one's correlations."""
    columns = matrix.columns
    corr_exprs = [
        F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
        for a in columns
        for b in columns
    ]
    correlations = np.array(matrix.agg(*corr_exprs).first(), float).reshape(
        len(columns), -1
    )
    identity = np.eye(len(columns))
    similarity = np.nan_to_num(correlations, nan=1.0) + identity
    anchors = [int(similarity.sum(axis=1).argmin())]
    while len(anchors) < n_profiles:
        anchors.append(int(similarity[anchors].max(axis=0).argmin()))
    profiles = np.fmax(correlations, identity)[sorted(anchors)] ** 2
    return profiles / profiles.sum(axis=1, keepdims=True)


def _normal_equations(matrix: DataFrame, profiles: np.ndarray) -> np.ndarray:
    """Compute each column's Gram matrix of (weights, value) over the rows where it is observed."""
    n_profiles, n_columns = profiles.shape
    sums = np.zeros((n_columns, n_profiles + 1, n_profiles + 1))

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(sums.shape)
        for batch in batches:
            values = batch.to_numpy(float)
            # Profiles describe ratios, and a row with n observed entries provides n - 1 of them.
            values = values * (np.isfinite(values).sum(axis=1, keepdims=True) - 1)
            weights = _fit_weights(values, profiles)
            for index, column in enumerate(values.T):
                observed = np.column_stack([weights, column])[~np.isnan(column)]
                total[index] += observed.T @ observed
        yield pd.DataFrame({"index": np.arange(total.size), "total": total.ravel()})

    partial_sums = matrix.mapInPandas(compute_partial_sums, "index int, total double")
    for index, total in partial_sums.groupBy("index").sum("total").collect():
        sums.flat[index] = total
    return sums


def _fit_weights(values: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    outer_products = np.einsum("kj,lj->jkl", profiles, profiles)
    gram = np.tensordot(~np.isnan(values), outer_products, axes=1)
    moment = np.nan_to_num(values) @ profiles.T
    # Rows with few entries are underdetermined. A minimum-norm starting point favours no profile.
    min_norm = np.linalg.solve(
        gram + _RIDGE * np.eye(len(profiles)), moment[..., None]
    )[..., 0]
    return _solve_nnls(gram, moment, np.maximum(min_norm, 0))


def _solve_nnls(
    gram: np.ndarray, moment: np.ndarray, solution: np.ndarray
) -> np.ndarray:
    """Solve a batch of small non-negative least-squares problems by coordinate descent."""
    for _ in range(_SWEEPS):
        for k in range(moment.shape[1]):
            solution[:, k] = 0
            residual = moment[:, k] - np.einsum("nl,nl->n", gram[:, k], solution)
            solution[:, k] = np.maximum(residual, 0) / (gram[:, k, k] + _RIDGE)
    return solution
