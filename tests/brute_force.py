"""Naive single-machine reference implementations used to verify the distributed model fits."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tests.support import collect_rows, run_duckdb_query

ALPHAS = (0.1, 1.0, 10.0, 100.0, 1000.0)


class RidgeFit(NamedTuple):
    alpha: float
    weights: np.ndarray
    fill_values: np.ndarray
    intercept: float

    def mae(self, features: np.ndarray, labels: np.ndarray) -> float:
        imputed = np.where(np.isnan(features), self.fill_values, features)
        return float(np.abs(imputed @ self.weights + self.intercept - labels).mean())


def fit_ridge(
    features: np.ndarray, labels: np.ndarray, really_leave_out: bool = False
) -> RidgeFit:
    """Fit ridge regression, choosing alpha by leave-one-out cross-validation.

    Solves the normal equations with an explicit intercept column, once per alpha.
    """
    fill_values = np.array(
        [
            np.nanmean(column) if np.isfinite(column).any() else 0.0
            for column in features.T
        ]
    )
    imputed = np.where(np.isnan(features), fill_values, features)
    std_devs = np.where(imputed.std(axis=0) < 1e-9, np.inf, imputed.std(axis=0))
    design_matrix = np.column_stack(
        [np.ones(len(labels)), (imputed - fill_values) / std_devs]
    )

    def solve_normal_equations(matrix: np.ndarray, alpha: float) -> np.ndarray:
        return np.linalg.solve(
            matrix.T @ matrix + np.diag([0.0] + [alpha] * len(fill_values)), matrix.T
        )

    def leave_one_out_error(alpha: float) -> float:
        if really_leave_out:
            refits = (
                solve_normal_equations(np.delete(design_matrix, i, 0), alpha)
                @ np.delete(labels, i)
                for i in range(len(labels))
            )
            return sum(
                (label - row @ refit) ** 2
                for row, label, refit in zip(design_matrix, labels, refits)
            )
        projection = solve_normal_equations(design_matrix, alpha)
        leverage = np.einsum("ij,ji->i", design_matrix, projection)
        return float(
            (
                ((labels - design_matrix @ (projection @ labels)) / (1 - leverage)) ** 2
            ).sum()
        )

    errors = [leave_one_out_error(alpha) for alpha in ALPHAS]
    alpha = next(
        a
        for a, error in zip(ALPHAS, errors)
        if error <= max(min(errors) * (1 + 1e-9), 1e-9)
    )
    coefficients = solve_normal_equations(design_matrix, alpha) @ labels
    weights = coefficients[1:] / std_devs
    return RidgeFit(
        alpha, weights, fill_values, float(coefficients[0] - weights @ fill_values)
    )


class Samples(NamedTuple):
    inputs: np.ndarray
    labels: np.ndarray
    is_train: np.ndarray

    @classmethod
    def of(cls, rows: list[dict], feature_columns: list[str], label_column: str):
        return cls(
            np.array(
                [[row[column] for column in feature_columns] for row in rows],
                dtype=float,
            ),
            np.array([row[label_column] for row in rows]),
            np.array([row["is_train"] for row in rows]),
        )

    @property
    def n_holdout(self) -> int:
        return int((~self.is_train).sum())

    def full_fit(self, **options) -> RidgeFit:
        return fit_ridge(self.inputs, self.labels, **options)

    def holdout_mae(self, **options) -> float:
        fit = fit_ridge(
            self.inputs[self.is_train], self.labels[self.is_train], **options
        )
        return fit.mae(self.inputs[~self.is_train], self.labels[~self.is_train])


def load_samples_by_model(
    data_dir: str,
    query: str,
    feature_columns: list[str],
    label_column: str,
    min_samples: int,
) -> dict[tuple[str, str], Samples]:
    """Run `query` and group its training samples by configured location and variable.

    Groups with fewer than `min_samples` rows are omitted.
    """
    groups = defaultdict(list)
    for row in collect_rows(
        run_duckdb_query(
            data_dir, f"FROM ({query}) WHERE location_id IN (SELECT id FROM locations)"
        )
    ):
        groups[row["location_id"], row["variable"]].append(row)
    return {
        key: Samples.of(rows, feature_columns, label_column)
        for key, rows in groups.items()
        if len(rows) >= min_samples
    }


def apply_cooldown(
    times: list[int], cooldown: int, already_fired: Sequence[int] = ()
) -> list[int]:
    fired: list[int] = []
    for time in sorted(times):
        if not any(
            time - cooldown < fired_at <= time for fired_at in [*already_fired, *fired]
        ):
            fired.append(time)
    return fired
