"""Linear algebra for ridge regression on a bounded block of samples. Runs on executors.

A block has one row per sample: the inputs, the labels, and a flag that is 1 for training or 0 for
holdout. NaN marks a missing value. Fitting takes three passes over a key's blocks. Each pass produces
partial sums that are additive across blocks, and depends only on the sums from earlier passes.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Candidate L2 penalties for leave-one-out (LOO) cross-validation.
ALPHAS = (0.1, 1.0, 10.0, 100.0, 1000.0)

# LOO losses tie within this tolerance (relative, or absolute near zero); ties go to the smaller penalty.
LOSS_TOLERANCE = 1e-9

# Inputs with a standard deviation below this are treated as constant and get zero weight.
MIN_DEVIATION = 1e-9

MODEL_TYPE = pa.struct(
    {
        "n_train": pa.int64(),
        "n_holdout": pa.int64(),
        "holdout_mae": pa.float64(),
        "label_mae": pa.float64(),
        "alpha": pa.float64(),
        "weights": pa.list_(pa.float64()),
        "fill_values": pa.list_(pa.float64()),
        "intercept": pa.float64(),
    }
)


class BlockLayout(NamedTuple):
    """Column layout of a block, and whether to refit each label on all samples after validation."""

    n_inputs: int
    n_labels: int
    refit: bool


class _FitSamples(NamedTuple):
    """A block's training and holdout samples for one fit, with the label in the last column."""

    fitted: np.ndarray
    held_out: np.ndarray


def _compute_column_sums(samples: _FitSamples) -> np.ndarray:
    """First pass: compute the sum and count of non-missing values in each column."""
    return np.concatenate(
        [np.nansum(samples.fitted, axis=0), np.sum(~np.isnan(samples.fitted), axis=0)]
    )


def _compute_scatter_matrix(
    samples: _FitSamples, column_sums: np.ndarray
) -> np.ndarray:
    """Second pass: compute the scatter matrix. Centring first avoids precision loss on large inputs."""
    centred = _center_and_impute(samples.fitted, column_sums)
    return (centred.T @ centred).ravel()


def _compute_losses(
    samples: _FitSamples, column_sums: np.ndarray, scatter: np.ndarray
) -> np.ndarray:
    """Third pass: sum the squared LOO errors and the absolute holdout errors for each penalty.

    The last two elements are the sum of absolute holdout labels and the holdout size.
    """
    weights, axes, shrinkage = _solve_ridge(column_sums, scatter)
    train, holdout = (_center_and_impute(split, column_sums) for split in samples)
    residuals = train[:, -1:] - train[:, :-1] @ weights
    # The LOO error equals residual / (1 - leverage), so no refitting is needed.
    leverage = (
        1.0 / max(column_sums[-1], 1) + np.square(train[:, :-1] @ axes) @ shrinkage
    )
    loo_errors = _safe_divide(residuals, 1.0 - leverage, leverage < 1.0)
    holdout_errors = np.abs(holdout[:, -1:] - holdout[:, :-1] @ weights)
    holdout_stats = [np.abs(samples.held_out[:, -1]).sum(), len(holdout)]
    return np.concatenate(
        [np.square(loo_errors).sum(axis=0), holdout_errors.sum(axis=0), holdout_stats]
    )


PASSES = (_compute_column_sums, _compute_scatter_matrix, _compute_losses)


def run_next_pass(
    layout: BlockLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each block's `samples` and earlier `sums` with the next pass's partial sums (`addends`)."""
    for batch in batches:
        blocks = zip(_to_numpy_arrays(batch["samples"]), batch["sums"])
        partial_sums = [
            _run_next_pass(
                _split_block_by_fit(layout, block), _to_numpy_arrays(sums.values)
            )
            for block, sums in blocks
        ]
        column = pa.array(partial_sums, pa.list_(pa.float64()))
        yield batch.drop_columns(["samples", "sums"]).append_column("addends", column)


def fit_from_sums(
    layout: BlockLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each key's `sums` from all passes with fitted `models`, one per label."""
    for batch in batches:
        models = [
            _build_models(layout, _to_numpy_arrays(sums.values))
            for sums in batch["sums"]
        ]
        yield batch.drop_columns(["sums"]).append_column(
            "models", pa.array(models, pa.list_(MODEL_TYPE))
        )


def fit_whole_blocks(
    layout: BlockLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run all passes locally for single-block keys, replacing their `samples` with fitted `models`."""

    def fit(block: np.ndarray) -> list[dict]:
        fit_samples = _split_block_by_fit(layout, block)
        sums = []
        for _ in PASSES:
            sums.append(_run_next_pass(fit_samples, sums))
        return _build_models(layout, sums)

    for batch in batches:
        models = pa.array(
            map(fit, _to_numpy_arrays(batch["samples"])), pa.list_(MODEL_TYPE)
        )
        yield batch.drop_columns(["samples"]).append_column("models", models)


def _split_block_by_fit(layout: BlockLayout, block: np.ndarray) -> list[_FitSamples]:
    """Return each label's samples for the validation fit, followed by those for its refit if enabled."""
    block = block.reshape(-1, layout.n_inputs + layout.n_labels + 1)
    fit_samples = []
    for label_index in range(layout.n_inputs, layout.n_inputs + layout.n_labels):
        labelled = block[~np.isnan(block[:, label_index])]
        rows = labelled[:, [*range(layout.n_inputs), label_index]]
        is_train = labelled[:, -1] == 1
        fit_samples.append(_FitSamples(rows[is_train], rows[~is_train]))
        if layout.refit:
            fit_samples.append(_FitSamples(rows, rows[:0]))
    return fit_samples


def _run_next_pass(
    fit_samples: Sequence[_FitSamples], sums: Sequence[np.ndarray]
) -> np.ndarray:
    sums_by_fit = (pass_sums.reshape(len(fit_samples), -1) for pass_sums in sums)
    return np.concatenate(list(map(PASSES[len(sums)], fit_samples, *sums_by_fit)))


def _build_models(layout: BlockLayout, sums: Sequence[np.ndarray]) -> list[dict]:
    """Build one model per label, with scores from its validation fit and coefficients from its final fit."""
    sums_by_label = (
        pass_sums.reshape(layout.n_labels, 1 + layout.refit, -1) for pass_sums in sums
    )
    return [
        _compute_scores(column_sums[0], losses[0])
        | _compute_coefficients(column_sums[-1], scatter[-1], losses[-1])
        for column_sums, scatter, losses in zip(*sums_by_label)
    ]


def _compute_scores(column_sums: np.ndarray, losses: np.ndarray) -> dict:
    sizes = {"n_train": int(column_sums[-1]), "n_holdout": int(losses[-1])}
    if not all(sizes.values()):
        return sizes
    maes = losses[len(ALPHAS) : -1] / sizes["n_holdout"]
    return sizes | {
        "holdout_mae": maes[_best_penalty_index(losses)],
        "label_mae": maes[-1],
    }


def _compute_coefficients(
    column_sums: np.ndarray, scatter: np.ndarray, losses: np.ndarray
) -> dict:
    best_index = _best_penalty_index(losses)
    means = _column_means(column_sums)
    weights = _solve_ridge(column_sums, scatter)[0][:, best_index]
    intercept = means[-1] - means[:-1] @ weights
    return {
        "alpha": ALPHAS[best_index],
        "weights": weights,
        "fill_values": means[:-1],
        "intercept": intercept,
    }


def _best_penalty_index(losses: np.ndarray) -> int:
    loo_losses = losses[: len(ALPHAS)]
    return int(
        np.argmax(
            loo_losses <= max(loo_losses.min() * (1 + LOSS_TOLERANCE), LOSS_TOLERANCE)
        )
    )


def _solve_ridge(
    column_sums: np.ndarray, scatter: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Solve for every penalty's weights, in original units, using a single eigendecomposition.

    Also returns the principal axes and per-penalty shrinkage factors needed to compute leverages.
    """
    scatter = scatter.reshape(len(column_sums) // 2, -1)
    stddevs = np.sqrt(np.diag(scatter)[:-1] / max(column_sums[-1], 1))
    scale = _safe_divide(np.ones_like(stddevs), stddevs, stddevs >= MIN_DEVIATION)
    eigenvalues, axes = np.linalg.eigh(scatter[:-1, :-1] * np.outer(scale, scale))
    axes = scale[:, None] * axes
    shrinkage = 1.0 / np.add.outer(np.maximum(eigenvalues, 0.0), ALPHAS)
    return axes @ (shrinkage * (axes.T @ scatter[:-1, -1:])), axes, shrinkage


def _column_means(column_sums: np.ndarray) -> np.ndarray:
    sums, counts = column_sums.reshape(2, -1)
    return _safe_divide(sums, counts, counts > 0)


def _center_and_impute(rows: np.ndarray, column_sums: np.ndarray) -> np.ndarray:
    """Subtract the column means and set missing values to zero, which is equivalent to mean imputation."""
    return np.where(np.isnan(rows), 0.0, rows - _column_means(column_sums))


def _safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, is_defined: np.ndarray
) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=is_defined
    )


def _to_numpy_arrays(list_array: pa.ListArray) -> list[np.ndarray]:
    values = list_array.values.to_numpy(zero_copy_only=False)
    offsets = list_array.offsets.to_numpy()
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]
