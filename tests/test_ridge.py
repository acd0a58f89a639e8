"""Test distributed ridge regression against brute-force leave-one-out cross-validation."""

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, when

from tests.brute_force import Samples
from tests.support import collect_rows
from vanecast.models.ridge import fit_ridge

INPUTS = ["signal", "twin", "patchy", "large", "constant", "absent"]
SCHEMA = f"model string, position int, is_train boolean, {' double, '.join(INPUTS)} double, label double"


def make_rows(
    model: str, noise: float, size: int = 60, n_train: int = 48
) -> list[dict]:
    rng = np.random.default_rng(size + int(noise * 10))
    rows = []
    for position in range(size):
        signal, nullable_feature, jitter, error = map(float, rng.normal(size=4))
        inputs = [
            signal,
            signal,
            nullable_feature if position % 3 else None,
            1e6 + jitter,
            1013.2,
            None,
        ]
        label = 3 + 2 * signal - nullable_feature + noise * error
        metadata = {
            "model": model,
            "position": position,
            "is_train": position < n_train,
        }
        rows.append({**metadata, **dict(zip(INPUTS, inputs)), "label": label})
    return rows


GROUPS = {
    "clean": make_rows("clean", 0.1),
    "noisy": make_rows("noisy", 4.0),
    "hopeless": make_rows("hopeless", 500.0),
    "flat": [{**row, "label": 3.7} for row in make_rows("flat", 1.0)],
    "single": make_rows("single", 1.0, size=2, n_train=1),
    "untrained": make_rows("untrained", 1.0, size=9, n_train=0),
    "unvalidated": make_rows("unvalidated", 1.0, size=9, n_train=9),
}


def fit(
    spark, split_groups: list[str], labels: dict | None = None, **options
) -> list[dict]:
    """Fit all groups, splitting only those in `split_groups` into blocks of seven samples."""
    samples_df = spark.createDataFrame(
        [row for rows in GROUPS.values() for row in rows], SCHEMA
    )
    block_id = when(col("model").isin(split_groups), floor(col("position") / 7))
    return collect_rows(
        fit_ridge(
            samples_df,
            ["model"],
            INPUTS,
            labels or {"y": col("label")},
            block_id,
            **options,
        )
    )


@pytest.fixture(
    scope="module",
    params=[list(GROUPS), ["noisy"], []],
    ids=["all cut", "one cut", "none cut"],
)
def fits(spark, request):
    return {
        row["model"]: row
        for row in fit(spark, request.param, totals={"label_sum": col("label")})
    }


@pytest.mark.parametrize("model", ["clean", "noisy", "hopeless", "flat"])
def test_fit_matches_explicit_leave_one_out(fits, model):
    samples = Samples.of(GROUPS[model], INPUTS, "label")
    expected = samples.full_fit(really_leave_out=True)
    assert fits[model]["alpha"] == expected.alpha
    assert fits[model]["weights"] == pytest.approx(expected.weights, rel=1e-7, abs=1e-9)
    assert fits[model]["fill_values"] == pytest.approx(expected.fill_values)
    assert fits[model]["intercept"] == pytest.approx(expected.intercept, rel=1e-7)
    assert fits[model]["holdout_mae"] == pytest.approx(
        samples.holdout_mae(really_leave_out=True), abs=1e-7
    )


def test_noisier_labels_get_stronger_regularization(fits):
    assert fits["clean"]["alpha"] < fits["noisy"]["alpha"] < fits["hopeless"]["alpha"]


def test_duplicate_features_get_equal_weights_and_constant_features_get_zero(fits):
    signal_weight, duplicate_weight, _, _, constant_weight, all_null_weight = fits[
        "clean"
    ]["weights"]
    assert signal_weight == pytest.approx(duplicate_weight)
    assert (constant_weight, all_null_weight) == (0, 0)


def test_sample_counts_and_totals(fits):
    assert [fits["clean"][name] for name in ("n_samples", "n_train", "n_holdout")] == [
        60,
        48,
        12,
    ]
    assert fits["clean"]["label_sum"] == pytest.approx(
        sum(row["label"] for row in GROUPS["clean"])
    )


def test_model_trained_on_one_sample_predicts_that_label(fits):
    train_label, holdout_label = (row["label"] for row in GROUPS["single"])
    assert fits["single"]["holdout_mae"] == pytest.approx(
        abs(train_label - holdout_label)
    )


@pytest.mark.parametrize("model", ["untrained", "unvalidated"])
def test_empty_train_or_holdout_set_yields_model_with_null_mae(fits, model):
    assert fits[model]["holdout_mae"] is None
    assert np.isfinite(fits[model]["weights"]).all()


def test_holdout_is_excluded_from_fit_when_refit_is_disabled(spark):
    train_only_fit = Samples.of(GROUPS["noisy"][:48], INPUTS, "label").full_fit()
    (noisy_fit,) = (
        row for row in fit(spark, ["noisy"], refit=False) if row["model"] == "noisy"
    )
    assert noisy_fit["weights"] == pytest.approx(train_only_fit.weights, abs=1e-7)


@pytest.mark.parametrize("cut", [["clean"], []])
def test_each_label_is_fitted_on_its_non_null_samples(spark, cut):
    label = col("label")
    position = col("position")
    labels = {
        "all": label,
        "late": when(position >= 20, label),
        "none": when(position < 0, label),
    }
    models = {
        row["label"]: row for row in fit(spark, cut, labels) if row["model"] == "clean"
    }
    assert models.keys() == {"all", "late"}
    for name, rows in {"all": GROUPS["clean"], "late": GROUPS["clean"][20:]}.items():
        samples = Samples.of(rows, INPUTS, "label")
        assert models[name]["weights"] == pytest.approx(
            samples.full_fit().weights, abs=1e-7
        )
        assert models[name]["label_mae"] == pytest.approx(
            np.abs(samples.labels[~samples.is_train]).mean()
        )
