"""Test the training plans against single-machine reference fits and check holdout accuracy."""

import math
import shutil
from functools import cache
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.brute_force import load_samples_by_model
from tests.support import (
    NOW,
    make_arrow_table,
    assert_same_rows,
    at,
    collect_rows,
    run_duckdb_query,
)
from vanecast.domain import ENSEMBLE_MEMBERS
from vanecast.models import ensemble, store
from vanecast.plans import forecasting_sql, training, training_sql, verification_sql
from vanecast.plans.base_sql import VARIABLES_SUBQUERY, column_by_name_sql
from vanecast.plans.observations_sql import FEATURE_HISTORY
from vanecast.runtime import materialize
from vanecast.schemas import MODEL_ARTIFACTS, PREDICTIONS


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_model(rows) -> dict[tuple[str, str], dict]:
    return {(row["location_id"], row["variable"]): row for row in collect_rows(rows)}


def project(rows: list[dict], *columns: str) -> list[dict]:
    return [
        {name: row[name] for name in ("location_id", "variable", *columns)}
        for row in rows
    ]


def expected_fit_summary(key: tuple[str, str], samples) -> dict:
    sample_counts = {"n_samples": len(samples.labels), "n_holdout": samples.n_holdout}
    return {
        "location_id": key[0],
        "variable": key[1],
        **sample_counts,
        "fit": samples.full_fit(),
    }


@cache
def expected_blends(folder: str) -> list[dict]:
    rows = []
    best_members = index_by_model(
        run_duckdb_query(folder, training_sql.BEST_MEMBER_HOLDOUT)
    )
    query = training_sql.ENSEMBLE_TRAINING_SET
    for key, samples in load_samples_by_model(
        folder, query, list(ensemble.INPUTS), "observed", 100
    ).items():
        mae = samples.holdout_mae()
        best_member_mae = best_members[key]["best_member_mae"]
        is_deployed = best_member_mae is None or best_member_mae - mae > 1e-9
        rows.append(
            {
                **best_members[key],
                **expected_fit_summary(key, samples),
                "ensemble_mae": mae,
                "deployed": is_deployed,
            }
        )
    return rows


def copy_with_deployed_models(
    folder: str, target_dir, kind: str, fits: list[dict]
) -> str:
    """Copy the tables to `target_dir` and upsert the deployed `fits` into the copied model artifacts."""
    shutil.copytree(folder, target_dir, copy_function=shutil.copyfile)
    models = {
        row["model_key"]: row
        for row in pq.read_table(target_dir / "model_artifacts.parquet").to_pylist()
    }
    for row in (row for row in fits if row["deployed"]):
        key = f"{row['location_id']}/{kind}_{row['variable']}"
        models[key] = {
            "model_key": key,
            "members": ENSEMBLE_MEMBERS,
            **row["fit"]._asdict(),
        }
    pq.write_table(
        make_arrow_table(MODEL_ARTIFACTS, list(models.values())),
        target_dir / "model_artifacts.parquet",
    )
    return str(target_dir)


def expected_model_used(
    folder: str, kind: str, fits: list[dict]
) -> dict[tuple[str, str], str]:
    status = index_by_model(
        run_duckdb_query(
            folder, f"FROM ({training_sql.MODEL_STORE_STATUS}) WHERE kind = '{kind}'"
        )
    )
    model_used = {
        key: "stored" if row["status"] == "active" else "none"
        for key, row in status.items()
    }
    return model_used | {
        (row["location_id"], row["variable"]): "new" for row in fits if row["deployed"]
    }


def expected_ensemble_cycle(folder: str, target_dir) -> tuple[list[dict], dict]:
    """Return the expected predictions and champion models after one ensemble cycle."""
    retrained_dir = copy_with_deployed_models(
        folder, target_dir, "ensemble", expected_blends(folder)
    )
    new_predictions = collect_rows(
        run_duckdb_query(retrained_dir, forecasting_sql.ENSEMBLE_PREDICT)
    )
    stored_predictions = pq.read_table(target_dir / "predictions.parquet").to_pylist()
    pq.write_table(
        make_arrow_table(PREDICTIONS, stored_predictions + new_predictions),
        target_dir / "predictions.parquet",
    )
    return new_predictions, index_by_model(
        run_duckdb_query(retrained_dir, verification_sql.CHAMPION_SELECTION)
    )


def temperature_mae_improvement(rows: list[dict]) -> float:
    rows = [row for row in rows if row["variable"] == "temperature_c"]
    assert len(rows) >= 10
    return 1 - mean(min(row["mae_raw"], row["mae_corrected"]) for row in rows) / mean(
        row["mae_raw"] for row in rows
    )


def test_linear_corrections_reduce_temperature_mae(spark, sample_tables):
    assert (
        temperature_mae_improvement(
            collect_rows(training.correction_train(spark, sample_tables))
        )
        >= 0.15
    )


def test_to_artifacts_rejects_sample_count_overflow(spark):
    fits = spark.createDataFrame(
        [("a", "temperature_c", 2**31)],
        "location_id string, variable string, n_samples long",
    )
    with pytest.raises(Exception, match="more samples"):
        store.to_artifacts(fits, store.CORRECTION, NOW).collect()


def test_ensemble_train(spark, folder):
    columns = (
        "n_samples",
        "n_holdout",
        "ensemble_mae",
        "best_member",
        "best_member_mae",
        "deployed",
    )
    assert_same_rows(
        training.ensemble_train(spark, folder),
        project(expected_blends(folder), *columns),
    )


def test_ensemble_weights(spark, folder):
    expected = [
        {
            **row,
            **row["fit"]._asdict(),
            "input_name": name,
            "weight": float(weight),
            "fill_value": float(fill_value),
        }
        for row in expected_blends(folder)
        for name, weight, fill_value in zip(
            ensemble.INPUTS, row["fit"].weights, row["fit"].fill_values
        )
    ]
    columns = ("input_name", "weight", "fill_value", "intercept", "alpha", "n_samples")
    assert_same_rows(
        training.ensemble_weights(spark, folder), project(expected, *columns)
    )


def test_ensemble_daily_cycle(spark, folder, tmp_path):
    predictions, champions = expected_ensemble_cycle(folder, tmp_path / "tables")
    expected = []
    for (location_id, variable), model_used in expected_model_used(
        folder, "ensemble", expected_blends(folder)
    ).items():
        matching_rows = [
            row
            for row in predictions
            if row["location_id"] == location_id and row[variable] is not None
        ]
        champion = champions.get((location_id, variable), {})
        expected.append(
            {
                "location_id": location_id,
                "variable": variable,
                "model_used": model_used,
                "n_predicted": len(matching_rows),
                "mean_predicted": (
                    mean(row[variable] for row in matching_rows)
                    if matching_rows
                    else None
                ),
                "last_valid_time": max(
                    (row["valid_time"] for row in matching_rows), default=None
                ),
                "champion": champion.get("model_version"),
                "champion_mae": champion.get("mae"),
            }
        )
    assert_same_rows(training.ensemble_daily_cycle(spark, folder), expected)


def test_pooled_trees_reduce_temperature_mae(spark, sample_tables):
    assert (
        temperature_mae_improvement(
            collect_rows(training.pooled_correction_trees(spark, sample_tables))
        )
        >= 0.15
    )


NOWCAST_SAMPLES_SQL = f"""
WITH readings AS (FROM observations WHERE source = 'primary'),
cut AS (
    SELECT time AS cut FROM (SELECT DISTINCT time FROM readings)
    QUALIFY row_number() OVER (ORDER BY time) = count(*) OVER () * 4 // 5 + 1)
SELECT variable, horizon_hours, count(*) FILTER (later.time < cut) AS n_train,
    count(*) FILTER (o.time >= cut) AS n_holdout,
    avg(abs({column_by_name_sql("later")} - {column_by_name_sql("o")})) FILTER (o.time >= cut) AS mae_persistence
FROM (FROM readings SEMI JOIN ({FEATURE_HISTORY}) USING (location_id, time)) o, readings later,
     range(1, 7) horizons(horizon_hours), {VARIABLES_SUBQUERY}, cut
WHERE later.location_id = o.location_id AND later.time = o.time + to_hours(horizon_hours)
    AND {column_by_name_sql("later")} - {column_by_name_sql("o")} IS NOT NULL
GROUP BY ALL HAVING n_train > 0 AND n_holdout > 0"""


def test_nowcast_sample_counts_and_persistence_mae(spark, folder):
    assert_same_rows(
        training.nowcast_train(spark, folder).drop("mae_model"),
        run_duckdb_query(folder, NOWCAST_SAMPLES_SQL),
    )
