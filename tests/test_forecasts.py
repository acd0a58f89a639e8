"""Tests for deduplicating the prediction log to each model version's latest forecast, with typical and extreme values."""

from datetime import UTC, datetime

import pytest

from tests.support import at, make_df, collect_values
from vanecast.operators.forecasts import latest_forecasts, members_side_by_side
from vanecast.schemas import PREDICTIONS

ISSUED, A_MICROSECOND_LATER = at(-5), at(-5, 1e-6)

# Candidate (issue time, horizon) pairs for the same valid time. The last pair in each list should be selected.
TIE_BREAK_CASES = {
    "newer issue": [(ISSUED, -1024), (A_MICROSECOND_LATER, 1023)],
    "shorter horizon": [(at(-6), -9), (ISSUED, 3), (ISSUED, -2)],
    "huge horizons": [
        (ISSUED, -(2**31)),
        (A_MICROSECOND_LATER, 2**31 - 1),
        (A_MICROSECOND_LATER, 5000),
    ],
    "distant issues": [
        (datetime(1700, 1, 1, tzinfo=UTC), 1),
        (ISSUED, 1),
        (datetime(2200, 1, 1, tzinfo=UTC), 2),
    ],
}


def make_competing_forecasts(spark, candidates: list[tuple[datetime, int]]):
    """Build forecasts where only the latest has a null wind speed, to detect values taken from any other row."""
    group_key = {"location_id": "a", "model_version": "gfs_raw", "valid_time": at(0)}
    rows = [
        {
            **group_key,
            "created_at": issued_at,
            "horizon_hours": horizon,
            "temperature_c": i,
            "wind_speed_ms": 1.0,
        }
        for i, (issued_at, horizon) in enumerate(candidates, 1)
    ]
    rows[-1]["wind_speed_ms"] = None
    return make_df(spark, PREDICTIONS, rows)


@pytest.mark.parametrize("rivals", TIE_BREAK_CASES.values(), ids=TIE_BREAK_CASES)
def test_all_values_come_from_latest_row(spark, rivals):
    predictions_df = make_competing_forecasts(spark, rivals)
    expected = (rivals[-1][1], len(rivals), None)
    latest = collect_values(
        latest_forecasts(predictions_df),
        "horizon_hours",
        "temperature_c",
        "wind_speed_ms",
        "n_issued",
    )
    assert latest == [(*expected, len(rivals))]
    wide_df = members_side_by_side(predictions_df)
    assert collect_values(
        wide_df, "horizon_hours", "gfs_raw.temperature_c", "gfs_raw.wind_speed_ms"
    ) == [expected]
    assert collect_values(wide_df, "icon_raw.temperature_c") == [None]


@pytest.mark.parametrize("reduction", [latest_forecasts, members_side_by_side])
def test_typical_input_uses_hash_aggregate_without_sort(spark, capsys, reduction):
    reduction(make_competing_forecasts(spark, TIE_BREAK_CASES["newer issue"])).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan
