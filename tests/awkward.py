"""Small synthetic tables full of edge cases: ties, nulls, boundary values and malformed messages.

Values and timestamps are drawn from small discrete sets so that collisions are frequent.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from tests.support import at, message, payload, reading, rule, site
from vanecast.domain import MEASURES, ENSEMBLE_MEMBERS, VARIABLES
from vanecast.schemas import GRID_FIELDS
from vanecast.sources.payloads import HOURLY_FIELD_MAPPING

SITES = [
    site("a", 10.125, -0.05, "Europe/Paris"),
    site("Ä b/c=d%2F", -10.125, -170.875, "Asia/Kathmandu"),
    site("A", 10.2, 359.8, "Nowhere/Land"),
    site("\U0001f300", -0.1, 0.125, "America/St_Johns"),
    site("without data", 80.0, 80.0),
]
CELLS = [(10.25, 359.75), (-10.0, 189.25), (0.0, 0.25), (10.0, 0.0)]

# The last id is not a configured location.
LOCATION_IDS = [location["id"] for location in SITES[:4]] + ["a "]

RULES = [
    rule("frost", "temperature_c", "lt", 0.0, "critical"),
    rule("warm", "temperature_c", "gte", 1.5),
    rule("rain", "precipitation_mm", "gt", 1.0, "info"),
    rule("calm", "wind_speed_ms", "between", 0.5),
    rule("dry air", "humidity_pct", "lte", 0.0),
    rule("wrong case", "Temperature_C", "gt", -99.0),
]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        return {
            "locations": SITES,
            "alert_rules": RULES,
            "observations": _deduplicate(
                self.observations(), "time", "location_id", "source"
            ),
            "nwp_forecasts": list(self.model_runs()),
            "predictions": _deduplicate(
                self.predictions(),
                "created_at",
                "location_id",
                "horizon_hours",
                "model_version",
            ),
            "model_champions": list(self.champions()),
            "model_artifacts": list(self.artifacts()),
            "alerts": list(self.alerts()),
            "grid_cells": self.with_repeats(self.grid_cells()),
            "grid_files": self.with_repeats(self.grid_files()),
            "api_payloads": self.with_repeats(self.payloads()),
            "topic_messages": self.with_repeats(self.messages()),
        }

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def with_repeats(self, rows) -> list[dict]:
        return [row for row in rows for _ in range(self.choice([1, 1, 1, 2, 3]))]

    def values(self, columns=MEASURES) -> dict:
        candidates = [None, 0.0, 0.5, 1.0, 1.5, 2.0]
        return {
            column: self.choice(candidates + [-0.5, -1.0] * (column == "temperature_c"))
            for column in columns
        }

    def observations(self):
        for location_id, first_hour in zip(LOCATION_IDS, (-520, -340, -200, -30, -170)):
            for hour in range(first_hour, 3):
                if self.chance(0.85) and not -460 < hour < -345:
                    yield reading(at(hour), location_id, **self.values())
                if self.chance(0.02):
                    yield reading(
                        at(hour, 1800),
                        location_id,
                        temperature_c=self.choice([-80.0, -80.5, 60.0, 61.0]),
                    )
                if self.chance(0.2):
                    yield reading(
                        at(hour, self.choice([0, 1, 1800, 3599.5])),
                        location_id,
                        "backup",
                        **self.values(),
                    )
        yield reading(at(-5, 60), "one row", wind_speed_ms=-1.0)
        yield reading(at(-5), "backup only", "backup")

    def model_runs(self):
        for location_id in LOCATION_IDS:
            for model, interval_hours in (("gfs", 6), ("icon", 48)):
                for run_hour in (
                    hour for hour in range(-216, 0, interval_hours) if self.chance(0.8)
                ):
                    for horizon in range(1, self.choice([3, 30, 49])):
                        time_fields = {
                            "run_time": at(run_hour),
                            "valid_time": at(run_hour + horizon),
                            "horizon_hours": horizon,
                        }
                        yield {
                            **time_fields,
                            "location_id": location_id,
                            "model": model,
                            **self.values(),
                        }

    def predictions(self):
        for location_id in LOCATION_IDS:
            for version in (*ENSEMBLE_MEMBERS, "ensemble", "trial_v1"):
                for start_hour in (
                    hour
                    for hour in range(-414, 7, 6)
                    if self.chance(0.3) and version != "gfs_raw"
                ):
                    created_at = at(start_hour, self.choice([0, 1200, 1200.000001]))
                    for horizon in range(self.choice([7, 24, 25, 49])):
                        valid_time = at(
                            start_hour + horizon,
                            self.choice([0] * 20 + [-3600, 1800, 1200]),
                        )
                        row = {
                            "created_at": created_at,
                            "valid_time": valid_time,
                            "horizon_hours": horizon,
                        }
                        row |= {
                            "location_id": location_id,
                            "model_version": version,
                            **self.values(VARIABLES),
                        }
                        yield row
                        if version == "gfs_corrected" and (
                            location_id == "A" or self.chance(0.9)
                        ):
                            overrides = (
                                self.values(VARIABLES)
                                if location_id != "A" and self.chance(0.5)
                                else {}
                            )
                            yield {**row, "model_version": "gfs_raw", **overrides}

    def champions(self):
        for location_id in LOCATION_IDS:
            for variable in (
                name for name in (*VARIABLES, "humidity_pct") if self.chance(0.8)
            ):
                version = self.choice(
                    [*ENSEMBLE_MEMBERS, "ensemble", "trial_v1", "gone"]
                )
                evaluation = {"mae": self.choice([None, 0.25]), "evaluated_at": at(-30)}
                yield {
                    "location_id": location_id,
                    "variable": variable,
                    "model_version": version,
                    **evaluation,
                }

    def artifacts(self):
        def random_vector() -> list:
            return [self.uniform(-1, 1) for _ in range(7)] + self.choice(
                [[0.5]] * 12 + [[None], [], [1.0, 1.0]]
            )

        for location_id in LOCATION_IDS:
            for model_name in (
                f"{kind}_{variable}"
                for kind in ("gfs_correction", "ensemble")
                for variable in VARIABLES
            ):
                members = self.choice(
                    [ENSEMBLE_MEMBERS] * 6
                    + [None, ENSEMBLE_MEMBERS[::-1], (*ENSEMBLE_MEMBERS[:4], None)]
                )
                model = {
                    "members": members,
                    "weights": random_vector(),
                    "fill_values": random_vector(),
                    "intercept": -0.5,
                }
                if self.chance(0.8):
                    yield {
                        "model_key": f"{location_id}/{model_name}",
                        **model,
                        "n_samples": 400,
                        "updated_at": at(-30),
                    }

    def alerts(self):
        for index in range(400):
            seconds = self.choice([0, 0, 0.000001, 1800])
            hours = self.choice([-self.randrange(6, 60)] * 20 + [-3, 0, 1])
            key_fields = {
                "location_id": self.choice(LOCATION_IDS + ["a"] * 5),
                "rule_id": self.choice(["frost", "rain"]),
            }
            details = {
                "severity": "info",
                "metric": "m",
                "threshold": 1e-7,
                "message": RULES[0]["message"],
            }
            time_fields = {
                "triggered_at": at(hours, seconds),
                "observation_time": at(hours),
            }
            yield {
                "id": f"alert-{index}",
                **key_fields,
                **details,
                **time_fields,
                "value": self.uniform(-9, 9),
            }

    def grid_cells(self):
        for run_hour in (hour for hour in range(-246, 1, 6) if self.chance(0.5)):
            for horizon in (
                hour for hour in (0, 1, 2, 24, 25, 48, 49) if self.chance(0.7)
            ):
                for lat, lon in self.sample(CELLS, 3):
                    for layer in self.sample(range(3), 2):
                        fields = {
                            name: self.choice([None, float("nan"), 0.0, 0.0, 3.0, -4.0])
                            for name in GRID_FIELDS
                        }
                        cell = {"lat": lat, "lon": lon, "layer": layer}
                        yield {
                            "run_time": at(run_hour),
                            "horizon_hours": horizon,
                            **cell,
                            **fields,
                        }

    def grid_files(self):
        for file_id in range(30):
            metadata = {
                "source": "gfs",
                "location_id": self.choice(LOCATION_IDS),
                "fetched_at": self.fetch_time(),
            }
            content = self.randbytes(self.choice([0, 1, 300]))
            yield {
                "file_id": file_id,
                **metadata,
                "ext": self.choice([None, "bin", "grib2"]),
                "content": content,
            }

    def fetch_time(self) -> datetime:
        return at(self.choice([-18, -12, -12, -6]), self.choice([-0.5, 0, 0, 0.25]))

    def time_text(self, timestamp: datetime) -> str | None:
        if self.chance(0.004):
            return self.choice(
                [
                    None,
                    "soon",
                    "2024-02-30T10:00",
                    "2024-10-26 10:00",
                    "2024-10-26T24:00",
                ]
            )
        local_time = timestamp.astimezone(
            timezone(timedelta(minutes=self.choice([-210, 60])))
        )
        utc_strings = [
            f"{timestamp:%Y-%m-%dT%H:%M}{suffix}"
            for suffix in ("", "", "Z", ":00", ":00.000Z")
        ]
        return self.choice(
            [
                *utc_strings,
                *utc_strings,
                local_time.isoformat(),
                local_time.isoformat(timespec="minutes"),
            ]
        )

    def damaged(self, document: dict) -> str | None:
        """Serialize the document to JSON, occasionally corrupting it (e.g. truncation, trailing data, a bad field)."""
        if self.chance(0.05):
            document[self.choice(list(document))] = self.choice([None, True])
        text = json.dumps(document, ensure_ascii=self.chance(0.5))
        return self.choice(
            [None, "", "7", text[:-1], text + "}", text * 2, f"[{text}]"] + [text] * 60
        )

    def payloads(self):
        for payload_id, wind_speed in [(1000, 0), (1001, -0.1)]:
            boundary_values = {
                "time": [at(-2), at(-1)],
                "temperature_2m": [-80, 60],
                "windspeed_10m": [wind_speed],
            }
            yield payload(payload_id, {"hourly": boundary_values}, fetched_at=at(-6))
        for payload_id in self.sample(range(1000), 220):
            kind = self.choice(
                ["recent", "recent", "forecast", "archive", "model", "model", "current"]
            )
            source = self.choice(["gfs", "aifs"]) if kind == "model" else kind
            body = (
                self.current_answer() if kind == "current" else self.hourly_answer(kind)
            )
            metadata = {
                "source": source,
                "location_id": self.choice(LOCATION_IDS),
                "fetched_at": self.fetch_time(),
            }
            yield payload(payload_id, self.damaged(body), kind, **metadata)

    def hourly_answer(self, kind: str) -> dict:
        start_hour = self.choice(
            [-1455, -100, 8] if kind == "archive" else [-18, -6, 0]
        )
        timestamps = [
            at(start_hour + step, self.choice([0] * 12 + [-3600, 1800]))
            for step in range(self.randrange(10))
        ]
        hourly = {"time": [self.time_text(timestamp) for timestamp in timestamps]}
        for name in (
            name for name in HOURLY_FIELD_MAPPING.values() if self.chance(0.9)
        ):
            length = max(len(timestamps) + self.choice([0, 0, -2, 2]), 0)
            values = [
                self.choice([None, 0, 0.5, 1, 1.5] * 80 + ["1.5", -90])
                for _ in range(length)
            ]
            hourly[name] = values if self.chance(0.9) else None
        return {"hourly": hourly, "note": {"hourly": "ignored"}}

    def current_answer(self) -> dict:
        def random_fields(*names: str) -> dict:
            return {
                name: self.choice([None, 0, 1.5] * 30 + ["n/a"])
                for name in names
                if self.chance(0.7)
            }

        epoch_seconds = int(at(-self.randrange(3)).timestamp()) + self.choice(
            [0, 0, 1, 1800, 0.5]
        )
        response = {
            "dt": epoch_seconds,
            "main": random_fields("temp", "humidity", "pressure"),
            "wind": random_fields("speed", "deg"),
        }
        optional_fields = {
            "clouds": random_fields("all"),
            "rain": random_fields("1h", "3h"),
        }
        return response | self.choice(
            [optional_fields] * 4
            + [{}, {"clouds": 5, "rain": None}, {"rain": '{"1h": 2}'}]
        )

    def messages(self):
        for message_id in self.sample(range(1000), 300):
            location_id = self.choice(LOCATION_IDS + ["a"] * 3)
            minutes = self.randrange(-300, 0, 10)
            event = {
                "event_id": f"event-{self.randrange(200)}",
                "location_id": location_id,
                "source": "primary",
                "ingested_at": self.time_text(
                    at(self.choice([0, 0, -0.25, -0.5, -20]), 60 * minutes)
                ),
                "observations": [
                    self.streamed_reading(location_id) for _ in range(self.randrange(5))
                ],
            }
            arrived_at = at(0, 60 * minutes + self.choice([0, 0, 0, 0.000001, -1]))
            yield message(message_id, arrived_at, self.damaged(event))

    def streamed_reading(self, event_location_id: str) -> dict:
        timestamp = self.time_text(at(self.choice([-300, -4, -3, -2, 3, 4])))
        location_id = self.choice([event_location_id] * 20 + ["a", "elsewhere"])
        row = reading(
            timestamp,
            location_id,
            self.choice(["primary"] * 8 + ["backup", "buoy"]),
            **self.values(),
        )
        if self.chance(0.06):
            row[self.choice(list(row))] = self.choice([None, "2", -80, 60.5])
        return row


def _deduplicate(rows, *key_columns: str) -> list[dict]:
    return list(
        {tuple(row[column] for column in key_columns): row for row in rows}.values()
    )
