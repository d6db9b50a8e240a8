"""The day-ahead forecast, against a plain recomputation and by what it may know."""

from __future__ import annotations

import datetime
import random
import statistics
from zoneinfo import ZoneInfo

import pytest

from homegrid.plans import forecast

UTC = datetime.timezone.utc
SCHEMA = "ICP string, half_hour_start string, imported_kwh double"


def half_hours(homes: int = 3) -> list[tuple]:
    """Imports over a clock change, with gaps and a long silence; made up for the test."""
    pick, rows = random.Random(5), []
    for home in range(homes):
        for first in ("2018-03-30", "2018-09-28", "2018-10-20"):
            start = datetime.datetime.fromisoformat(first).replace(tzinfo=UTC)
            for k in range(48 * 4):
                if pick.random() < 0.8:
                    text = (start + datetime.timedelta(minutes=30 * k)).strftime("%Y-%m-%dT%H:%M:%S.000Z")
                    rows.append((f"home {home}", text, None if pick.random() < 0.1 else round(pick.random(), 3)))
    return rows


def plain_forecast(rows: list[tuple]) -> dict:
    known = [(icp, datetime.datetime.fromisoformat(text), text, kwh) for icp, text, kwh in rows if kwh is not None]
    clock = lambda at: at.astimezone(ZoneInfo("Pacific/Auckland")).strftime("%H:%M")
    out = {}
    for icp, at, text, _ in known:
        earlier = [(a, kwh) for i, a, _, kwh in known if i == icp and a <= at - datetime.timedelta(hours=24)]
        usual = [(a, kwh) for a, kwh in earlier if clock(a) == clock(at)]
        recent = [kwh for a, kwh in usual if a >= at - datetime.timedelta(days=28)]
        means = [statistics.fmean(kwh for _, kwh in values) for values in (usual, earlier) if values]
        out[icp, text] = statistics.median(recent) if recent else means[0] if means else None
    return out


def found(spark, rows: list[tuple]) -> dict:
    out = forecast.forecast_imports(spark.createDataFrame(rows, SCHEMA)).collect()
    return {(r["ICP"], r["half_hour_start"]): r["forecast_kwh"] for r in out}


def test_forecasts_match_plain_recomputation(spark):
    rows = half_hours()
    result, expected = found(spark, rows), plain_forecast(rows)
    assert set(result) == set(expected)
    assert all(result[key] == (None if value is None else pytest.approx(value)) for key, value in expected.items())
    assert None in expected.values()


def test_later_half_hours_leave_a_forecast_as_it_was(spark):
    rows = half_hours(1)
    before = found(spark, rows)
    limit = "2018-10-02T00:00:00.000Z"
    changed = [(icp, text, kwh if text < "2018-10-01T00:00:00.000Z" else 99.0) for icp, text, kwh in reversed(rows)]
    after = found(spark, changed)
    early = [key for key in before if key[1] < limit]
    assert early and all(after[key] == before[key] for key in early)
    assert found(spark, [("home", "2018-10-01T00:00:00.000Z", None)]) == {}


def test_forecasts_are_far_better_than_a_plain_mean(spark, sf_dir):
    rows = forecast.grid_import_forecast(spark, sf_dir).orderBy("half_hour_start").collect()
    parsed = [(r["ICP"], datetime.datetime.fromisoformat(r["half_hour_start"]), r["imported_kwh"], r["forecast_kwh"]) for r in rows]
    own = plain = 0.0
    for icp, at, kwh, guess in parsed:
        earlier = [k for i, a, k, _ in parsed if i == icp and a <= at - datetime.timedelta(hours=24)]
        assert (guess is None) == (not earlier)
        if earlier:
            own += abs(guess - kwh)
            plain += abs(statistics.fmean(earlier) - kwh)
    assert own < 0.5 * plain
