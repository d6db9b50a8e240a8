"""Typical curves: whole days only, planted groups found, every day with its nearest curve."""

from __future__ import annotations

import datetime
from collections import defaultdict

import numpy as np
import pytest

from homegrid.plans import load_curves


def test_only_whole_days_of_24_hours_count(spark):
    """Half hours made up for the test: an ordinary day, one with a gap, and both clock changes of 2018."""
    first = {"2018-06-01": datetime.datetime(2018, 5, 31, 12), "2018-06-02": datetime.datetime(2018, 6, 1, 12)}
    rows = []
    for day, skipped in (("2018-06-01", None), ("2018-06-02", 7)):
        for i in range(48):
            rows.append((day, first[day] + datetime.timedelta(minutes=30 * i), None if i == skipped else float(i)))
    for start, count in ((datetime.datetime(2018, 3, 31, 11), 50), (datetime.datetime(2018, 9, 29, 12), 46)):
        rows += [("change", start + datetime.timedelta(minutes=30 * i), 1.0) for i in range(count) if i not in (20, 21) or count == 46]
    data = [("A", f"{t:%Y-%m-%dT%H:%M:%S}.000Z", kwh) for _, t, kwh in reversed(rows)]
    found = load_curves.daily_curves(spark.createDataFrame(data, "ICP string, half_hour_start string, imported_kwh double")).collect()
    assert [(r["local_day"].isoformat(), r["curve"]) for r in found] == [("2018-06-01", [float(i) for i in range(48)])]


def check_groups(rows, curves):
    """No day is nearer to another group's curve, and every typical curve is its group's mean."""
    members = defaultdict(list)
    typical = {r["curve_group"]: np.array(r["typical_curve"]) for r in rows}
    for row in rows:
        curve = curves[row["ICP"], row["local_day"]]
        members[row["curve_group"]].append(curve)
        gaps = {g: ((curve - t) ** 2).sum() for g, t in typical.items()}
        assert gaps[row["curve_group"]] <= min(gaps.values()) + 1e-9
    for group, own in members.items():
        assert typical[group] == pytest.approx(np.mean(own, axis=0))
    return sum(((c - typical[g]) ** 2).sum() for g, own in members.items() for c in own)


def test_planted_groups_are_found_whatever_the_order(spark):
    rng = np.random.default_rng(8)
    centres = rng.uniform(0, 2, (4, 48))
    day = datetime.date(2018, 1, 1)
    curves = {(f"h{i}", day): centres[i % 4] + rng.normal(0, 0.05, 48) for i in range(400)}
    table = lambda keys: spark.createDataFrame([(*k, curves[k].tolist()) for k in keys], "ICP string, local_day date, curve array<double>")
    runs = []
    for keys in (list(curves), list(reversed(curves))):
        rows = load_curves.group_curves(table(keys).repartition(3), sample=150).collect()
        check_groups(rows, curves)
        by_group = defaultdict(set)
        for row in rows:
            by_group[row["curve_group"]].add(int(row["ICP"][1:]) % 4)
        assert sorted(map(sorted, by_group.values())) == [[0], [1], [2], [3]]
        runs.append({r["ICP"]: r["curve_group"] for r in rows})
    assert runs[0] == runs[1]


def test_few_different_curves_are_groups_of_their_own(spark):
    rows = [(f"h{i}", datetime.date(2018, 1, 1), [float(i % 2)] * 48) for i in range(6)]
    table = spark.createDataFrame(rows, "ICP string, local_day date, curve array<double>")
    found = load_curves.group_curves(table).collect()
    assert len({r["curve_group"] for r in found}) == 2 and all(r["typical_curve"][0] == int(r["ICP"][1:]) % 2 for r in found)
    assert load_curves.group_curves(table.limit(0)).count() == 0


def test_given_days_lie_close_to_their_curves(spark, data_root):
    folder = str(data_root / "sf0.1")
    days = load_curves.daily_curves(load_curves.energy.half_hour_energy(spark, folder)).collect()
    curves = {(r["ICP"], r["local_day"]): np.array(r["curve"]) for r in days}
    rows = load_curves.typical_load_curves(spark, folder).collect()
    assert len(rows) == len(curves) > 0
    total = check_groups(rows, curves)
    data = np.array(list(curves.values()))
    best = load_curves.starting_curves(data, 4, starts=100)
    assert total <= 1.1 * ((data[:, None] - best) ** 2).sum(axis=2).min(axis=1).sum()
