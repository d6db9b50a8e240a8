"""Alarms for silent homes, with readings made up for the test that arrive late and out of order."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from homegrid.catalog import FEED_SCHEMAS
from homegrid.session import scratch_path
from homegrid.streaming import alarms

START = datetime.datetime(2018, 1, 1)


def batch_of(spark, readings):
    rows = [(home, START + datetime.timedelta(minutes=m)) for home, m in readings]
    return spark.createDataFrame(rows, "ICP string, instant timestamp")


def expected(readings):
    out, latest = set(), max(m for _, m in readings)
    for home in {h for h, _ in readings}:
        minutes = sorted({m for h, m in readings if h == home})
        out |= {(home, a, b) for a, b in zip(minutes, minutes[1:]) if b - a > 60}
        out |= {(home, minutes[-1], None)} if latest - minutes[-1] > 60 else set()
    text = lambda m: None if m is None else f"{START + datetime.timedelta(minutes=m):%Y-%m-%dT%H:%M:%S}.000Z"
    return {(home, text(a), text(b)) for home, a, b in out}


def test_any_order_of_arrival_gives_the_same_alarms(spark):
    pick = random.Random(6)
    readings = [(home, pick.randrange(0, 6000) // 20 * 20) for home in "ABC" for _ in range(90)]
    store = scratch_path(spark, "stretches")
    merge = alarms.keep_stretches(spark, store)
    for number in range(3):
        batch = batch_of(spark, readings[number::3])
        merge(batch, number)
        merge(batch, number)  # replayed after a stop
        arrived = [r for n in range(number + 1) for r in readings[n::3]]
        assert {tuple(r) for r in alarms.current_alarms(spark, store).collect()} == expected(arrived)


def test_a_lasting_silence_is_raised_then_corrected(spark):
    store = scratch_path(spark, "stretches")
    merge = alarms.keep_stretches(spark, store)
    changes = lambda: {(r["ICP"], r["last_seen"][11:16], r["back_at"] and r["back_at"][11:16], r["change"]) for r in alarms.alarm_changes(spark, store).collect()}
    merge(batch_of(spark, [("A", 0), ("B", 0), ("B", 60), ("B", 120)]), 0)
    assert changes() == {("A", "00:00", None, "raised")}
    merge(batch_of(spark, [("A", 180), ("B", 180)]), 1)
    assert changes() == {("A", "00:00", None, "withdrawn"), ("A", "00:00", "03:00", "raised")}
    merge(batch_of(spark, [("A", 60), ("A", 120)]), 2)
    assert changes() == {("A", "00:00", "03:00", "withdrawn")}


def test_the_stream_resumes(spark, tmp_path):
    registry = [("A", "N1", "North", None), ("B", "N2", None, None)]
    spark.createDataFrame(registry, FEED_SCHEMAS["site_registry"]).write.parquet(str(tmp_path / "site_registry.parquet"))

    def land(name, rows, mode="append"):
        data = [tuple(row.get(c) for c in FEED_SCHEMAS[name].names) for row in rows]
        spark.createDataFrame(data, FEED_SCHEMAS[name]).coalesce(1).write.mode(mode).parquet(str(tmp_path / f"{name}.parquet"))

    land("meter_readings", [{"ID": "1", "Index": "i", "ICP": "A", "Date": f"2018-01-01T0{h}:00:00.000Z"} for h in (0, 4)])
    land("inverter_readings", [{"id": "1", "inverterSN": "N2", "date": "2018-01-01T04:30:00.000Z"}])
    found = alarms.home_silence_alarms(spark, str(tmp_path), str(tmp_path / "out"))
    assert [tuple(r) for r in found.collect()] == [("A", "2018-01-01T00:00:00.000Z", "2018-01-01T04:00:00.000Z")]
    land("inverter_readings", [{"id": "1", "inverterSN": "N1", "date": f"2018-01-01T0{h}:00:00.000Z"} for h in (1, 2, 3)])
    found = alarms.home_silence_alarms(spark, str(tmp_path), str(tmp_path / "out"))
    assert found.count() == 0
