"""UTC text parsing and conversion to New Zealand local time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from homegrid.functions.timestamps import format_millis, localize, parse_utc

# UTC text and the expected local text: daylight and standard time, both
# April repeated hours, the first instant of daylight time, micro fractions,
# and strings that must not parse.
VECTORS = [
    ("2020-02-29T11:00:00.000Z", "2020-03-01T00:00:00.000000Z"),
    ("2016-12-31T10:59:59.999Z", "2016-12-31T23:59:59.999000Z"),
    ("2021-06-21T12:00:00.5Z", "2021-06-22T00:00:00.500000Z"),
    ("2015-08-01T00:00:00.000001Z", "2015-08-01T12:00:00.000001Z"),
    ("2018-03-31T13:30:00.000Z", "2018-04-01T02:30:00.000000Z"),
    ("2018-03-31T14:30:00.000Z", "2018-04-01T02:30:00.000000Z"),
    ("2018-09-29T13:59:59.999Z", "2018-09-30T01:59:59.999000Z"),
    ("2018-09-29T14:00:00.000Z", "2018-09-30T03:00:00.000000Z"),
    ("2022-02-02T02:02:02.020202Z", "2022-02-02T15:02:02.020202Z"),
    ("2020-01-01T00:00:00Z", None),
    ("2020-01-01T00:00:00", None),
    ("2018-02-30T00:00:00.000Z", None),
    ("2018-03-31 14:30:00.000Z", None),
    ("2018-03-31T14:30:00.1234567Z", None),
    ("+12018-03-31T14:30:00.1Z", None),
    (" 2018-03-31T14:30:00.1Z", None),
    ("Date", None),
    (None, None),
]


def test_local_time_vectors(spark):
    df = spark.createDataFrame(VECTORS, "utc string, expected string")
    got = df.select("expected", localize("utc").alias("local")).collect()
    for row in got:
        assert row["local"] == row["expected"]


@pytest.mark.parametrize("text, millis", [("2022-02-02T02:02:02.020999Z", "2022-02-02T02:02:02.020Z"),
                                          ("2018-03-31T13:30:00.1Z", "2018-03-31T13:30:00.100Z")])
def test_millis_text(spark, text, millis):
    row = spark.createDataFrame([(text,)], "d string").select(format_millis(parse_utc("d")).alias("m")).first()
    assert row["m"] == millis


def test_texts_naming_one_instant_parse_equal(spark):
    df = spark.createDataFrame([("2018-03-31T13:30:00.1Z",), ("2018-03-31T13:30:00.100000Z",)], "d string")
    assert df.select(parse_utc("d").alias("t")).distinct().count() == 1
    assert df.select(F.col("d")).distinct().count() == 2


def test_local_time_follows_zone_rules_in_any_year(spark):
    import random
    from datetime import datetime, timedelta, timezone
    from zoneinfo import ZoneInfo

    rng = random.Random(11)
    zone = ZoneInfo("Pacific/Auckland")
    start = datetime(1990, 1, 1, tzinfo=timezone.utc)
    instants = [start + timedelta(seconds=rng.randrange(0, 50 * 365 * 86400), microseconds=rng.randrange(0, 10**6))
                for _ in range(3000)]
    texts = [t.strftime("%Y-%m-%dT%H:%M:%S.%fZ") for t in instants]
    expected = [t.astimezone(zone).strftime("%Y-%m-%dT%H:%M:%S.%fZ") for t in instants]
    df = spark.createDataFrame([(x,) for x in texts], "d string")
    got = [r[0] for r in df.select(localize("d")).collect()]
    assert got == expected
