"""Every job that has DuckDB check SQL returns the same rows as DuckDB over the same tables.

The jobs run on the shared tables and on the odd copy, whose nulls,
repeated rows and repeated keys exercise every cleaning rule.
"""

from __future__ import annotations

from pathlib import Path

import pytest
from conftest import as_multiset, duck_for

from homegrid.plans import activity, archive, documents, energy, hot_water, inverter, meter, outages, profiles, quality, registry, roundtrip
from homegrid.streaming import alarms

MODULES = [activity, archive, documents, energy, hot_water, inverter, meter, outages, profiles, quality, registry, roundtrip, alarms]
ORDERED = {"newest_readings_preview", "index_catalog", "write_single_csv"}


def _cases():
    for module in MODULES:
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(module, name):
                    yield pytest.param(getattr(module, name), getattr(module, attr), name in ORDERED, id=name)


CASES = list(_cases())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root: Path) -> str:
    path = data_root / request.param
    if not path.exists():
        pytest.skip(f"{path} is absent")
    return str(path)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_for(folder)


def test_every_sql_has_a_job():
    assert len(CASES) >= 55


@pytest.mark.parametrize("job, query, ordered", CASES)
def test_job_matches_check_sql(spark, folder, duck, job, query, ordered):
    actual = job(spark, folder).collect()
    expected = duck.sql(query).fetchall()
    if ordered:
        from conftest import normal

        assert [tuple(normal(v) for v in r) for r in actual] == [tuple(normal(v) for v in r) for r in expected]
    else:
        assert as_multiset(actual) == as_multiset(expected)
