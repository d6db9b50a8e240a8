"""Landed search pages: reading page files, exploding hits, flattening documents."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.utils import AnalysisException

from homegrid.operators import documents
from homegrid.plans import documents as document_plans
from homegrid.plans import page_archive
from homegrid.sources import pages


def _page(docs, total=10):
    return {"_scroll_id": "x", "took": 3, "timed_out": False,
            "_shards": {"total": 5, "successful": 5, "skipped": 0, "failed": 0},
            "hits": {"total": total, "max_score": 1.0, "hits": docs}}


def _doc(index, i, **source):
    return {"_index": index, "_type": "readings", "_id": f"d{i}", "_score": 1.0, "_source": source}


@pytest.fixture()
def landed(tmp_path):
    # Made-up pages: a field absent in one page, an empty last page, an error page, two lines in one file.
    root = tmp_path / "feed"
    (root / "m-2018-04").mkdir(parents=True)
    (root / "m-2018-04-01").mkdir(parents=True)
    first = _page([_doc("m-2018-04", 1, date="2018-04-01T00:00:00.000Z", icp="S1", value=1.5),
                   _doc("m-2018-04", 2, date="2018-04-01T00:05:00.000Z", icp="S2", unit="kW")])
    second = _page([_doc("m-2018-04", 3, icp="S1")])
    (root / "m-2018-04" / "m-2018-04_scroll_00001.json").write_text(json.dumps(first) + "\n" + json.dumps(second) + "\n")
    (root / "m-2018-04" / "m-2018-04_scroll_00002.json").write_text(json.dumps(_page([])) + "\n")
    error = {"error": {"type": "search_context_missing_exception"}, "status": 404}
    (root / "m-2018-04-01" / "m-2018-04-01_scroll_00001.json").write_text(json.dumps(error) + "\n")
    return root


def test_all_lines_read_and_flattened(spark, landed, tmp_path):
    page_rows = pages.scan_pages(spark, str(landed))
    assert page_rows.count() == 4
    flat = document_plans.pages_to_table_from(spark, page_rows, str(tmp_path / "out"))
    assert flat.count() == 3
    assert flat.columns == sorted(flat.columns)
    header = next((tmp_path / "out").glob("*.csv")).read_text().splitlines()[0]
    assert "_source.icp" in header and "_source_icp" not in header
    validation = {r["page_file"].rsplit("/", 1)[-1]: r["status"] for r in documents.page_validation(page_rows).collect()}
    assert validation["m-2018-04-01_scroll_00001.json"] == "error"
    assert validation["m-2018-04_scroll_00002.json"] == "empty"


def test_corrupt_page_fails(spark, landed):
    (landed / "m-2018-04" / "m-2018-04_scroll_00003.json").write_text('{"hits": {"hits": [\n')
    with pytest.raises(Exception):
        pages.scan_pages(spark, str(landed)).count()


def test_exact_index_names(spark, landed):
    docs = pages.explode_hits(pages.scan_pages(spark, str(landed)))
    assert documents.select_indices(docs, ["m-2018-04"]).count() == 3
    assert documents.select_indices(docs, ["m-2018"]).count() == 0


def test_flatten_any_depth(spark):
    df = spark.createDataFrame([((1, (2, [3])),)], "a struct<b:int, c:struct<d:int, e:array<int>>>")
    assert pages.flatten_structs(df).columns == ["a_b", "a_c_d", "a_c_e"]


def test_missing_root_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        pages.scan_pages(spark, str(tmp_path / "nothing")).count()


def test_page_file_is_relative_to_the_root(spark, landed):
    files = sorted(r["page_file"] for r in pages.scan_pages(spark, str(landed)).collect())
    assert files[0] == "m-2018-04-01/m-2018-04-01_scroll_00001.json"
    assert all(not f.startswith(("/", "file:")) for f in files)


def test_index_catalog_of_files_counts_stored_bytes(spark, landed):
    rows = {r["index_name"]: r for r in document_plans.index_catalog_files(spark, str(landed)).collect()}
    monthly = rows["m-2018-04"]
    assert (monthly["pages"], monthly["error_pages"], monthly["documents"]) == (3, 0, 3)
    sizes = sum(p.stat().st_size for p in (landed / "m-2018-04").glob("*.json"))
    assert monthly["stored_bytes"] == sizes
    assert rows["m-2018-04-01"]["error_pages"] == 1


def test_whole_run_finds_fields_of_any_depth(spark, tmp_path):
    """Two made-up feeds with different fields, one nested three deep beside a name that looks like its path."""
    root = tmp_path / "feeds"
    (root / "meter-2018").mkdir(parents=True)
    (root / "weather-2018").mkdir()
    deep = _doc("weather-2018", 1, place={"at": {"lat": 1.5}}, place_at="x", tags=["a", "b"], note='say "hi", all')
    (root / "meter-2018" / "a.json").write_text(json.dumps(_page([_doc("meter-2018", 1, icp="S1"), _doc("meter-2018", 1, icp=None)])))
    (root / "weather-2018" / "a.json").write_text("\n".join(map(json.dumps, [_page([deep]), _page([]), {"error": {"status": 404}}])))
    out = tmp_path / "out"
    found = {r["index_name"]: tuple(r)[1:] for r in page_archive.archive_pages(spark, str(root), str(out)).collect()}
    outer = ["_id", "_index", "_score"]
    assert found == {
        "meter-2018": (2, 0, 0, [*outer, "_source.icp", "_type"]),
        "weather-2018": (1, 1, 1, [*outer, "_source.note", "_source.place.at.lat", "_source.place_at", "_source.tags", "_type"]),
    }
    headers = {f.read_text().splitlines()[0] for f in (out / "tables").glob("index_name=*/*.csv")}
    assert len(headers) == 1 and "_source.place.at.lat" in headers.pop().split(",")
    profile = spark.read.option("header", True).csv(str(out / "profile"))
    assert {r["column_name"] for r in profile.collect()} >= {"_source.place.at.lat", "_source.icp", "index_name"}
    (error,) = spark.read.option("header", True).csv(str(out / "error_pages")).collect()
    assert error["page_file"] == "weather-2018/a.json"
    flat = document_plans.pages_to_table_from(spark, pages.scan_pages(spark, str(root)), str(tmp_path / "table"))
    assert "_source_place_at_lat" in flat.columns
    header = next((tmp_path / "table").glob("*.csv")).read_text().splitlines()[0]
    assert "_source.place.at.lat" in header.split(",")


def test_whole_run_fails_on_a_corrupt_page(spark, landed, tmp_path):
    (landed / "m-2018-04" / "m-2018-04_scroll_00003.json").write_text('{"hits": {"hits": [\n')
    with pytest.raises(Exception):
        page_archive.archive_pages(spark, str(landed), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
