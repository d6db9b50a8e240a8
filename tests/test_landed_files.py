"""Page and CSV files with fields nobody listed in advance, clashing headers, codes, and exports beside earlier ones."""

from __future__ import annotations

import json

import pytest

from homegrid.plans import documents, exports
from homegrid.sources import pages


def land(folder, name, *responses):
    (folder / name).mkdir(parents=True)
    (folder / name / "page.json").write_text("\n".join(json.dumps(r) for r in responses))


def response(index, *sources):
    hits = [{"_index": index, "_type": "readings", "_id": str(i), "_score": 1, "_source": s} for i, s in enumerate(sources)]
    return {"took": 1, "hits": {"total": len(hits), "hits": hits}}


def test_all_document_fields_are_read(spark, tmp_path):
    land(tmp_path, "inverter-2018-01", response("inverter-2018-01", {"date": "d", "pvPower": 1.5, "inverterSN": "N1"}))
    land(tmp_path, "meter-2018-01", response("meter-2018-01", {"value": 3, "device": {"mac": "m"}}), {"took": 2})
    read = pages.scan_pages(spark, str(tmp_path))
    assert "_shards" in read.columns and read.count() == 3
    flat = documents.flat_documents(read)
    assert flat.columns == [
        "_id", "_index", "_score", "_source_date", "_source_device_mac", "_source_inverterSN", "_source_pvPower", "_source_value", "_type",
    ]
    rows = {r["_index"]: r for r in flat.collect()}
    assert rows["inverter-2018-01"]["_source_pvPower"] == 1.5 and rows["meter-2018-01"]["_source_value"] == 3.0
    assert pages.scan_indices(spark, str(tmp_path), ["meter-2018-01"]).count() == 1
    parts = documents.pages_to_partitions_files(spark, str(tmp_path), str(tmp_path / "tables"))
    assert sorted(map(str, parts.collect())) == sorted(map(str, flat.collect()))


def test_corrupt_page_fails(spark, tmp_path):
    land(tmp_path, "meter-2018-01", response("meter-2018-01", {"value": 3}))
    (tmp_path / "meter-2018-01" / "broken.json").write_text('{"took": 1, "hits"')
    with pytest.raises(Exception, match="(?i)malformed"):
        pages.scan_pages(spark, str(tmp_path)).collect()


def lines(spark, *files):
    rows = [(f"f{i}.csv", n, line) for i, file in enumerate(files) for n, line in enumerate(file, 1)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def test_headers_that_name_one_column_share_it(spark, tmp_path):
    table = exports.combine_lines(spark, lines(spark, ["_source.v,b", "1,2"], ["b,_source_v", "3,4"]), str(tmp_path / "out"))
    assert table.columns == ["_source_v", "b"]
    assert sorted(map(tuple, table.collect())) == [("1", "2"), ("4", "3")]
    with pytest.raises(ValueError, match="same column"):
        exports.combine_lines(spark, lines(spark, ["a.b,a_b", "1,2"]), str(tmp_path / "other"))


def test_codes_stay_text(spark):
    row = ("000123456789012", "4958" * 14, "12", "1.5", "-3", "x", None)
    df = spark.createDataFrame([row, (None, "1", "7", "2", "1e3", "1", None)], "icp string, seq string, n string, v string, e string, t string, z string")
    typed = exports.infer_types(df)
    assert [kind for _, kind in typed.dtypes][:6] == ["string", "string", "bigint", "double", "double", "string"]
    assert typed.first()["icp"] == row[0] and typed.first()["seq"] == row[1]


def test_export_reports_and_replaces_only_named_indices(spark, tmp_path):
    land(tmp_path / "in", "a", response("a", {"value": 1.0}, {"value": 2.0}), response("b", {"value": 3.0}))
    pages.scan_pages(spark, str(tmp_path / "in")).write.parquet(str(tmp_path / "search_pages.parquet"))
    fields = {(r["_index"], r["field"], r["data_type"], r["documents"]) for r in documents.field_catalog(spark, str(tmp_path)).collect()}
    assert fields == {("a", "_source.value", "double", 2), ("b", "_source.value", "double", 1)}
    export = lambda names: [tuple(r) for r in documents.export_index_batches(spark, str(tmp_path), str(tmp_path / "out"), indices=names).collect()]
    assert export(["a"]) == [("a", 2)]
    before = sorted((tmp_path / "out" / "index_exports" / "index=a").iterdir())
    assert export(["b"]) == [("b", 1)]
    assert sorted((tmp_path / "out" / "index_exports" / "index=a").iterdir()) == before
    assert export(["none"]) == []
    assert sorted(export(None)) == [("a", 2), ("b", 1)]
