"""CSV export files parsed as lines, bound by header name or by position."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from homegrid.plans import exports
from homegrid.sources import csv_lines, schemas

# Two made-up export files with different headers: quoted commas, doubled
# quotes, outer spaces, an empty field, a short line and a long line.
LINES = [
    ("out/b/a_000.csv", 1, "x,y.z,n"),
    ("out/b/a_000.csv", 2, '1,"hello, world",2.5'),
    ("out/b/a_000.csv", 3, '2,"say ""hi""",'),
    ("out/b/a_000.csv", 4, "3"),
    ("out/a/c_001.csv", 1, "y.z,w"),
    ("out/a/c_001.csv", 2, '" padded ",extra,ignored'),
    ("out/a/d_002.csv", 1, "x"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "file_path string, line_no bigint, line string")


def test_union_by_name_in_first_seen_order(lines):
    combined, columns = csv_lines.combine_csv_lines(lines)
    assert combined.columns == ["y_z", "w", "x", "n"]
    assert [orig for _, orig in columns] == ["y.z", "w", "x", "n"]
    rows = {tuple(r) for r in combined.collect()}
    assert rows == {
        ("hello, world", None, "1", "2.5"),
        ('say "hi"', None, "2", None),
        (None, None, "3", None),
        (" padded ", "extra", None, None),
    }


def test_profile_per_file(lines):
    profile = {(r["dataset"], r["column_name"]): r for r in exports.profile_lines(lines).collect()}
    n = profile[("a_000", "n")]
    assert (n["data_type"], n["row_count"], n["non_empty"], n["empty"], n["min_value"]) == ("double", 3, 1, 2, 2.5)
    assert n["std_dev"] is None
    yz = profile[("a_000", "y.z")]
    assert (yz["data_type"], yz["unique_count"], yz["min_length"], yz["max_length"]) == ("string", 2, 8, 12)
    empty_file = profile[("d_002", "x")]
    assert (empty_file["row_count"], empty_file["non_empty"]) == (0, 0)
    assert len(profile) == 6


def test_bad_values_become_null_and_row_is_kept(spark):
    lines = spark.createDataFrame(
        [("f.csv", 1, "_id,_index,_score"), ("f.csv", 2, "a,b,not-a-number,c,d,e,f,9.5,t,extra")],
        "file_path string, line_no bigint, line string",
    )
    rows = csv_lines.parse_with_schema(lines, schemas.EXPORT_FIXED, skip_header=False).collect()
    assert rows[0]["_id"] == "_id" and rows[0]["_score"] is None and rows[0]["_type"] is None
    assert rows[1]["_score"] is None and rows[1]["_source_value"] == 9.5 and rows[1]["_type"] == "t"
    with_header = csv_lines.parse_with_schema(lines, schemas.EXPORT_FIXED, skip_header=True)
    assert with_header.count() == 1


def test_inferred_types(lines):
    combined, _ = csv_lines.combine_csv_lines(lines)
    typed = exports.infer_types(combined)
    assert dict(typed.dtypes) == {"y_z": "string", "w": "string", "x": "bigint", "n": "double"}


def test_output_inside_input_is_refused():
    with pytest.raises(ValueError):
        exports.ensure_outside("/data/exports/combined", "/data/exports")
    exports.ensure_outside("/data/exports-combined", "/data/exports")


def test_files_read_as_lines(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n3,4\n")
    (tmp_path / "two.csv").write_text("b,c\n5,6\n")
    lines = csv_lines.read_csv_files_as_lines(spark, str(tmp_path))
    combined, _ = csv_lines.combine_csv_lines(lines)
    assert sorted((tuple(r) for r in combined.collect()), key=repr) == sorted(
        [("1", "2", None), ("3", "4", None), (None, "5", "6")], key=repr
    )
    assert lines.where(F.col("line_no") == 1).count() == 2


def test_large_file_split_keeps_one_header(spark, tmp_path):
    body = "".join(f"{i},{i * 2}\n" for i in range(200_000))
    (tmp_path / "big.csv").write_text("a,b\n" + body)
    (tmp_path / "small.csv").write_text("b,a\n7,8\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        lines = csv_lines.read_csv_files_as_lines(spark, str(tmp_path))
        headers = lines.where(F.col("line_no") == 1).collect()
        assert sorted(r["line"] for r in headers) == ["a,b", "b,a"]
        assert lines.select("file_path", "line_no").distinct().count() == 200_003
        combined, _ = csv_lines.combine_csv_lines(lines)
        assert combined.count() == 200_001
        assert combined.where((F.col("a") == "8") & (F.col("b") == "7")).count() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_folder_of_files_combined_and_profiled(spark, tmp_path):
    src = tmp_path / "exports"
    src.mkdir()
    (src / "m-2018-01_000.csv").write_text('_id,_source.value\na,1.5\nb,"2,5"\n')
    (src / "m-2018-02_001.csv").write_text("_source.value,_source.note\n3,ok\n")
    out = str(tmp_path / "combined")
    combined = exports.combine_csv_folder(spark, str(src), out)
    assert combined.columns == ["_id", "_source_value", "_source_note"]
    assert combined.count() == 3
    with pytest.raises(ValueError):
        exports.combine_csv_folder(spark, str(src), str(src / "again"))
    profile = {(r["dataset"], r["column_name"]): r["data_type"] for r in exports.profile_csv_folder(spark, str(src)).collect()}
    assert profile == {
        ("m-2018-01_000", "_id"): "string",
        ("m-2018-01_000", "_source.value"): "string",
        ("m-2018-02_001", "_source.value"): "double",
        ("m-2018-02_001", "_source.note"): "string",
    }
