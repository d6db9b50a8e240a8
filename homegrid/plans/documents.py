"""Landed search pages: document counts, catalogs, flattening and exports.

The ``search_pages`` table holds one landed page per row, with the page's
relative file path. Feeds landed as page files are read with
:func:`homegrid.sources.pages.scan_pages` into the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from homegrid import session
from homegrid.catalog import read_table
from homegrid.operators import documents
from homegrid.plans.outputs import output_path
from homegrid.sources import feeds, pages, sinks

#: Default number of documents per exported file.
BATCH_SIZE = 10000
#: Outer and inner bucket count of the nested bucket report.
BUCKET_SIZE = 5


def _pages(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, root, "search_pages", fixed_schema=False)


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return pages.explode_hits(_pages(spark, root))


def flat_documents(page_rows: DataFrame) -> DataFrame:
    """One row per document, nested fields as ``_source_<field>`` columns, sorted by name."""
    return pages.flatten_structs(pages.explode_hits(page_rows), sep="_", sort_columns=True)


def header_names(page_rows: DataFrame) -> dict[str, str]:
    """For each column of :func:`flat_documents`, the dotted path of its field."""
    leaves = pages.leaf_fields(pages.explode_hits(page_rows).schema)
    return {"_".join(path): ".".join(path) for path, _ in leaves}


def pages_to_table_from(spark: SparkSession, page_rows: DataFrame, out: str) -> DataFrame:
    """Flatten pages and write one headed CSV file with dotted header names."""
    flat = flat_documents(page_rows)
    written = session.materialize(spark, flat, "pages_to_table")
    headers = header_names(page_rows)
    sinks.sink_csv_single(
        pages.arrays_to_json(written), out, header_names=[headers[c] for c in written.columns], stored=True
    )
    return written


def pages_to_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All documents of the landed pages as one flat table, also written as one CSV file."""
    return pages_to_table_from(spark, _pages(spark, root), output_path(spark, out_dir, "pages_table"))


def pages_to_table_files(spark: SparkSession, pages_root: str, out: str) -> DataFrame:
    """The same from page files landed under ``pages_root`` (every line read; corrupt pages fail)."""
    session.prepare(spark)
    return pages_to_table_from(spark, pages.scan_pages(spark, pages_root), out)


def index_catalog_files(spark: SparkSession, pages_root: str) -> DataFrame:
    """Index catalog of landed page files, with the bytes the index's files take on storage."""
    session.prepare(spark)
    page_rows = pages.scan_pages(spark, pages_root).withColumn("_file_size", F.col("_metadata.file_size"))
    catalog = documents.index_catalog(page_rows)
    sizes = (
        page_rows.groupBy(F.col("page_file"))
        .agg(F.max("_file_size").alias("_size"))
        .groupBy(F.substring_index("page_file", "/", 1).alias("index_name"))
        .agg(F.sum("_size").cast("bigint").alias("stored_bytes"))
    )
    return catalog.join(sizes, "index_name", "left").orderBy("index_name")


def pages_to_partitions_from(page_rows: DataFrame, out: str) -> DataFrame:
    """Flatten pages into one headed CSV table per index under ``out`` and read them back."""
    flat = flat_documents(page_rows)
    data_cols = [c for c in flat.columns if c != "_index"]
    ordered = flat.select(*data_cols, "_index")
    headers = header_names(page_rows)
    sinks.sink_csv_per_index(
        sinks.with_header_names(ordered, [headers[c] for c in data_cols] + ["_index"]), out, index_col="_index"
    )
    read_schema = StructType([*[flat.schema[c] for c in data_cols], StructField("_index", StringType(), True)])
    back = feeds.scan_csv_header(flat.sparkSession, out, read_schema, multi_line=True)
    return back.select(*flat.columns)


def pages_to_partitions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All documents of the landed pages as one CSV table per index, sharing one schema."""
    return pages_to_partitions_from(_pages(spark, root), output_path(spark, out_dir, "pages_by_index"))


def pages_to_partitions_files(spark: SparkSession, pages_root: str, out: str) -> DataFrame:
    """The same from page files landed under ``pages_root``."""
    session.prepare(spark)
    return pages_to_partitions_from(pages.scan_pages(spark, pages_root), out)


def read_indices(spark: SparkSession, root: str, indices: list[str]) -> DataFrame:
    """Documents of the named indices (exact names)."""
    return documents.select_indices(_docs(spark, root), indices)


def every_other_index(spark: SparkSession, root: str) -> DataFrame:
    """Documents of the 1st, 3rd, ... index by name: a sample over the whole time span."""
    return read_indices(spark, root, _index_names(_docs(spark, root))[::2])


def _index_names(docs: DataFrame) -> list[str]:
    """The names of all indices, a short list, in order."""
    return sorted(r["_index"] for r in docs.select("_index").where("_index IS NOT NULL").distinct().collect())


def export_index_batches(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    batch_size: int = BATCH_SIZE,
    indices: list[str] | None = None,
) -> DataFrame:
    """Export ``indices`` (by default all) as JSON lines in files of at most ``batch_size`` documents.

    Returns the documents written per index. Other indices already under ``out_dir`` stay as they
    are and are not reported.
    """
    out = output_path(spark, out_dir, "index_exports")
    docs = _docs(spark, root)
    if indices is not None:
        docs = documents.select_indices(docs, indices)
    sinks.sink_json_batches(docs, out, batch_size=batch_size)
    if docs.isEmpty():
        return docs.groupBy("_index").agg(F.count("*").alias("documents"))
    written = F.col("index").isin(_index_names(docs))
    if indices is None:
        written = written | F.col("index").isNull()
    back = spark.read.schema("_index string, index string").json(out)
    return back.where(written).groupBy("_index").agg(F.count("*").alias("documents"))


def page_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Status (ok, empty, error), document count and failed shards of every landed page.

    Error pages are also written apart, as a headed CSV table.
    """
    report = documents.page_validation(_pages(spark, root))
    sinks.sink_csv(report.where("status = 'error'"), output_path(spark, out_dir, "error_pages"))
    return report


def page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents per landed page and the total of its index folder."""
    return documents.page_counts(_pages(spark, root))


def index_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Pages, error pages, documents and reported total per index folder, sorted by name."""
    return documents.index_catalog(_pages(spark, root))


def field_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Fields of the documents' source present per index and type, with type and count."""
    return documents.field_catalog(_docs(spark, root))


def top_buckets(spark: SparkSession, root: str, size: int = BUCKET_SIZE) -> DataFrame:
    """The largest indices and, in each, the sites with most documents."""
    return documents.top_buckets(_docs(spark, root), "_index", "_source.icp", size)


def docs_per_index(spark: SparkSession, root: str) -> DataFrame:
    """Documents per index."""
    return documents.count_by(_docs(spark, root), ["_index"])


def docs_per_type(spark: SparkSession, root: str) -> DataFrame:
    """Documents per document type."""
    return documents.count_by(_docs(spark, root), ["_type"])


def docs_per_index_and_type(spark: SparkSession, root: str) -> DataFrame:
    """Documents per index and type, with the index total on every row."""
    return documents.count_by_index_and_type(_docs(spark, root))


_DOCS = "(SELECT unnest(hits.hits, recursive := false) AS d FROM search_pages WHERE hits.hits IS NOT NULL)"
_DOC_COLS = "d._index AS _index, d._type AS _type, d._id AS _id, d._score AS _score, d._source AS _source"

#: DuckDB check SQL: documents per index.
DOCS_PER_INDEX_SQL = f"SELECT d._index AS _index, count(*) AS doc_count FROM {_DOCS} GROUP BY 1"
#: DuckDB check SQL: documents per type.
DOCS_PER_TYPE_SQL = f"SELECT d._type AS _type, count(*) AS doc_count FROM {_DOCS} GROUP BY 1"
#: DuckDB check SQL: documents per index and type with index totals.
DOCS_PER_INDEX_AND_TYPE_SQL = (
    "SELECT _index, _type, doc_count, sum(doc_count) OVER (PARTITION BY _index)::BIGINT AS index_total FROM "
    f"(SELECT d._index AS _index, d._type AS _type, count(*) AS doc_count FROM {_DOCS} GROUP BY 1, 2)"
)
#: DuckDB check SQL: page checks.
PAGE_VALIDATION_SQL = """
SELECT page_file, split_part(page_file, '/', 1) AS index_name,
       CASE WHEN hits IS NULL THEN 'error' WHEN hits.hits IS NULL OR len(hits.hits) = 0 THEN 'empty' ELSE 'ok' END AS status,
       CASE WHEN hits IS NULL THEN NULL ELSE coalesce(len(hits.hits), 0) END::INTEGER AS documents,
       _shards.failed AS failed_shards
FROM search_pages
"""
#: DuckDB check SQL: documents per page and index total.
PAGE_COUNTS_SQL = """
SELECT page_file, split_part(page_file, '/', 1) AS index_name, len(hits.hits)::INTEGER AS documents,
       coalesce(sum(len(hits.hits)) OVER (PARTITION BY split_part(page_file, '/', 1)), 0)::BIGINT AS index_total
FROM search_pages
"""
#: DuckDB check SQL: index catalog.
INDEX_CATALOG_SQL = """
SELECT split_part(page_file, '/', 1) AS index_name, count(*) AS pages,
       count(*) FILTER (WHERE hits IS NULL) AS error_pages,
       coalesce(sum(len(hits.hits)), 0)::BIGINT AS documents, max(hits.total) AS reported_total
FROM search_pages GROUP BY 1 ORDER BY 1
"""
#: DuckDB check SQL: nested term buckets.
TOP_BUCKETS_SQL = f"""
WITH docs AS (SELECT d._index AS idx, d._source.icp AS icp FROM {_DOCS} WHERE d._index IS NOT NULL),
outer_b AS (SELECT idx, count(*) AS index_docs FROM docs GROUP BY idx ORDER BY index_docs DESC, idx LIMIT 5),
inner_b AS (SELECT idx, icp, count(*) AS icp_docs FROM docs WHERE icp IS NOT NULL GROUP BY idx, icp),
ranked AS (SELECT o.idx, o.index_docs, i.icp, i.icp_docs,
                  row_number() OVER (PARTITION BY o.idx ORDER BY i.icp_docs DESC, i.icp) AS rank
           FROM outer_b o JOIN inner_b i USING (idx))
SELECT idx AS _index, index_docs, icp, icp_docs, rank::INTEGER AS rank FROM ranked WHERE rank <= 5
"""
_SOURCE_FIELDS = [
    ("date", "string"), ("inserted", "string"), ("connector", "string"), ("icp", "string"),
    ("channel", "string"), ("property", "string"), ("propertyName", "string"), ("siteName", "string"),
    ("value", "double"), ("unit", "string"), ("device", "string"), ("streamName", "string"),
]
#: DuckDB check SQL: field catalog.
FIELD_CATALOG_SQL = " UNION ALL ".join(
    f"SELECT d._index AS _index, d._type AS _type, '_source.{f}' AS field, '{t}' AS data_type, "
    f"count(d._source.{f}) AS documents FROM {_DOCS} GROUP BY 1, 2 HAVING count(d._source.{f}) > 0"
    for f, t in _SOURCE_FIELDS
)
#: DuckDB check SQL: flattened documents.
PAGES_TO_TABLE_SQL = (
    "SELECT d._id AS _id, d._index AS _index, d._score AS _score, "
    + ", ".join(f"d._source.{f} AS _source_{f}" for f, _ in sorted(_SOURCE_FIELDS))
    + f", d._type AS _type FROM {_DOCS}"
)
#: DuckDB check SQL: the same rows, read back from the per-index tables.
PAGES_TO_PARTITIONS_SQL = PAGES_TO_TABLE_SQL
#: DuckDB check SQL: documents written per index.
EXPORT_INDEX_BATCHES_SQL = f"SELECT d._index AS _index, count(*) AS documents FROM {_DOCS} GROUP BY 1"
#: DuckDB check SQL: documents of every other index name.
EVERY_OTHER_INDEX_SQL = f"""
WITH names AS (SELECT idx, row_number() OVER (ORDER BY idx) AS rn
               FROM (SELECT DISTINCT d._index AS idx FROM {_DOCS} WHERE d._index IS NOT NULL))
SELECT {_DOC_COLS} FROM {_DOCS} WHERE d._index IN (SELECT idx FROM names WHERE rn % 2 = 1)
"""
