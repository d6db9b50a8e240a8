"""Reports over landed search documents: counts, catalogs, buckets, page checks.

Documents are the elements of ``hits.hits``; the reports are plain grouped
counts, so each plans as a partial aggregate before a small shuffle. Totals
per index are attached with a join to the per-index aggregate (one row per
index) rather than a window over all pages, so no task ever holds a whole
index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homegrid.functions.text import index_folder
from homegrid.operators.joins import join_summaries
from homegrid.sources.pages import leaf_fields


def count_by(docs: DataFrame, cols: Sequence[str], name: str = "doc_count") -> DataFrame:
    """Documents per group; nulls form their own group."""
    return docs.groupBy(*cols).agg(F.count("*").alias(name))


def count_by_index_and_type(docs: DataFrame) -> DataFrame:
    """Documents per ``(_index, _type)`` with the index total on every row."""
    pairs = count_by(docs, ["_index", "_type"])
    # One row per type of an index: the window holds a handful of rows per index.
    total = F.sum("doc_count").over(Window.partitionBy("_index"))
    return pairs.withColumn("index_total", total.cast("bigint"))


def _page_documents(pages: DataFrame) -> Column:
    return F.when(F.col("hits.hits").isNotNull(), F.size(F.col("hits.hits")))


def page_validation(pages: DataFrame) -> DataFrame:
    """Status of every page: ``error`` (no hits), ``empty`` (no documents) or ``ok``."""
    docs = _page_documents(pages)
    status = (
        F.when(F.col("hits").isNull(), "error")
        .when(F.col("hits.hits").isNull() | (F.size(F.col("hits.hits")) == 0), "empty")
        .otherwise("ok")
    )
    return pages.select(
        "page_file",
        index_folder("page_file").alias("index_name"),
        status.alias("status"),
        F.when(F.col("hits").isNotNull(), F.coalesce(docs, F.lit(0))).cast("int").alias("documents"),
        F.col("_shards.failed").alias("failed_shards"),
    )


def page_counts(pages: DataFrame) -> DataFrame:
    """Documents per page and the total of its index folder."""
    per_page = pages.select(
        "page_file", index_folder("page_file").alias("index_name"), _page_documents(pages).cast("int").alias("documents")
    )
    totals = per_page.groupBy("index_name").agg(
        F.coalesce(F.sum("documents"), F.lit(0)).cast("bigint").alias("index_total")
    )
    return join_summaries(per_page, totals, "index_name")


def index_catalog(pages: DataFrame) -> DataFrame:
    """One row per index folder: pages, error pages, documents and the largest reported total."""
    return (
        pages.groupBy(index_folder("page_file").alias("index_name"))
        .agg(
            F.count("*").alias("pages"),
            F.count(F.when(F.col("hits").isNull(), 1)).alias("error_pages"),
            F.coalesce(F.sum(_page_documents(pages)), F.lit(0)).cast("bigint").alias("documents"),
            F.max("hits.total").alias("reported_total"),
        )
        .orderBy("index_name")
    )


def field_catalog(docs: DataFrame, source_col: str = "_source") -> DataFrame:
    """Fields of ``_source`` present per ``(_index, _type)``, with type and document count."""
    source_type = docs.schema[source_col].dataType
    leaves = leaf_fields(source_type) if isinstance(source_type, StructType) else []
    aggs = []
    for i, (path, _) in enumerate(leaves):
        col = F.col(source_col)
        for part in path:
            col = col.getField(part)
        aggs.append(F.count(col).alias(f"f{i}"))
    summary = docs.groupBy("_index", "_type").agg(*aggs)
    structs = [
        F.struct(
            F.lit(".".join((source_col, *path))).alias("field"),
            F.lit(data_type.simpleString()).alias("data_type"),
            F.col(f"f{i}").alias("documents"),
        )
        for i, (path, data_type) in enumerate(leaves)
    ]
    return (
        summary.select("_index", "_type", F.inline(F.array(*structs)))
        .where(F.col("documents") > 0)
        .select("_index", "_type", "field", "data_type", "documents")
    )


def top_buckets(docs: DataFrame, outer: str = "_index", inner: str = "_source.icp", size: int = 5) -> DataFrame:
    """Nested term buckets: the ``size`` largest outer keys, and in each the ``size`` largest inner keys.

    Ties break by key ascending. The inner ranking is a window limited to
    ``rank <= size``, which Spark evaluates as a partial top-k before the
    shuffle, so a large index never moves all its sites to one task.
    """
    keyed = docs.select(F.col(outer).alias("_outer"), F.col(inner).alias("_inner")).where(
        F.col("_outer").isNotNull()
    )
    outer_counts = keyed.groupBy("_outer").agg(F.count("*").alias("index_docs"))
    kept = outer_counts.orderBy(F.col("index_docs").desc(), F.col("_outer").asc()).limit(size)
    inner_counts = (
        keyed.where(F.col("_inner").isNotNull()).groupBy("_outer", "_inner").agg(F.count("*").alias("icp_docs"))
    )
    # ``kept`` has at most ``size`` rows: a proven bound, so it is broadcast.
    joined = inner_counts.join(F.broadcast(kept), "_outer")
    rank = F.row_number().over(
        Window.partitionBy("_outer").orderBy(F.col("icp_docs").desc(), F.col("_inner").asc())
    )
    return (
        joined.withColumn("rank", rank)
        .where(F.col("rank") <= size)
        .select(
            F.col("_outer").alias(outer),
            "index_docs",
            F.col("_inner").alias(inner.rsplit(".", 1)[-1]),
            "icp_docs",
            F.col("rank").cast("int"),
        )
    )


def select_indices(docs: DataFrame, indices: Sequence[str], index_col: str = "_index") -> DataFrame:
    """Documents whose index equals one of ``indices`` exactly (no prefix matching)."""
    return docs.where(F.col(index_col).isin(list(indices)))
