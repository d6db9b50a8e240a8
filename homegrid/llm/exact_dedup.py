"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A new batch is reduced to one
row per digest, anti-joined with the index by sort-merge (the index side needs no shuffle), and
what is new is appended. Texts are equal when they are identical after lower-casing A-Z; null
counts as the empty text.

To load batches, write the result of :func:`new_texts`, then :func:`remember` what was written.
After a run that was interrupted in between, the next one finds the same texts new again, so
write a batch to a place that a repeated run overwrites.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homegrid.llm.text import ascii_lower, keep_documents, text_print
from homegrid.session import folder_names, make_folder, materialize, scratch_path

#: A hidden folder of the index whose name ends in its number of buckets.
BUCKETS = "_buckets-"
INDEX_SCHEMA = "digest binary, keep_id bigint, keep_row bigint, group_size bigint"


class DigestIndex:
    """A bucketed table of known digests at ``path``; opening the same path again continues it.

    The number of buckets is stored with the index when it is first made, 64 unless ``buckets``
    says otherwise. Size it so that one bucket of the finished index fits a task (a digest takes
    about 60 bytes). In a ``with`` block the catalog entry goes at the end; the files stay.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None) -> None:
        self.spark, self.path = spark, path
        self.table = "digest_index_" + hashlib.md5(path.encode()).hexdigest()
        stored = [int(name.removeprefix(BUCKETS)) for name in folder_names(spark, path) if name.startswith(BUCKETS)]
        if stored and buckets not in (None, stored[0]):
            raise ValueError(f"the index at {path} has {stored[0]} buckets, not {buckets}")
        self.buckets = stored[0] if stored else buckets or 64
        make_folder(spark, f"{path}/{BUCKETS}{self.buckets}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({INDEX_SCHEMA}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )

    def __enter__(self) -> DigestIndex:
        return self

    def __exit__(self, *_: object) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def known(self) -> DataFrame:
        """The digests of all texts the index holds."""
        return self.spark.table(self.table).select("digest")

    def add(self, groups: DataFrame) -> None:
        """Append the digests of ``groups`` (one row each) that the index does not hold yet."""
        fresh = groups.join(self.known().hint("merge"), "digest", "left_anti")
        fresh.select("digest", "keep_id", "keep_row", "group_size").write.insertInto(self.table)

    def entries(self) -> DataFrame:
        """All entries, read as plain files so that a join with them can split hot digests."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(self.path)


def digests(docs: DataFrame) -> DataFrame:
    """One row per document: its id, a row number and the SHA-256 of its normalised text."""
    digest = F.unhex(F.sha2(ascii_lower(F.col("text")), 256))
    prints = docs.select("doc_id", digest.alias("digest"), text_print().alias("print"))
    return materialize(docs.sparkSession, prints.withColumn("row", F.monotonically_increasing_id()), "digests")


def group_copies(prints: DataFrame) -> DataFrame:
    """One row per digest: the row with the largest doc_id (null is smallest) and the number of copies.

    ``print`` is the fingerprint of that row's own text and ``rows`` counts the rows that share it and the id.
    """
    per_id = prints.groupBy("digest", "doc_id", "print").agg(F.max("row").alias("row"), F.count("*").alias("rows"))
    return (
        per_id.groupBy("digest")
        .agg(F.max(F.struct("doc_id", "row", "print", "rows")).alias("_last"), F.sum("rows").alias("group_size"))
        .select(
            "digest",
            F.col("_last.doc_id").alias("keep_id"),
            F.col("_last.row").alias("keep_row"),
            "group_size",
            F.col("_last.print").alias("print"),
            F.col("_last.rows").alias("rows"),
        )
    )


def label_copies(docs: DataFrame, index_path: str | None = None) -> DataFrame:
    """Say for every document which copy of its text stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per input row. Of
    equal texts the largest doc_id stays; when a row is repeated with its id, one of the
    repeats stays. ``index_path`` names a new index; a fresh one in the shared folder is the default.
    """
    spark = docs.sparkSession
    prints = digests(docs)
    with DigestIndex(spark, index_path or scratch_path(spark, "digest-index")) as index:
        index.add(group_copies(prints))
    return prints.join(index.entries(), "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def new_texts(docs: DataFrame, index_path: str | None = None) -> DataFrame:
    """The documents whose text the index does not hold, one row per text; the index stays as it is.

    All columns are kept. Of equal texts the largest doc_id stays. ``index_path`` names an index,
    by default an empty one.
    """
    spark = docs.sparkSession
    groups = group_copies(digests(docs))
    with DigestIndex(spark, index_path or scratch_path(spark, "digest-index")) as index:
        groups = materialize(spark, groups.join(index.known().hint("merge"), "digest", "left_anti"), "new-digests")
    return keep_documents(docs, groups.select(F.col("keep_id").alias("doc_id"), "print", "rows"))


def remember(written: DataFrame, index_path: str) -> None:
    """Add the texts of documents that are safely stored to the index; doing it again changes nothing."""
    with DigestIndex(written.sparkSession, index_path) as index:
        index.add(group_copies(digests(written)))
