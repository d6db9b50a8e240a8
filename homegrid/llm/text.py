"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other character as it is; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_count(text: Column) -> Column:
    """The number of words in a text; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_print(text: str = "text") -> Column:
    """A fingerprint that tells apart the texts of rows with one doc_id; it is never null."""
    return F.xxhash64(text)


def keep_documents(docs: DataFrame, staying: DataFrame) -> DataFrame:
    """Keep the documents named in ``staying``, with all their columns.

    ``staying`` has one row per document: doc_id, print (``text_print`` of its text) and
    ``rows``. Above 1, that many rows share both, and one of them is kept.
    """
    staying = staying.select(F.col("doc_id").alias("_doc_id"), F.col("print").alias("_print"), F.col("rows").alias("_rows"))
    same = (text_print() == F.col("_print")) & F.col("doc_id").eqNullSafe(F.col("_doc_id"))
    kept = docs.join(staying, same)
    if not staying.where("_rows > 1").isEmpty():
        repeated = kept.where("_rows > 1").dropDuplicates(["_doc_id", "_print"])
        kept = kept.where("_rows = 1").unionByName(repeated)
    return kept.select(*docs.columns)
