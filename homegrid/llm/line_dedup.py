"""Removal of passages that repeat across documents, by overlapping windows of three sentences.

Texts are cut into parts at line breaks and at the ends of sentences. Every three consecutive
parts are hashed. A window that an earlier document or an earlier place of the same document
holds is removed; the parts that removed windows cover are merged, so a long repeated passage
goes as one span. Earlier means by doc_id (null last), then by a fingerprint of the text, then
by position.

A line is cut only between sentences of some length. Initials, abbreviations and numbering
would otherwise make windows of a few letters, which texts share by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3
_END = ".!?…؟۔।"
_CLOSING = "\"'”’»)\\]"
_WIDE_END = "。！？"
#: The space between two sentences of at least 20 characters, or the place after a full-width stop
#: between two of at least 8, as such scripts write no spaces and need fewer characters. The first
#: condition only spares the others at most spaces.
SENTENCE_BREAK = (
    f" (?<=\\p{{P}} )(?<=[{_END}][{_CLOSING}]{{0,2}} )(?<=[^\n.!?]{{20}}[{_END}{_CLOSING}]{{1,5}} )(?=[^\n.!?]{{20}})"
    f"|(?<=[{_WIDE_END}])(?<=[^\n{_WIDE_END}]{{8}}[{_WIDE_END}])(?=[^\n{_WIDE_END}]{{8}})"
)


def _parts() -> Column:
    """The parts of a text in order."""
    return F.split(F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), SENTENCE_BREAK, "\n"), "\n")


def _parts_of_lines() -> Column:
    """The same parts, each with the number of its line."""
    cut = lambda line, i: F.transform(F.split(line, SENTENCE_BREAK), lambda part: F.struct(i.alias("line"), part.alias("part")))
    return F.flatten(F.transform(F.split("text", "\n"), cut))


def _joined(parts: str) -> Column:
    """The text of some parts, with the line breaks and spaces that stood between them."""

    def with_break(part: Column, i: Column) -> Column:
        before = F.get(parts, i - 1)
        space = F.when(before["part"].rlike(f"[{_WIDE_END}]$"), "").otherwise(" ")
        gap = F.when(i == 0, "").when(before["line"] != part["line"], "\n").otherwise(space)
        return F.concat(gap, part["part"])

    return F.array_join(F.transform(parts, with_break), "")


def _owner() -> Column:
    """What orders and identifies a document: null ids last, then id, then the text's fingerprint."""
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("print")
    )


def windows(docs: DataFrame) -> DataFrame:
    """One row per window with any text: its key, owner and first part (from 0)."""

    def key(first: Column) -> Column:
        parts = [F.get("parts", first + k) for k in range(WINDOW)]
        return F.when(F.concat(*parts).rlike(r"\S"), F.struct(F.xxhash64(*parts).alias("a"), F.hash(*parts).alias("b")))

    split = docs.select(_owner().alias("owner"), _parts().alias("parts"))
    keys = F.transform(F.sequence(F.lit(0), F.size("parts") - WINDOW), key)
    return split.select("owner", F.posexplode(F.when(F.size("parts") >= WINDOW, keys)).alias("first", "key")).where("key IS NOT NULL")


def repeated_parts(docs: DataFrame) -> DataFrame:
    """Per document with repeats: the numbers of all parts (from 0) that later occurrences cover."""
    found = windows(docs)
    place = F.struct("owner", "first")
    origin = found.groupBy("key").agg(F.min(place).alias("origin"), F.count("*").alias("n")).where("n > 1")
    later = found.join(origin.select("key", "origin"), "key").where(place != F.col("origin"))
    covered = F.flatten(F.collect_set(F.sequence(F.col("first"), F.col("first") + WINDOW - 1)))
    return later.groupBy("owner").agg(F.sort_array(F.array_distinct(covered)).alias("covered"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return ``docs`` without the lines and sentences of later occurrences, plus what was removed.

    Adds ``n_lines``, ``n_removed`` and ``removed`` (spans of first and last, from 0). They count
    parts: a line of several sentences counts as that many. Texts of fewer than three parts and
    windows of blank lines are left alone, and null stays null. Rows that repeat both doc_id and
    text count as one document and are treated alike. Other columns stay as they are, except that
    added columns replace any of the same name.
    """
    covered = repeated_parts(docs)
    same = [F.col(f"_owner.{part}").eqNullSafe(_owner()[part]) for part in ("doc_id", "print")]
    joined = docs.join(covered.withColumnsRenamed({"owner": "_owner", "covered": "_covered"}), same[0] & same[1], "left")
    joined = joined.withColumn("_parts", F.when(F.col("_covered").isNotNull(), _parts_of_lines()))
    gone = F.coalesce(F.col("_covered"), F.array().cast("array<int>"))
    numbers = F.sequence(F.lit(0), F.size("_parts") - 1)
    left = F.transform(F.array_except(numbers, gone), lambda i: F.get("_parts", i))
    joined = joined.withColumn("_left", F.when(F.col("_covered").isNotNull(), left))
    starts = F.filter(gone, lambda x, i: (i == 0) | (F.get(gone, i - 1) != x - 1))
    ends = F.filter(gone, lambda x, i: (i == F.size(gone) - 1) | (F.get(gone, i + 1) != x + 1))
    return joined.withColumns(
        {
            "text": F.when(F.col("_covered").isNull(), F.col("text")).otherwise(_joined("_left")),
            "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(_parts())),
            "n_removed": F.size(gone),
            "removed": F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("first"), b.alias("last"))),
        }
    ).drop("_owner", "_covered", "_parts", "_left")
