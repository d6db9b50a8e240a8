"""Fill-in-the-middle training texts: cut a text in three and move its middle to the end.

A text is a row of units, by default characters. One match of ``(unit)*`` over the whole text
keeps the end of every repetition, which gives both the number of units and the places to cut.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
#: One character (code point); ``\X`` would be a character as readers see it.
UNIT = "."
#: A match keeps at most this many repetitions, which bounds its memory; longer texts take several.
REPETITIONS = 1 << 18
#: Of 100 texts, how many are rearranged, and how many of these start with their suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Rows are handed on once their texts have about this many characters.
BATCH_CHARS = 4 << 20


def unit_ends(text: str, units: regex.Pattern) -> array:
    """Where ``text`` has 0, 1, 2 ... units; ``units`` matches repeated units and captures each in group 1."""
    ends = array("q", [0])
    while ends[-1] < len(text):
        match = units.match(text, ends[-1])
        if match is None:
            raise ValueError(f"no unit matches at character {ends[-1]}")
        ends.extend(match.ends(1))
    return ends


def rearrange(text: str, draws: tuple[int, int, int, int], units: regex.Pattern) -> tuple[int, str, int | None, int | None, str]:
    """Units of ``text``, its form, characters of prefix and middle, and the output.

    The first two draws choose the cuts, the third whether the text is rearranged, the fourth the form.
    """
    ends = unit_ends(text, units)
    if not text or draws[2] % 100 >= REARRANGED or any(marker in text for marker in MARKERS):
        return len(ends) - 1, "plain", None, None, text
    first, last = sorted(ends[draw % len(ends)] for draw in draws[:2])
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if draws[3] % 100 < SUFFIX_FIRST:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return len(ends) - 1, form, first, last - first, output


def draws(key: Column, seed: int = 1) -> Column:
    """Four numbers below 2^32 from a hash of ``seed`` and ``key``; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)])


def fill_in_middle(docs: DataFrame, key: str = "doc_id", unit: str = UNIT, seed: int = 1) -> DataFrame:
    """Replace ``text`` by ``output``, the text rearranged for fill-in-the-middle training.

    Adds ``n`` (units of the text), ``form``, ``prefix_chars`` and ``middle_chars``, replacing
    columns of these names. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``: the text itself, if it is empty, holds a marker, or is one of the tenth left as it
    is. Null counts as empty. The cuts follow from ``seed`` and the column ``key`` alone.
    """
    added = StructType.fromDDL("n long, form string, prefix_chars long, middle_chars long, output string")
    kept = [f for f in docs.schema.fields if f.name not in ("text", "_draws", *added.names)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = regex.compile(f"(?s)({unit}){{1,{REPETITIONS}}}")

        def rows(batch: pa.RecordBatch, first: int, found: list[tuple]) -> pa.RecordBatch:
            columns = batch.select([f.name for f in kept]).slice(first, len(found)).columns
            types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            new = [pa.array(values, kind) for values, kind in zip(zip(*found), types)]
            return pa.RecordBatch.from_arrays([*columns, *new], names=[*(f.name for f in kept), *added.names])

        for batch in batches:
            first, found, size = 0, [], 0
            for text, drawn in zip(batch.column("text"), batch.column("_draws")):
                found.append(rearrange(text.as_py() or "", drawn.as_py(), units))
                size += len(found[-1][-1])
                if size >= BATCH_CHARS:
                    yield rows(batch, first, found)
                    first, found, size = first + len(found), [], 0
            if found:
                yield rows(batch, first, found)

    return docs.withColumn("_draws", draws(F.col(key), seed)).mapInArrow(run, StructType([*kept, *added.fields]))


def restore(output: Column, form: Column) -> Column:
    """The original text, rebuilt from an output and its form."""

    def parts(marker: str) -> tuple[Column, Column, Column]:
        """What follows the opening marker, ``marker`` and the last one."""
        first = F.substring_index(F.substr(output, F.lit(len(PREFIX) + 1)), marker, 1)
        rest = F.substr(output, F.lit(len(PREFIX + marker) + 1) + F.length(first))
        second = F.substring_index(rest, MIDDLE, 1)
        return first, second, F.substr(rest, F.lit(len(MIDDLE) + 1) + F.length(second))

    prefix, suffix, middle = parts(SUFFIX)
    late_suffix, late_prefix, late_middle = parts(PREFIX)
    return (
        F.when(form == "psm", F.concat(prefix, middle, suffix))
        .when(form == "spm", F.concat(late_prefix, late_middle, late_suffix))
        .otherwise(output)
    )


def infilling_report(docs: DataFrame) -> DataFrame:
    """How every document was rearranged, with digests of the output and of the text restored from it."""
    found = fill_in_middle(docs.select("doc_id", "text"))
    return found.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
