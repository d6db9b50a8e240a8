"""Stored tables that are updated in slices and stay readable while they are.

An update writes the new slices beside the old ones and then a list that names, for every slice,
the folder that holds it. Readers follow the newest complete list, so a run that stops at any point
leaves the table as it was. One writer at a time may update a table. Folders that no list names,
and lists before the newest, can be deleted at any time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homegrid import session

#: The column that holds a row's slice in the files; a letter before the value keeps it text.
SLICE = "slice_key"


def complete_versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """The complete versions under ``path``, oldest first: the number each begins with and its folder."""
    folders = [f"{path}/{name}" for name in session.folder_names(spark, path)]
    complete = [folder for folder in folders if session.path_exists(spark, f"{folder}/_SUCCESS")]
    return sorted((int(folder.rsplit("/", 1)[1].split("-")[0]), folder) for folder in complete)


class SlicedTable:
    """A table at ``path`` in slices by the text of an expression over its rows, such as a month or a day."""

    def __init__(self, spark: SparkSession, path: str, slice_by: str) -> None:
        self.spark, self.path, self.slice_by = spark, path.rstrip("/"), slice_by

    def key(self) -> Column:
        """The slice of a row; null has its own."""
        return F.coalesce(F.concat(F.lit("s"), F.expr(self.slice_by).cast("string")), F.lit("n"))

    def slices_of(self, rows: DataFrame) -> list[str]:
        """The slices that ``rows`` belong to."""
        return sorted(row[0] for row in rows.select(self.key()).distinct().collect())

    def _current(self) -> tuple[int, dict[str, str]]:
        """The number of the newest version and the folder of each of its slices."""
        versions = complete_versions(self.spark, f"{self.path}/versions")
        if not versions:
            return 0, {}
        number, folder = versions[-1]
        return number, {row["slice"]: row["folder"] for row in self.spark.read.parquet(folder).collect()}

    def read(self, slices: Iterable[str] | None = None) -> DataFrame | None:
        """All rows, or those of some slices; None if the table holds none of them."""
        _, current = self._current()
        wanted = current.keys() if slices is None else current.keys() & set(slices)
        folders: dict[str, list[str]] = {}
        for name in sorted(wanted):
            folders.setdefault(current[name], []).append(name)
        parts = [
            self.spark.read.parquet(f"{self.path}/rows/{folder}").where(F.col(SLICE).isin(names)).drop(SLICE)
            for folder, names in folders.items()
        ]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def replace(self, rows: DataFrame, slices: Iterable[str]) -> None:
        """Put ``rows`` in the place of ``slices``, all at once; other slices stay untouched.

        Rows of other slices are an error in the caller and are left out.
        """
        number, current = self._current()
        replaced, folder = set(slices), uuid.uuid4().hex
        target = f"{self.path}/rows/{folder}"
        keyed = rows.withColumn(SLICE, self.key())
        keyed.where(F.col(SLICE).isin(sorted(replaced))).hint("rebalance", SLICE).write.partitionBy(SLICE).parquet(target)
        written = {name.split("=", 1)[1] for name in session.folder_names(self.spark, target) if name.startswith(f"{SLICE}=")}
        if written - replaced:  # names with special characters are escaped in folder names
            written = {row[0] for row in self.spark.read.parquet(target).select(SLICE).distinct().collect()}
        listed = {name: at for name, at in current.items() if name not in replaced} | dict.fromkeys(written, folder)
        versions = self.spark.createDataFrame(sorted(listed.items()), "slice string, folder string")
        versions.coalesce(1).write.parquet(f"{self.path}/versions/{number + 1:012d}-{uuid.uuid4().hex}")
