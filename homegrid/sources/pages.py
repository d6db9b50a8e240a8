"""Landed search pages: reading, exploding hits and flattening documents.

A feed is landed as one folder per index holding page files; every line of a
page file is one search response whose ``hits.hits`` array holds documents.
Feeds differ in the fields their documents hold, so unless a schema is given
one is inferred over all pages first (a second pass over the files). A corrupt
line fails the job instead of silently ending a feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, LongType, StructField, StructType

from homegrid import session
from homegrid.sources import schemas


def page_schema(found: StructType) -> StructType:
    """An inferred page schema made complete: every part of a search response, and all document fields found.

    Parts that no page fills have no inferred type and take the usual one.
    """
    return _completed(found, schemas.SEARCH_PAGE)


def _completed(found: DataType, usual: DataType) -> DataType:
    if isinstance(found, ArrayType) and isinstance(usual, ArrayType):
        return ArrayType(_completed(found.elementType, usual.elementType))
    if not isinstance(found, StructType) or not isinstance(usual, StructType):
        return usual
    types = {f.name: f.dataType for f in found.fields}
    fields = []
    for f in usual.fields:
        if f.name == "_source" and isinstance(types.get(f.name), StructType):
            fields.append(StructField(f.name, _document_fields(types[f.name])))
        else:
            fields.append(StructField(f.name, _completed(types[f.name], f.dataType) if f.name in types else f.dataType))
    return StructType(fields + [f for f in found.fields if f.name not in usual.fieldNames()])


def _document_fields(found: StructType) -> StructType:
    """The document fields found; a measure stays a double where all pages happen to hold whole numbers."""
    measures = {f.name for f in schemas.DOCUMENT_SOURCE.fields if isinstance(f.dataType, DoubleType)}
    whole = lambda f: f.name in measures and isinstance(f.dataType, LongType)
    return StructType([StructField(f.name, DoubleType()) if whole(f) else f for f in found.fields])


def _read(spark: SparkSession, paths: list[str], schema: StructType | None) -> DataFrame:
    reader = spark.read.option("mode", "FAILFAST").option("recursiveFileLookup", "true")
    return reader.schema(schema or page_schema(reader.json(paths).schema)).json(paths)


def scan_pages(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """Read every line of every page file under ``root`` (recursively).

    Adds ``page_file``, the file path relative to ``root``, so the index
    folder and page can be told apart. Fails on a corrupt line.
    """
    base = root.rstrip("/")
    df = _read(spark, [base], schema)
    prefix = session.qualified_path(spark, base).rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    relative = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 20)).otherwise(path)
    return df.select(relative.alias("page_file"), *[F.col(f"`{c}`") for c in df.columns])


def scan_indices(spark: SparkSession, root: str, indices: list[str], schema: StructType | None = None) -> DataFrame:
    """All documents of the named indices, reading only their folders under ``root``.

    Index names match exactly: a monthly index does not match its daily
    index or any other name sharing a prefix.
    """
    base = root.rstrip("/")
    folders = [f"{base}/{name}" for name in indices]
    return explode_hits(_read(spark, folders, schema)).where(F.col("_index").isin(list(indices)))


def explode_hits(pages: DataFrame) -> DataFrame:
    """One row per document of ``hits.hits``; error pages and empty pages give none."""
    return pages.select(F.inline(F.col("hits.hits")))


def leaf_fields(schema: StructType, prefix: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], object]]:
    """All leaf paths of a schema; arrays and maps count as leaves."""
    out: list[tuple[tuple[str, ...], object]] = []
    for field in schema.fields:
        path = (*prefix, field.name)
        if isinstance(field.dataType, StructType):
            out.extend(leaf_fields(field.dataType, path))
        else:
            out.append((path, field.dataType))
    return out


def _path_col(path: tuple[str, ...]) -> Column:
    col = F.col(f"`{path[0]}`")
    for part in path[1:]:
        col = col.getField(part)
    return col


def flatten_structs(df: DataFrame, sep: str = "_", sort_columns: bool = False) -> DataFrame:
    """Turn nested structs into columns named by their path joined with ``sep``.

    One ``select`` built from the schema: no data movement. Arrays stay
    whole; write them with ``to_json`` before a CSV sink.
    """
    leaves = leaf_fields(df.schema)
    cols = [(sep.join(path), _path_col(path)) for path, _ in leaves]
    if sort_columns:
        cols.sort(key=lambda item: item[0])
    return df.select(*[c.alias(name) for name, c in cols])


def arrays_to_json(df: DataFrame) -> DataFrame:
    """Render array and struct columns as JSON text so a CSV sink can hold them."""
    return df.select(
        *[
            F.to_json(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, (ArrayType, StructType))
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )
