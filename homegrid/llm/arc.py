"""Conversion of legacy ARC archives to WARC.

An ARC file starts with a version record; version 1 headers have five fields and version 2
headers ten, each ending with the length of what follows. Every record becomes a WARC record with an
identifier, date, type and digests made from it. Of captures with equal payloads, the first
stays a response and the others become revisits that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from homegrid.session import materialize

#: Header fields by ARC version; a URL may hold spaces, so fields are counted from the right.
FIELDS = {
    1: ("url", "ip", "date", "mime", "length"),
    2: ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
#: Smaller payloads are stored again rather than referred to.
LEAST_REVISIT = 100
RECORDS = "record_id string, url string, ip string, date string, mime string, head string, payload binary, payload_bytes long, sha256 string"
BREAK = "\r\n\r\n"
BATCH_BYTES = 8 << 20


def read_arc(content: bytes) -> Iterator[dict]:
    """Yield the captures of an archive (plain or gzipped) in order, by their declared lengths."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    position, version = 0, 1
    while position < len(content):
        end = content.find(b"\n", position)
        line = content[position : end if end >= 0 else len(content)].strip()
        if not line:
            position = end + 1 if end >= 0 else len(content)
            continue
        if line.startswith(b"filedesc://"):
            version = int(content[end + 1 : end + 2])
            names = FIELDS[1]
        else:
            names = FIELDS[version]
        values = line.decode("utf-8", "replace").rsplit(" ", len(names) - 1)
        header = dict(zip(names, values))
        block = content[end + 1 : end + 1 + int(header["length"])]
        if len(values) != len(names) or len(block) != int(header["length"]):
            raise ValueError(f"damaged archive record at byte {position}: {line[:200]!r}")
        if not line.startswith(b"filedesc://"):
            yield header | {"position": position, "block": block}
        position = end + 1 + len(block)


def _record(path: str, header: dict) -> dict:
    """The WARC fields of one capture; the same archive always gives the same identifiers."""
    block = header["block"]
    head, payload = b"", block
    if block.startswith(b"HTTP/") and BREAK.encode() in block:
        head, _, payload = block.partition(BREAK.encode())
    date = (header["date"] + "00000101000000"[len(header["date"]) :])[:14]
    return {
        "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{header["position"]}')}>",
        "url": header["url"],
        "ip": header["ip"],
        "date": re.sub(r"(....)(..)(..)(..)(..)(..)", r"\1-\2-\3T\4:\5:\6Z", date),
        "mime": header["mime"],
        "head": head.decode("utf-8", "replace"),
        "payload": payload,
        "payload_bytes": len(payload),
        "sha256": hashlib.sha256(payload).hexdigest(),
    }


def _parse(schema: pa.Schema, read: Callable[[str, bytes], Iterator[dict]]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                for row in read(path.as_py(), content.as_py()):
                    rows.append(row)
                    size += len(row.get("payload") or b"") + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run


def _schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def captures(archives: DataFrame) -> DataFrame:
    """The captures of ARC archives (path, content, as the binaryFile source gives them)."""
    read = lambda path, content: (_record(path, header) for header in read_arc(content))
    return archives.select("path", "content").mapInArrow(_parse(_schema(RECORDS), read), RECORDS)


def mark_revisits(records: DataFrame, order: Column) -> DataFrame:
    """Add ``refers_to``, the record_id of the first capture (by ``order``, null last) with the same payload.

    It is null for that capture, for payloads held once and for those below 100 bytes.
    """
    ranked = records.select("sha256", F.struct(order.isNull(), order, "record_id").alias("rank"), F.col("payload_bytes").alias("n"))
    shared = ranked.where(F.col("n") >= LEAST_REVISIT).groupBy("sha256").agg(F.min("rank").alias("first"), F.count("*").alias("n"))
    shared = shared.where("n > 1").select(F.col("sha256").alias("_sha256"), F.col("first.record_id").alias("_first"))
    joined = records.join(shared, F.col("sha256") == F.col("_sha256"), "left")
    return joined.withColumn("refers_to", F.when(F.col("_first") != F.col("record_id"), F.col("_first"))).drop("_sha256", "_first")


@F.pandas_udf(BinaryType())
def _gzip(data: pd.Series) -> pd.Series:
    return data.map(lambda record: gzip.compress(record, compresslevel=1, mtime=0), na_action="ignore")


def _warc_text(revisit: bool = False) -> Column:
    """A whole WARC record. A revisit keeps the HTTP header, which tells the payload's size, and leaves out the payload."""
    http = F.col("head") != ""
    head = F.when(http, F.concat("head", F.lit(BREAK))).otherwise("")
    lines = [
        F.lit("WARC/1.1"),
        F.lit("WARC-Type: revisit") if revisit else F.when(http, "WARC-Type: response").otherwise("WARC-Type: resource"),
        F.concat(F.lit("WARC-Record-ID: "), "record_id"),
        F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "sha256"),
        F.concat(F.lit("Content-Type: "), F.when(http, "application/http;msgtype=response").otherwise(F.col("mime"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(head) + (0 if revisit else F.col("payload_bytes"))),
    ]
    if revisit:
        lines += [
            F.concat(F.lit("WARC-Refers-To: "), "refers_to"),
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ]
    start = F.concat(F.concat_ws("\r\n", *lines, F.lit(""), F.lit("")), head).cast("binary")
    return F.concat(start, F.lit(b"") if revisit else F.col("payload"), F.lit(BREAK.encode()))


def pack(records: DataFrame) -> DataFrame:
    """Replace the payload of captures by ``packed``, the gzipped WARC record, and ``packed_from``, the record's size."""
    text = _warc_text()
    return records.withColumns({"packed": _gzip(text), "packed_from": F.octet_length(text)}).drop("payload")


def write_warc(records: DataFrame, path: str) -> None:
    """Write packed records as WARC files under ``path``, which must not exist; those with ``refers_to`` become revisits.

    Each record is a gzip member of its own, so readers can start at any record. The text sink puts a
    separator after every row, and here the separator is the last byte of the member: the top byte of
    the record's size. That is 0 for records under 16 MB; larger ones go to files of their own, one
    write for each value.
    """
    revisit = F.when(F.col("refers_to").isNotNull(), _warc_text(revisit=True))
    top = F.shiftright(F.coalesce(F.octet_length(revisit), "packed_from"), 24)
    tops = [row[0] for row in records.select(top).distinct().collect()]
    for value in sorted({0, *tops}):
        members = records.where(top == value).select(F.coalesce(_gzip(revisit), "packed").alias("member"))
        but_last = F.substring("member", 1, F.octet_length("member") - 1).cast("string")
        members.select(but_last.alias("value")).write.mode("append" if value else "error").option("lineSep", chr(value)).text(path)


WARC_FIELDS = {
    "record_id": "WARC-Record-ID",
    "type": "WARC-Type",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "digest": "WARC-Payload-Digest",
}
WARC_RECORDS = ", ".join(f"{name} string" for name in WARC_FIELDS) + ", head string, payload binary"


def _read_warc_file(path: str, content: bytes) -> Iterator[dict]:
    """Yield the records of one WARC file, plain or gzipped, by their declared lengths."""
    packed = content[:2] == b"\x1f\x8b"
    file = gzip.GzipFile(fileobj=io.BytesIO(content)) if packed else io.BytesIO(content)
    while version := file.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one is due in {path}: {version[:200]!r}")
        lines = iter(lambda: file.readline().decode("utf-8", "replace").rstrip("\r\n"), "")
        header = dict(line.split(": ", 1) for line in lines)
        length = int(header["Content-Length"])
        block = file.read(length)
        if len(block) != length or file.read(len(BREAK)) != BREAK.encode():
            raise ValueError(f"damaged WARC record {header.get('WARC-Record-ID')} in {path}")
        head, payload = "", block
        if header["Content-Type"].startswith("application/http"):
            first, _, payload = block.partition(BREAK.encode())
            head = first.decode("utf-8", "replace")
        yield {name: header.get(field) for name, field in WARC_FIELDS.items()} | {"head": head, "payload": payload}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all WARC files under ``path``; a task holds one packed file and unpacks record by record."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(_parse(_schema(WARC_RECORDS), _read_warc_file), WARC_RECORDS)


def convert(archives: DataFrame, path: str, order: Column | None = None) -> DataFrame:
    """Write ARC archives as WARC files under ``path`` and return the records read back from them.

    ``order`` says which of several equal captures is the first, by default the date. The archives
    are parsed once, into a table of packed records; a WARC file is about as large as what one task reads of it.
    """
    records = materialize(archives.sparkSession, pack(captures(archives)), "captures")
    write_warc(mark_revisits(records, F.col("date") if order is None else order), path)
    return read_warc(archives.sparkSession, path)


def http_field(name: str) -> Column:
    """A field of the HTTP header of a record."""
    return F.nullif(F.regexp_extract("head", rf"(?im)^{name}: *(.*?)\r?$", 1), F.lit(""))


def conversion_report(archives: DataFrame, path: str, id_field: str) -> DataFrame:
    """Convert archives and report every capture by the number in the field ``id_field`` of its HTTP header.

    Per capture: page_id (that number), payload_bytes, payload_digest (SHA-256), record_type
    and refers_to, the page_id of the response that a revisit refers to. Of equal payloads the one with the
    smallest number is the response.
    """
    spark = archives.sparkSession
    number = http_field(id_field).cast("long")
    records = convert(archives, path, order=number).select(
        "record_id",
        number.alias("page_id"),
        http_field("Content-Length").cast("long").alias("payload_bytes"),
        F.substring_index("digest", ":", -1).alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.col("refers_to").alias("_first"),
    )
    records = materialize(spark, records, "warc_records")
    responses = records.where("record_type = 'response'").select(F.col("record_id").alias("_id"), F.col("page_id").alias("refers_to"))
    joined = records.join(responses, F.col("_first") == F.col("_id"), "left")
    return joined.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
