"""Converts ARC archives to WARC.

An ARC file starts with a block that states its version and names the fields of its record
lines; each record is such a line and then as many bytes as the line declares. The converter
parses either version by the file's own field names and makes the WARC headers that ARC
lacks: record identifiers, ISO timestamps, record types and payload digests. Of records with
equal payloads the first is kept as the response, and the others refer to it.

Files are written and read by Spark's own writers and readers, so they can lie in any store,
and a task that is lost leaves no half-written file.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.session import fresh_dir, materialize, ship_package

LEAST_REVISIT_BYTES = 0
END = "\r\n\r\n"
FEED = 1 << 16
FIRST_VERSION = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
DIGITS, DATE, ADDRESS = re.compile("[0-9]+"), re.compile("[0-9]{12,17}"), re.compile("[0-9A-Fa-f.:]+|-")
REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

_RECORD = (
    "record_id string, kind string, number bigint, uri string, date string, ip string, head binary, payload binary, digest string, payload_bytes bigint"
)
_READ = "record_id string, record_type string, refers string, number bigint, uri string, digest string, payload_bytes bigint, intact boolean"


def unzipped(content: bytes) -> bytes:
    """A file's bytes, with all gzip members unpacked if it has any; what follows the last whole one is left out.

    The file is fed to the decompressor in steps, so that a member costs its own size and not that of all the rest.
    """
    if content[:2] != b"\x1f\x8b":
        return content
    parts, at, view = [], 0, memoryview(content)
    while view[at : at + 2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        try:
            while not member.eof and at < len(content):
                parts.append(member.decompress(view[at : at + FEED]))
                at += FEED
        except zlib.error:
            break
        at = min(at, len(content)) - len(member.unused_data)
    return b"".join(parts)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's header with its blank line, and its payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = block.find(END.encode())
    return (block[: end + 4], block[end + 4 :]) if end >= 0 else (block, b"")


def header_fields(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.split(b":", 1) for line in lines.split(b"\r\n") if b":" in line)
    return {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, v in pairs}


def record_fields(line: str, names: list[str]) -> dict[str, str] | None:
    """The fields of an ARC record line, or None if it isn't one.

    Addresses and content types may hold spaces. The address ends before the IP address and the date, and the content
    type before the fields that follow it in ``names``.
    """
    values = line.split(" ")
    after = len(names) - 4
    if len(values) < len(names) or not DIGITS.fullmatch(values[-1]):
        return None
    dates = [i for i in range(2, len(values) - after) if DATE.fullmatch(values[i]) and ADDRESS.fullmatch(values[i - 1])]
    if not dates:
        return None
    at = dates[-1]
    parts = [" ".join(values[: at - 1]), values[at - 1], values[at], " ".join(values[at + 1 : -after])]
    return dict(zip(names, [*parts, *values[-after:]], strict=True))


def arc_records(data: bytes) -> Iterator[tuple[dict[str, str] | None, bytes]]:
    """The fields and the body of every record after the version block.

    Where a record line can't be read, or declares more than the file holds, the fields are None and the body is all up to the next
    record line.
    """
    names, at, lost = FIRST_VERSION, 0, None
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        line = data[at:end].strip()
        fields = record_fields(line.decode("utf-8", "replace"), names) if line[-1:].isdigit() else None
        body = data[end + 1 : end + 1 + int(fields["Archive-length"])] if fields else b""
        if fields is None or len(body) < int(fields["Archive-length"]):
            lost = at if lost is None and line else lost
            at = end + 1
            continue
        if lost is not None:
            yield None, data[lost:at].strip()
            lost = None
        at = end + 1 + len(body)
        if not line.startswith(b"filedesc://"):
            yield fields, body
        elif len(lines := body.decode("utf-8", "replace").split("\n")) > 1 and lines[1].split()[-1:] == ["Archive-length"]:
            names = lines[1].split()
    if lost is not None:
        yield None, data[lost:].strip()


def _record(fields: dict[str, str] | None, body: bytes, number_field: str) -> tuple:
    if fields is None:
        digest = payload_digest(body)
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, digest)}>", "metadata", None, None, None, None, b"", body, digest, len(body)
    head, payload = http_parts(body)
    number = header_fields(head).get(number_field.lower(), "")
    d = fields["Archive-date"].ljust(14, "0")
    date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
    digest = payload_digest(payload)
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{fields['URL']} {d} {number or None} {digest}")
    known = int(number) if DIGITS.fullmatch(number) else None
    return f"<urn:uuid:{name}>", "response", known, fields["URL"], date, fields["IP-address"], head, payload, digest, len(payload)


def _converted(number_field: str):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split(" ")[0] for f in _RECORD.split(", ")]
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, body in arc_records(unzipped(content.as_py())):
                    rows.append(_record(fields, body, number_field))
                    if len(rows) == 1000:
                        yield _batch(rows, names, _RECORD)
                        rows = []
                if rows:
                    yield _batch(rows, names, _RECORD)

    return convert


def _batch(rows: list[tuple], names: list[str], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    types = [kinds[f.split(" ")[1]] for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def _lines(**fields: Column | str) -> Column:
    """WARC header lines; a field whose value is null is left out."""
    named = [F.concat(F.lit(f"\r\n{k.replace('_', '-')}: "), v if isinstance(v, Column) else F.lit(v)) for k, v in fields.items()]
    return F.concat(F.lit("WARC/1.0"), *[F.coalesce(n, F.lit("")) for n in named], F.lit(END))


def convert_archives(spark: SparkSession, arcs: str, target: str, number_field: str) -> None:
    """Write the records of all ARC files in the folder ``arcs`` as WARC files in ``target``.

    ``number_field`` names an HTTP header that orders the records: of equal payloads of at
    least ``LEAST_REVISIT_BYTES`` bytes, the record with the smallest number (records without
    one come last) is the response and the others are revisits without a payload. What can't be read
    as a record is kept as it is in a record of type ``metadata``.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(arcs).select("content")
    records = files.mapInArrow(_converted(number_field), _RECORD)
    small = (F.col("payload_bytes") < LEAST_REVISIT_BYTES) | (F.col("kind") == "metadata")
    firsts = materialize(
        records.where(~small)
        .groupBy("digest")
        .agg(F.min(F.struct(F.col("number").isNull().alias("none"), "number", "record_id")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", F.col("first.record_id").alias("first")),
        "first-records",
    )
    again = F.col("first").isNotNull() & (F.col("first") != F.col("record_id")) & ~small
    block = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))
    lines = _lines(
        WARC_Type=F.when(again, F.lit("revisit")).otherwise(F.col("kind")),
        WARC_Record_ID=F.col("record_id"),
        WARC_Date=F.col("date"),
        WARC_Target_URI=F.col("uri"),
        WARC_IP_Address=F.col("ip"),
        WARC_Profile=F.when(again, F.lit(REVISIT)),
        WARC_Refers_To=F.when(again, F.col("first")),
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.col("digest")),
        Content_Type=F.when(F.col("kind") == "response", "application/http; msgtype=response").otherwise("application/octet-stream"),
        Content_Length=F.octet_length(block).cast("string"),
    )
    text = F.concat(lines.cast("binary"), block).cast("string").alias("value")
    records.join(firsts, "digest", "left").select(text).write.option("lineSep", END).option("compression", "gzip").option(
        "maxRecordsPerFile", 5000
    ).text(target)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of every WARC record, by the declared lengths."""
    at = 0
    while (end := data.find(END.encode(), at)) >= 0:
        fields = header_fields(data[at:end])
        length = int(fields["content-length"])
        yield fields, data[end + 4 : end + 4 + length]
        at = end + 8 + length


def read_warcs(spark: SparkSession, path: str, number_field: str) -> DataFrame:
    """One row per record of all WARC files in a folder.

    ``payload_bytes`` and ``number`` come from the record itself; a revisit has no payload.
    ``intact`` says whether the payload has the digest that the header states.
    """
    ship_package(spark)
    names = [f.split(" ")[0] for f in _READ.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in warc_records(unzipped(content.as_py())):
                    head, payload = http_parts(block)
                    number = header_fields(head).get(number_field.lower(), "")
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    kind = fields["warc-type"]
                    intact = kind == "revisit" or payload_digest(payload) == digest
                    rows.append((fields["warc-record-id"], kind, fields.get("warc-refers-to"), int(number) if DIGITS.fullmatch(number) else None, fields.get("warc-target-uri"), digest, len(payload), intact))
                if rows:
                    yield _batch(rows, names, _READ)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, _READ)


def converted_payloads(spark: SparkSession, arcs: str, number_field: str) -> DataFrame:
    """Convert a folder of ARC files and list what the WARC files hold, by record number.

    Returns ``number``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the
    response's number, for revisits) and ``intact``. A revisit's size is that of its response.
    """
    target = fresh_dir(spark, "warc")
    convert_archives(spark, arcs, target, number_field)
    records = materialize(read_warcs(spark, target, number_field).where("record_type <> 'metadata'"), "warc-records")
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers"), F.col("number").alias("refers_to"), F.col("payload_bytes").alias("full_bytes")
    )
    return records.join(responses, "refers", "left").select(
        "number",
        F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        "refers_to",
        "intact",
    )
