"""Web archives: legacy ARC files converted to WARC, written and read back.

An ARC file starts with a version block that names the fields of its record lines. A record
is such a line and as many bytes as its last field declares. The converter reads both
versions and makes up what WARC asks for and ARC lacks: identifiers, ISO timestamps, record
types and payload digests. Of records with equal payloads one stays a response; the others
become revisits that refer to it and have no payload of their own.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asset_insights.llm.storage import stored

#: The field names of record lines, by the version that starts the version block's text.
ARC_FIELDS = {
    b"1": ("URL", "IP-address", "Archive-date", "Content-type", "Archive-length"),
    b"2": ("URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"),
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, url string, ip string, date string, digest string, payload_bytes long, head binary, payload binary"
RECORD_END = "\r\n\r\n"
#: A revisit has no payload; this field of its record header says how long the payload was.
PAYLOAD_LENGTH = "WARC-Payload-Length"
_HTTP_END = re.compile(rb"\r?\n\r?\n")
_ARC_DATE = re.compile("[0-9]{14}")
_BATCH_BYTES = 4 << 20


def sha1_base32(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arc_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and content of the records of an ARC file, without its version block.

    Fields are told apart from the right, so a URL may hold blanks. Lines that declare no record,
    such as the rest of a damaged one, are passed over up to the next that does; a version other
    than 1 and 2 raises.
    """
    stream = io.BytesIO(archive)
    names: tuple[str, ...] = ()
    while line := stream.readline():
        if line.startswith(b"filedesc:"):
            block = stream.read(int(line.rsplit(b" ", 1)[1]))
            version = block.split(b" ", 1)[0]
            if version not in ARC_FIELDS:
                raise ValueError(f"ARC version {version[:20]!r} is not known")
            names = ARC_FIELDS[version]
            continue
        fields = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", max(len(names) - 1, 0))
        record = dict(zip(names, fields, strict=False))
        if len(fields) == len(names) and names and record["Archive-length"].isdecimal() and _ARC_DATE.fullmatch(record["Archive-date"]):
            yield record, stream.read(int(record["Archive-length"]))


def http_parts(content: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with the blank line that ends them, and the payload; old servers end lines with a bare line feed.

    Content that is no HTTP response is all payload.
    """
    if not content.startswith(b"HTTP/"):
        return b"", content
    end = _HTTP_END.search(content)
    cut = end.end() if end else len(content)
    return content[:cut], content[cut:]


def _converted(fields: dict[str, str], content: bytes) -> tuple:
    """An ARC record as WARC fields; HTTP headers stay apart from the payload."""
    head, payload = http_parts(content)
    digest, date = sha1_base32(payload), fields["Archive-date"]
    stamp = f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"
    seen = hashlib.sha1(b"\n".join([fields["URL"].encode(), date.encode(), head.rstrip(b"\r\n"), digest.encode()])).digest()
    return (f"<urn:uuid:{uuid.UUID(bytes=seen[:16], version=5)}>", fields["URL"], fields["IP-address"], stamp, digest,
            len(payload), head, payload)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total >= _BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def converted(archives: DataFrame, content: str = "content", payloads: bool = True) -> DataFrame:
    """One row per record of ARC files given as bytes, with the WARC fields made for it.

    Without ``payloads`` that column is null, which is all that ``repeated_payloads`` needs.
    """
    schema = pa.schema([*[(n, pa.string()) for n in ("record_id", "url", "ip", "date", "digest")],
                        ("payload_bytes", pa.int64()), ("head", pa.binary()), ("payload", pa.binary())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_converted(*record)[: None if payloads else -1] + (() if payloads else (None,)) for batch in batches for archive in batch[0] if archive.is_valid
                   for record in arc_records(archive.as_py()))
        yield from _in_batches(records, schema, lambda row: row[5] + 500)

    return archives.select(content).mapInArrow(convert, RECORD)


def repeated_payloads(records: DataFrame, order: Column, least_bytes: int = 0) -> DataFrame:
    """For each payload of at least ``least_bytes`` bytes that several records have, the one with the greatest ``order``."""
    last = records.where(F.col("payload_bytes") >= least_bytes).groupBy("digest", "payload_bytes").agg(
        F.max(F.struct(order.alias("order"), "record_id")).alias("last"), F.count("*").alias("n"))
    return stored(last.where("n > 1").select("digest", "payload_bytes", F.col("last.record_id").alias("response_id")), "archives")


def with_revisits(records: DataFrame, repeated: DataFrame) -> DataFrame:
    """``records`` with ``refers_to``: the response that has the payload, null for that response and for single payloads."""
    return records.join(repeated, ["digest", "payload_bytes"], "left").withColumn(
        "refers_to", F.when(F.col("response_id") != F.col("record_id"), F.col("response_id"))).drop("response_id")


def write_warc(records: DataFrame, folder: str, records_per_file: int = 20_000) -> None:
    """Write records as gzip-compressed WARC 1.1 files, in parallel."""

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"\r\n{name}: "), value.cast("string"))

    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    http = F.octet_length("head") > 0
    header = F.concat(
        F.lit("WARC/1.1"), line("WARC-Type", F.when(revisit, "revisit").otherwise(F.when(http, "response").otherwise("resource"))),
        line("WARC-Record-ID", F.col("record_id")), line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(REVISIT_PROFILE)), line("WARC-Refers-To", F.col("refers_to")),
                                line(PAYLOAD_LENGTH, F.col("payload_bytes")))).otherwise(""),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise("application/octet-stream")),
        line("Content-Length", F.octet_length(block)), F.lit(RECORD_END))
    record = F.concat(header.cast("binary"), block).cast("string").alias("value")
    writer = records.select(record).write.option("maxRecordsPerFile", records_per_file).option("zlib.compress.level", "BEST_SPEED")
    writer.text(folder, compression="gzip", lineSep=RECORD_END)


def warc_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record starts with {line[:80]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the gzip-compressed WARC files in a folder.

    ``digest`` and ``payload_bytes`` are computed from a response's payload; a revisit has
    them from its record header, and a null ``payload_bytes`` where that does not tell the length.
    ``head`` holds the HTTP headers.
    """
    schema = pa.schema([*[(n, pa.string()) for n in ("record_id", "record_type", "url", "date", "digest", "refers_to")],
                        ("payload_bytes", pa.int64()), ("head", pa.string()), ("payload", pa.binary())])

    def rows(content: bytes) -> Iterator[tuple]:
        with gzip.open(io.BytesIO(content)) as stream:
            for fields, block in warc_records(stream):
                head, payload = http_parts(block)
                kind, size, digest = fields["warc-type"], len(payload), sha1_base32(payload)
                if kind == "revisit":
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    length = fields.get(PAYLOAD_LENGTH.lower())
                    size = None if length is None else int(length)
                yield (fields["warc-record-id"], kind, fields["warc-target-uri"], fields["warc-date"], digest,
                       fields.get("warc-refers-to"), size, head.rstrip(b"\r\n").decode("utf-8", "replace"), payload)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (row for batch in batches for content in batch[0] for row in rows(content.as_py()))
        yield from _in_batches(found, schema, lambda row: len(row[8]) + 500)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(read, "record_id string, record_type string, url string, date string, digest string, "
                                  "refers_to string, payload_bytes long, head string, payload binary")
