"""Converting legacy ARC archives of web pages to WARC archives, and reading those.

An ARC file opens with a record that names its version and the fields of every
later header line; each record's length is declared at the end of its line.
The converter gives each record what WARC asks for and ARC lacks: an
identifier, an ISO timestamp, a type, and a payload digest. Records that repeat
another one's payload become revisits, which hold only the HTTP header.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.shipping import ship_by_value

#: Bytes of records handed on together.
BATCH_BYTES = 1 << 22
#: Payloads from this size on are stored once.
REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARC_FIELDS = {"url": "URL", "ip": "IP-address", "date": "Archive-date", "mime": "Content-type"}
ARC_SCHEMA = pa.schema([
    *((name, pa.string()) for name in ARC_FIELDS), ("record_id", pa.string()), ("http", pa.binary()), ("payload", pa.binary()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
])
WARC_SCHEMA = pa.schema([("headers", pa.map_(pa.string(), pa.string())), ("http", pa.string()), ("payload", pa.binary())])


def batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in Arrow batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row["payload"] or b"")
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def opened(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's header, with its blank line, and its payload; a block without a header is all payload."""
    end = block.find(b"\r\n\r\n") if block.startswith(b"HTTP/") else -1
    return (block[:end + 4], block[end + 4:]) if end >= 0 else (b"", block)


def parse_arc(content: bytes) -> Iterator[dict]:
    """The records of one ARC file of version 1 or 2, plain or gzipped."""
    file = opened(content)
    name = hashlib.md5(content).hexdigest()
    line = file.readline()
    if not line.startswith(b"filedesc://"):
        raise ValueError("an ARC file begins with its description")
    described = file.read(int(line.split()[-1])).decode().split("\n")
    version, fields = described[0].split(" ")[0], described[1].split(" ")
    if version not in ("1", "2") or fields[-1] != "Archive-length":
        raise ValueError(f"unknown ARC version or fields: {described[:2]}")
    at = 0
    for line in file:
        if not line.strip():
            continue
        # only the first field, the address, may hold spaces
        values = dict(zip(fields, line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)))
        block = file.read(int(values["Archive-length"]))
        if len(block) < int(values["Archive-length"]):
            raise ValueError(f"the archive ends inside the record of {values['URL']}")
        http, payload = split_http(block)
        digits = hashlib.md5(f"{name} {at}".encode()).hexdigest()
        yield {
            **{ours: values[theirs] for ours, theirs in ARC_FIELDS.items()},
            "record_id": f"<urn:uuid:{digits[:8]}-{digits[8:12]}-{digits[12:16]}-{digits[16:20]}-{digits[20:]}>",
            "http": http, "payload": payload, "payload_digest": hashlib.sha1(payload).hexdigest(), "payload_bytes": len(payload),
        }
        at += 1


def arc_records(archives: DataFrame) -> DataFrame:
    """The records of ARC files, given as rows with their ``content`` (as the ``binaryFile`` source reads them).

    Identifiers follow from an archive's content and a record's place in it,
    so a repeated task gives the same ones. NULL contents hold no records.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents = (value.as_py() for part in parts for value in part.column(0) if value.is_valid)
        yield from batches((row for content in contents for row in parse_arc(content)), ARC_SCHEMA)

    schema = "url string, ip string, date string, mime string, record_id string, http binary, payload binary, payload_digest string, payload_bytes long"
    return archives.select("content").mapInArrow(run, schema)


def write_warc(records: DataFrame, folder: str, rank: Column) -> None:
    """Write ARC records as gzipped WARC files.

    Of records with equal payloads of REVISIT_BYTES or more, the one with the
    highest ``rank`` is the response that the others refer to.
    """
    ranked = records.withColumn("__rank", rank)
    large = ranked.where(F.col("payload_bytes") >= REVISIT_BYTES)
    first = large.groupBy("payload_digest").agg(F.max_by("record_id", "__rank").alias("first"), F.count("*").alias("copies"))
    linked = ranked.join(first.where("copies > 1").drop("copies"), "payload_digest", "left")
    revisits = (F.col("payload_bytes") >= REVISIT_BYTES) & (F.col("first") != F.col("record_id"))
    revisits = F.coalesce(revisits, F.lit(False))
    block = F.when(revisits, F.col("http")).otherwise(F.concat("http", "payload"))

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    stamp = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.col("record_id")), line("WARC-Date", stamp), line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("X-Payload-Length", F.col("payload_bytes").cast("string")),
        F.when(revisits, F.concat(line("WARC-Refers-To", F.col("first")), line("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"),
    )
    # the text sink ends each value with a line feed, the last byte of a record's end
    record = F.concat(header.cast("binary"), block, F.lit("\r\n\r").cast("binary")).cast("string")
    linked.select(record.alias("value")).write.option("compression", "gzip").text(folder)


def parse_warc(content: bytes) -> Iterator[dict]:
    """The records of one WARC file, by their declared lengths."""
    file = opened(content)
    for line in file:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record begins with {line[:40]!r}")
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name] = value.strip()
        http, payload = split_http(file.read(int(headers["Content-Length"])))
        yield {"headers": list(headers.items()), "http": http.decode("latin-1"), "payload": payload}


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all WARC files in a folder: ``headers`` (a map), ``http`` (the HTTP header) and ``payload``."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents = (value.as_py() for part in parts for value in part.column(0))
        yield from batches((row for content in contents for row in parse_warc(content)), WARC_SCHEMA)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(run, "headers map<string,string>, http string, payload binary")


ship_by_value(__name__)
