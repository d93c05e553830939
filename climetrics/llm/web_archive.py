"""WARC archives in which equal payloads are stored once.

Captures are grouped by the SHA-256 digest of their payload.  The first capture
of a digest is written as a response record with the payload, later ones as
revisit records that refer to it (WARC 1.1, ISO 28500:2017).  Archives are
gzip files of concatenated records, written by Spark's text writer to any file
system that Spark can reach: each row is one record, and the row separator is
the pair of line ends that closes a record.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.llm.storage import stored

# Shorter payloads cost less than a revisit record's reference.
LEAST_SHARED_BYTES = 100
ARCHIVE_RECORDS = 2_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n"
_ARCHIVE_DATE = "2000-01-01T00:00:00Z"


def with_revisits(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """``page_id``, ``url``, ``payload``, its size and digest, and the page it repeats, if any.

    Of the pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest ``page_id`` keeps its payload and the others refer to it.
    """
    payload = F.coalesce("html", F.lit(""))
    captures = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2(F.col("payload").cast("binary"), 256).alias("payload_digest")
    )
    headers = captures.where(F.col("payload_bytes") >= least_bytes).select("page_id", "payload_digest")
    groups = headers.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    repeated = stored(groups.where("n > 1").drop("n"))
    again = headers.join(repeated, "payload_digest").where("page_id <> refers_to").select(F.col("page_id").alias("again_id"), "refers_to")
    return captures.join(again, F.col("page_id") == F.col("again_id"), "left").drop("again_id")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field that is null is left out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_END)), F.lit("")) for name, value in fields))


def warc_records(captures: DataFrame, date: str = _ARCHIVE_DATE) -> DataFrame:
    """One text per capture: its WARC record without the closing line ends."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}"),
        _lines(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("payload_bytes"))),
        F.lit(_END),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    # White space and control characters would end the header line.
    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7f]", "%20")
    header = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        _lines(
            ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            ("WARC-Record-ID", _record_id(F.col("page_id"))),
            ("WARC-Date", F.lit(date)),
            ("WARC-Target-URI", url),
            ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
            ("WARC-Refers-To", _record_id(F.col("refers_to"))),
            ("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
            ("Content-Type", F.lit("application/http;msgtype=response")),
            ("Content-Length", F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))),
        ),
        F.lit(_END),
    )
    return captures.select(F.concat(header, block).alias("value"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_SHARED_BYTES, records: int = ARCHIVE_RECORDS) -> None:
    """Writes one WARC record per page into new archive files under ``folder``.

    ``pages`` needs ``page_id`` (unique, never null), ``url`` and ``html``; other
    columns are ignored.  A null payload is stored as an empty one.  ``records`` bounds
    the records of one file.  An empty table gives a folder without records.
    """
    rows = warc_records(with_revisits(pages, least_bytes))
    rows.write.option("compression", "gzip").option("lineSep", _END + _END).option("maxRecordsPerFile", records).text(folder)


_FIELD = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)\r\n")


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record, by its stated length."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at) + 4
        if not data.startswith(b"WARC/", at):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {name.decode().lower(): value.decode() for name, value in _FIELD.findall(data, at, end)}
        size = int(fields["content-length"])
        yield fields, data[end : end + size]
        at = end + size + 4


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.string())]
    )

    def page(record_id: str | None) -> int | None:
        return int(record_id.removeprefix("<urn:page:").rstrip(">")) if record_id else None

    for batch in batches:
        for content in batch.column(0):
            rows = []
            for fields, block in parse_records(gzip.decompress(content.as_buffer())):
                payload = block[block.index(b"\r\n\r\n") + 4 :].decode()
                rows.append(
                    {
                        "page_id": page(fields["warc-record-id"]), "url": fields["warc-target-uri"], "record_type": fields["warc-type"],
                        "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:"), "refers_to": page(fields.get("warc-refers-to")),
                        "payload": None if fields["warc-type"] == "revisit" else payload,
                    }
                )
                if len(rows) == 500:
                    yield pa.RecordBatch.from_pylist(rows, kind)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, kind)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives in ``folder``, one row each, revisits without payload."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return files.mapInArrow(_read, "page_id long, url string, record_type string, payload_digest string, refers_to long, payload string")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """The records with the size and digest of each full payload, found through the reference of a revisit.

    The digest and size are taken from the stored payloads, not from the headers.
    """
    stored_payloads = stored(
        records.where("record_type = 'response'").select(
            F.col("page_id").alias("held_by"), F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha2(F.col("payload").cast("binary"), 256).alias("payload_digest"),
        )
    )
    headers = records.select("page_id", "url", "record_type", "refers_to")
    return headers.join(stored_payloads, F.coalesce("refers_to", "page_id") == F.col("held_by"), "left").drop("held_by")
