"""WARC archives in which each distinct payload is stored once.

:func:`resolve_revisits` decides from record headers alone which records are
responses and which revisit an earlier one: headers are shuffled by payload
digest, and each record is joined to the first record of its digest.
:func:`write_archives` writes the records with fresh headers through Spark's text
sink, whose line separator is the blank lines that end a WARC record, so archives
land on any file system Spark reaches and a lost task is simply run again.
:func:`read_archives` parses them back by their ``Content-Length``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = """record_id long, record_type string, target_uri string, record_date string,
payload_digest string, refers_to long, payload_bytes long, payload binary"""

# Begins the name of a record that has an id.
_NUMBERED = "urn:x-record:"
# Parsed records are handed to Spark in batches of about this many payload bytes.
_BATCH_BYTES = 16 << 20


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column as 32 upper-case base32 characters.

    Five hexadecimal digits hold twenty bits, which are four base32 characters.
    """
    digest = F.sha1(payload)
    letters = []
    for group in range(8):
        bits = F.conv(F.substring(digest, 5 * group + 1, 5), 16, 10).cast("int")
        for shift in (15, 10, 5, 0):
            index = F.shiftright(bits, shift).bitwiseAND(31) + 1
            letters.append(F.substring(F.lit(BASE32_ALPHABET), index, F.lit(1)))
    return F.concat(*letters)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Adds ``payload_digest``, ``payload_bytes``, ``record_type`` and ``refers_to``.

    ``records`` has ``record_id long``, ``target_uri string`` and ``payload binary``;
    other columns are dropped. Of the records with equal payloads the one with the
    smallest id is the response and the others revisit it. A null payload counts as
    empty; records that share the smallest id are all responses; a null id comes after
    all others, so records are responses too where no equal payload has an id; an empty
    table gives an empty table.

    Only ids and digests are grouped, with partial minima before the shuffle. The
    join back is a plain equi-join, which adaptive execution splits when one
    payload makes up much of the crawl.
    """
    payload = F.coalesce(F.col("payload"), F.lit(b""))
    hashed = records.select(
        "record_id", "target_uri", payload.alias("payload"), F.sha1(payload).alias("_sha1")
    )
    first = hashed.groupBy("_sha1").agg(F.min("record_id").alias("_first"))
    is_revisit = ~F.col("record_id").eqNullSafe(F.col("_first"))
    return hashed.join(first, "_sha1", "left").select(
        "record_id",
        "target_uri",
        "payload",
        base32_sha1(F.col("payload")).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(is_revisit, F.col("_first")).alias("refers_to"),
    )


def _record_urn(record_id: Column) -> Column:
    return F.concat(F.lit(_NUMBERED), record_id.cast("string"))


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def write_archives(resolved: DataFrame, path: str, written_at: dt.datetime) -> None:
    """Writes the output of :func:`resolve_revisits` as gzipped WARC 1.1 files.

    A response holds the HTTP header and the payload; a revisit holds only the HTTP
    header, whose ``Content-Length`` still tells the payload's size. White space in
    a target address is percent-encoded, and a record without one is addressed by
    its own id. A record whose id is null is named by a random UUID, which reads back
    as null.
    """
    named = resolved.withColumn(
        "_urn", F.coalesce(_record_urn(F.col("record_id")), F.concat(F.lit("urn:uuid:"), F.expr("uuid()")))
    )
    is_revisit = F.col("record_type") == "revisit"
    address = F.coalesce("target_uri", "_urn")
    for character, code in ((" ", "%20"), ("\t", "%09"), ("\r", "%0D"), ("\n", "%0A")):
        address = F.replace(address, F.lit(character), F.lit(code))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"),
        _field("Content-Length", F.col("payload_bytes").cast("string")),
        F.lit("\r\n"),
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.col("record_type")),
        _field("WARC-Record-ID", F.concat(F.lit("<"), F.col("_urn"), F.lit(">"))),
        _field("WARC-Date", F.lit(written_at.strftime("%Y-%m-%dT%H:%M:%SZ"))),
        _field("WARC-Target-URI", address),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(
            is_revisit,
            F.concat(
                _field("WARC-Refers-To", F.concat(F.lit("<"), _record_urn(F.col("refers_to")), F.lit(">"))),
                _field("WARC-Profile", F.lit(REVISIT_PROFILE)),
            ),
        ).otherwise(""),
        _field("Content-Type", F.lit("application/http;msgtype=response")),
        _field("Content-Length", (F.octet_length(http) + F.octet_length(body)).cast("string")),
        F.lit("\r\n"),
    )
    record = F.concat(F.encode(header, "UTF-8"), F.encode(http, "UTF-8"), body)
    lines = named.select(record.cast("string").alias("value"))
    lines.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def _fields(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def _record_number(uri: str | None) -> int | None:
    urn = (uri or "").strip("<>")
    return int(urn.removeprefix(_NUMBERED)) if urn.startswith(_NUMBERED) else None


def parse_records(pieces: Iterator[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """``(header, block)`` of each record in archives cut at every blank line.

    A payload may hold blank lines too, so blocks are put together again up to the
    length their header states.
    """
    end = RECORD_END.encode()
    header, missing, parts = None, 0, []
    for piece in pieces:
        chunk = piece + end
        while chunk:
            if header is None:
                chunk = chunk.lstrip(b"\r\n")
                if not chunk:
                    break
                header, _, chunk = chunk.partition(end)
                missing, parts = int(_fields(header)["content-length"]), []
            taken = chunk[:missing]
            parts.append(taken)
            missing -= len(taken)
            chunk = chunk[len(taken) :]
            if not missing:
                yield header, b"".join(parts)
                header = None


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [
            ("record_id", pa.int64()),
            ("record_type", pa.string()),
            ("target_uri", pa.string()),
            ("record_date", pa.string()),
            ("payload_digest", pa.string()),
            ("refers_to", pa.int64()),
            ("payload_bytes", pa.int64()),
            ("payload", pa.binary()),
        ]
    )
    rows, held = [], 0
    pieces = (piece.as_py() for batch in batches for piece in batch.column(0))
    for header, block in parse_records(pieces):
        fields = _fields(header)
        http, _, payload = block.partition(RECORD_END.encode())
        revisit = fields["warc-type"] == "revisit"
        rows.append(
            {
                "record_id": _record_number(fields["warc-record-id"]),
                "record_type": fields["warc-type"],
                "target_uri": fields["warc-target-uri"],
                "record_date": fields["warc-date"],
                "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
                "refers_to": _record_number(fields.get("warc-refers-to")),
                "payload_bytes": int(_fields(http)["content-length"]),
                "payload": None if revisit else payload,
            }
        )
        held += len(payload)
        if held > _BATCH_BYTES or len(rows) >= 5000:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
            rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in ``path``; revisits have a null payload.

    A gzipped file is read by one task as a stream, holding a record at a time.
    """
    pieces = spark.read.option("lineSep", RECORD_END).text(path)
    return pieces.select(F.col("value").cast("binary")).mapInArrow(_parse_batches, RECORD_SCHEMA)
