"""Archives written and read back, on made-up payloads."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib

from marketframe.llm import archives
from marketframe.session import new_workspace

PAYLOADS = [
    None,
    b"",
    b"<p>one</p>",
    b"ends in a break\r\n",
    b"blank\r\n\r\nlines\r\n\r\n\r\n\r\n",
    b"\r\n\r\nleads",
    b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n",
    b"carriage\r",
    bytes(range(256)),
    "Größe 東京".encode(),
    b"long " * 50_000,
    b"<p>one</p>",
    b"",
]
SCHEMA = "record_id long, target_uri string, payload binary, payload_digest string"


def test_archives_restore_every_record(spark):
    rows = [(90 - i, None if i % 3 else f"http://x.test/a b\r\n{i}", p, "unused") for i, p in enumerate(PAYLOADS)]
    records = spark.createDataFrame(rows, SCHEMA)
    path = new_workspace(spark, "archives")
    archives.write_archives(archives.resolve_revisits(records), path, dt.datetime(2025, 1, 2))
    found = {r.record_id: r for r in archives.read_archives(spark, path).collect()}
    assert len(found) == len(rows)
    for number, address, payload, _ in rows:
        payload = payload or b""
        first = min(n for n, _, p, _ in rows if (p or b"") == payload)
        row = found[number]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.record_type == ("response" if number == first else "revisit")
        assert row.refers_to == (None if number == first else first)
        assert (row.payload is None) == (number != first)
        assert row.payload is None or bytes(row.payload) == payload
        assert row.record_date == "2025-01-02T00:00:00Z"
        assert address is None or row.target_uri == f"http://x.test/a%20b%0D%0A{90 - number}"


def test_records_without_an_id_are_kept(spark):
    rows = [(None, None, b"a", None), (None, "http://x.test/", b"b", None), (None, None, b"b", None), (5, None, b"a", None)]
    path = new_workspace(spark, "archives")
    resolved = archives.resolve_revisits(spark.createDataFrame(rows, SCHEMA))
    archives.write_archives(resolved, path, dt.datetime(2025, 1, 2))
    found = archives.read_archives(spark, path).collect()
    kinds = [(r.record_id, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in found]
    assert sorted(kinds, key=str) == [
        (5, "response", None, b"a"),
        (None, "response", None, b"b"),
        (None, "response", None, b"b"),
        (None, "revisit", 5, None),
    ]
    assert len({r.target_uri for r in found}) == 4


def test_empty_table_and_repeated_ids(spark):
    records = spark.createDataFrame([(1, None, b"a", None), (1, None, b"a", None)], SCHEMA)
    kinds = [r.record_type for r in archives.resolve_revisits(records).collect()]
    assert kinds == ["response", "response"]
    assert archives.resolve_revisits(records.limit(0)).count() == 0
