"""Sources: encoded CSV folders, payload quarantine, caches and the CSV sink."""

from __future__ import annotations

import csv
import io
import os
import tempfile

import pytest

from marketframe.operators.timeseries import unpivot_long
from marketframe.sources import csv_cache, encodings, payloads

COLUMNS = ["code", "code_name", "industry"]
# Instrument names and industries below are made up for the test.
ROWS = [
    ["sh.000001", "示例银行", "J66货币金融服务"],
    ["sz.000002", " 样本 能源 ", ""],
    ["sh.000003", "", "C39电子设备与元件制造"],
]


def _write(path, columns, rows, encoding):
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\n")
    writer.writerow(columns)
    writer.writerows(rows)
    with open(path, "wb") as fh:
        fh.write(buf.getvalue().encode(encoding))


def test_c8_each_file_is_read_in_its_own_encoding(spark):
    root = tempfile.mkdtemp(prefix="encoded-")
    _write(os.path.join(root, "a.csv"), COLUMNS, ROWS, "utf-8")
    _write(os.path.join(root, "b.csv"), COLUMNS, ROWS, "utf-8-sig")
    _write(os.path.join(root, "c.csv"), COLUMNS[::-1], [r[::-1] for r in ROWS], "gbk")
    out = encodings.read_encoded_csvs(spark, root, COLUMNS).collect()
    by_encoding = {}
    for r in out:
        by_encoding.setdefault(r["encoding"], []).append((r["code"], r["code_name"], r["industry"]))
    assert set(by_encoding) == {"utf-8", "utf-8-sig", "gbk"}
    expected = sorted(tuple(None if v == "" else v for v in row) for row in ROWS)
    for rows in by_encoding.values():
        assert sorted(rows) == expected
    assert all("\ufeff" not in (r[c] or "") for r in out for c in COLUMNS)
    with pytest.raises(ValueError, match="market_cap"):
        encodings.read_encoded_csvs(spark, root, [*COLUMNS, "market_cap"])


def test_encodings_of_files_and_the_order_of_their_lines(spark):
    root = tempfile.mkdtemp(prefix="encoded +-")
    # Texts made up for the test: one that only GB18030 holds, and one in Latin-1.
    for name, text, encoding in (("a", "\U00020000", "gb18030"), ("b", "\xff\xff", "latin-1")):
        _write(os.path.join(root, f"{name}.csv"), ["n", "text"], [[i, text] for i in range(50)], encoding)
    out = encodings.read_encoded_csvs(spark, root, ["n", "text"])
    assert {tuple(r) for r in out.select("encoding", "text").distinct().collect()} == {
        ("gb18030", "\U00020000"), ("latin-1", "\xff\xff")
    }
    assert [int(r["n"]) for r in out.orderBy("line").collect()] == [*range(50), *range(50)]


def test_payloads_without_observations_are_set_aside(spark):
    rows = [
        (1, 1, "A", "2020-01-01", '{"observations": [{"date": "2020-01-02", "value": "1.5"}, '
         '{"date": "2020-01-03", "value": "."}, {"date": "bad", "value": "2"}]}'),
        (2, 1, "B", "2020-01-01", '{"observations": []}'),
        (3, 1, "C", "2020-01-01", '{"error_code": 400, "error_message": "Bad Request"}'),
        (4, 1, "D", "2020-01-01", "not json"),
        (5, 1, "E", "2020-01-01", '{"observations": [{"date": "2020-01-02", "value": "3"}]} trailing'),
        (6, 1, "F", "2020-01-01", '{"observations": []}, {"observations": []}'),
    ]
    df = spark.createDataFrame(
        [(a, b, c, d, None, e) for a, b, c, d, e in rows],
        "payload_id long, run_id long, series_id string, requested_start string, "
        "fetched_at timestamp, payload string",
    )
    obs = payloads.observations_from_json(df).orderBy("payload_id", "pos").collect()
    assert [(r["payload_id"], r["pos"], r["value"]) for r in obs] == [(1, 0, 1.5), (1, 1, None), (1, 2, 2.0)]
    assert obs[2]["date"] is None
    rejected = sorted(r["payload_id"] for r in payloads.rejected_payloads(df).collect())
    assert rejected == [3, 4, 5, 6]


def test_csv_cache_keeps_texts_exactly(spark):
    # Texts made up for the test.
    texts = [None, "", " ", '"', '""', "a,b", "a\nb", "a\r\nb", "\n", "\\", 'end\\"', "null", "Größe"]
    schema = "n int, code string, price double"
    table = spark.createDataFrame([(i, t, None if i % 2 else 0.1) for i, t in enumerate(texts)], schema)
    path = tempfile.mkdtemp(prefix="csv-cache-")
    csv_cache.write_csv(table, path)
    read = csv_cache.read_csv_typed(spark, path, table.schema)
    assert [tuple(r) for r in read.orderBy("n").collect()] == [tuple(r) for r in table.orderBy("n").collect()]


def test_macro_cache_needs_a_date_column_and_may_be_absent(spark):
    root = tempfile.mkdtemp(prefix="macro-cache-")
    _write(os.path.join(root, "no_date.csv"), ["when", "X"], [["2020-01-31", "1"]], "utf-8")
    with pytest.raises(ValueError):
        csv_cache.read_macro_cache(spark, os.path.join(root, "no_date.csv"))
    assert csv_cache.read_macro_cache(spark, os.path.join(root, "absent.csv")).count() == 0
    _write(os.path.join(root, "wide.csv"), ["X", "date", "Y"],
           [["1.0E-4", "2020-01-31", ""], ["", "2020-02-29", "3"]], "utf-8")
    got = sorted(map(tuple, csv_cache.read_macro_cache(spark, os.path.join(root, "wide.csv")).collect()))
    assert [(d.isoformat(), s, v) for d, s, v in got] == [
        ("2020-01-31", "X", 0.0001),
        ("2020-02-29", "Y", 3.0),
    ]


def test_unpivot_of_a_panel_without_series_is_empty(spark):
    wide = spark.createDataFrame([("2020-01-31",)], "date string")
    assert unpivot_long(wide, "date").count() == 0


def test_series_names_may_hold_dots_or_differ_in_case(spark):
    root = tempfile.mkdtemp(prefix="macro-cache-")
    _write(os.path.join(root, "wide.csv"), ["date", "A.B", "gdp", "Gdp2"], [["2020-01-31", "1", "2", "3"]], "utf-8")
    read = csv_cache.read_macro_cache(spark, os.path.join(root, "wide.csv"))
    assert {r["series_id"]: r["value"] for r in read.collect()} == {"A.B": 1.0, "gdp": 2.0, "Gdp2": 3.0}
    wide = spark.createDataFrame([("2020-01-31", 1.0, None, 3.0)], "date string, x double, X double, `x.y` double")
    assert {tuple(r)[1:] for r in unpivot_long(wide).collect()} == {("x", 1.0), ("x.y", 3.0)}
