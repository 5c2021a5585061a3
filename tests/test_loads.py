"""Loads that follow each other, fallbacks and studies, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from marketframe import params as P
from marketframe.operators import studies
from marketframe.plans import catalog
from marketframe.plans.download import cached_records, download_market
from marketframe.plans.loads import LoadedTables
from marketframe.plans.store import Workspace, load_entries
from marketframe.schemas import UPDATE_LOG
from marketframe.session import new_workspace
from marketframe.sources import payloads
from marketframe.sources.resultsets import resultset_rows
from tests.conftest import normalize_rows

D = dt.date


@pytest.fixture
def workspace(spark):
    return Workspace(spark, new_workspace(spark, f"loads-{uuid.uuid4().hex}"))


def test_an_element_that_is_no_object_costs_only_itself(spark):
    text = '{"observations": [7, {"date": "2020-01-31", "value": "1.5"}, "x", {"date": "2020-02-29", "value": "1\\n"}]}'
    landed = spark.createDataFrame([(1, "S", P.RUN_TIME, text)], "payload_id long, series_id string, fetched_at timestamp, payload string")
    rows = [tuple(r) for r in payloads.observations_from_json(landed).orderBy("pos").collect()]
    assert rows == [
        (1, 0, "S", None, None),
        (1, 1, "S", D(2020, 1, 31), 1.5),
        (1, 2, "S", None, None),
        (1, 3, "S", D(2020, 2, 29), None),
    ]


def bars(spark, rows):
    frame = spark.createDataFrame(rows, "code string, date date, adj_close double")
    return frame.select("*", *[F.col("adj_close").alias(c) for c in ("open", "high", "low", "close", "volume")])


def test_watchlist_index_multiplies_mean_returns(spark):
    days = [D(2024, 1, 2), D(2024, 1, 3), D(2024, 1, 4)]
    prices = {"a": (10, 12, 9.6), "b": (10, 10, 10), "c": (1, 5, 9), P.BENCHMARK: (100, 110, 99)}
    stored = bars(spark, [(c, d, float(p)) for c, values in prices.items() for d, p in zip(days, values, strict=True)])
    watchlist = spark.createDataFrame([("a", "share"), ("b", "share"), (P.BENCHMARK, "index")], "code string, kind string")
    rows = studies.watchlist_index(stored, watchlist, P.BENCHMARK, 0.5).orderBy("date").collect()
    assert [tuple(r)[1:] for r in rows] == [
        pytest.approx((2, 0.1, 1.1, 0.1, 1.1)),
        pytest.approx((2, -0.1, 0.99, -0.1, 0.99)),
    ]


def test_inversions_and_the_unemployment_after_them(spark):
    spreads = {D(2019, 7, 31): 0.1, D(2019, 8, 31): -0.2, D(2019, 9, 30): -0.4, D(2019, 10, 31): 0.0, D(2021, 3, 31): -1.0}
    rows = [(d, s, v) for d, spread in spreads.items() for s, v in (("L", 1 + spread), ("S", 1.0))]
    rows += [(D(2019, 8, 31), "U", 4.0), (D(2020, 1, 31), "U", 99.0), (D(2020, 2, 29), "U", 5.0), (D(2021, 2, 28), "U", 7.0), (D(2021, 3, 1), "U", 99.0)]
    macro = spark.createDataFrame(rows, "date date, series_id string, value double")
    first, second = studies.curve_inversions(macro, "L", "S", "U").orderBy("start_date").collect()
    assert tuple(first)[:3] == (D(2019, 8, 31), D(2019, 9, 30), 2)
    assert tuple(first)[3:] == pytest.approx((-0.4, 4.0, 7.0, 3.0))
    assert tuple(second)[4:] == (None, None, None)


def test_industries_by_rate_cycle_and_restated_values(spark):
    days = [D(2024, 1, 30), D(2024, 1, 31), D(2024, 2, 1)]
    stored = bars(spark, [("a", d, p) for d, p in zip(days, (10.0, 11.0, 11.0), strict=True)])
    info = spark.createDataFrame([("a", "J66　X ")], "code string, industry string")
    macro = spark.createDataFrame(
        [(D(2023, 12, 31), "R", 5.0), (D(2024, 1, 31), "R", 5.5), (D(2024, 2, 29), "R", None)],
        "date date, series_id string, value double",
    )
    rows = studies.industry_rate_cycles(stored, info, macro, P.BENCHMARK, "R").collect()
    assert sorted((r[0], r[1], round(r[2], 9), r[4], r[5]) for r in rows) == [("J66X", "flat", 0.0, 1, 1), ("J66X", "hike", 0.1, 1, 1)]

    reloaded = stored.withColumn("close", F.when(F.col("date") == days[1], 12.0).otherwise(F.col("close")))
    reloaded = reloaded.withColumn("volume", F.when(F.col("date") != days[0], F.col("volume")))
    changes = studies.restated_values(stored, reloaded, "stock_price", "code", ["close", "volume"]).collect()
    assert sorted(map(str, ((r.date, r.field, r.stored, r.reloaded) for r in changes))) == sorted(
        map(str, [(days[1], "close", 11.0, 12.0), (days[0], "volume", 10.0, None)])
    )


def test_merged_loads_are_few_files_and_the_same_rows(spark, monkeypatch):
    ws = Workspace(spark, new_workspace(spark, "merge"))
    day = D(2024, 1, 1)
    seed = bars(spark, [("a", day, 1.0), ("b", day, 2.0)])
    log = spark.createDataFrame([], UPDATE_LOG)
    loads = LoadedTables(ws, {"stock_price": seed, "update_log": log})

    def add(count):
        for _ in range(count):
            rows = bars(spark, [("a", day + dt.timedelta(loads.last + 1), float(loads.last))]).coalesce(1)
            ws.write(loads.part("stock_price"), rows)
            loads.commit(load_entries(spark, [("stock_price", rows, "x")]), P.RUN_TIME)

    def rows():
        return normalize_rows(LoadedTables(ws, {}).grown("stock_price").collect())

    add(12)
    before, old_read = rows(), loads.grown("stock_price")
    assert len(before) == 14 and len(old_read.inputFiles()) >= 13
    with monkeypatch.context() as patched, pytest.raises(OSError, match="lost"):
        write = Workspace.write
        patched.setattr(Workspace, "write", lambda self, name, df: write(self, name, df) if "_merges" not in name else lose())
        loads.merge("stock_price", ["code", "date"])
    assert rows() == before
    for _ in range(2):
        LoadedTables(ws, {}).merge("stock_price", ["code", "date"])
        assert rows() == before == normalize_rows(old_read.collect())
        assert len(loads.grown("stock_price").inputFiles()) == 1
    add(2)
    assert len(rows()) == 16
    loads.merge("stock_price", ["code", "date"])
    assert len(rows()) == 16 and len(loads.grown("stock_price").inputFiles()) == 1


def lose():
    raise OSError("lost")


def made_up_answers(spark):
    """Answers made up for the test: reordered and unknown fields, a broken one, a repeated one."""
    bars = ["date", "code", "close"]
    rows = [
        (1, 1, P.BENCHMARK, "k_data", 1, "10002007", ["date"], [["2024-01-02"]]),
        (2, 1, P.BENCHMARK, "k_data", 2, "0", bars, [["2024-01-02", P.BENCHMARK, "5"]]),
        (3, 1, "a", "k_data", 1, "0", bars[::-1], [["7", "a", "2024-01-02"], ["", "a"]]),
        (4, 1, "a", "basic", 1, "0", ["code", "code_name", "grade"], [["a", "First", "x"], ["a", "Second", "y"]]),
        (5, 1, "a", "basic", 2, "0", ["code", "code_name"], [["a", "Resent"]]),
        (6, 1, "a", "industry", 1, "0", ["industry", "code"], []),
        (7, 1, "b", "industry", 1, "1", [], []),
        (8, 2, "a", "k_data", 1, "0", bars, [["2024-01-03", "a", "8"]]),
        (9, 2, "a", "industry", 1, "0", ["industry", "code"], [["J66", "a"]]),
    ]
    schema = (
        "result_id long, run_id long, code string, request string, attempt int, error_code string, "
        "fields array<string>, rows array<array<string>>"
    )
    return spark.createDataFrame(rows, schema)


def test_vendor_answers_become_rows_by_field_name(spark):
    rows = resultset_rows(made_up_answers(spark)).orderBy("result_id", "pos").collect()
    got = [(r.result_id, r.pos, r.counts, r.date, r.close, r.code_name, r.industry, r.other_fields) for r in rows]
    assert got == [
        (2, 0, True, "2024-01-02", "5", None, None, None),
        (3, 0, True, "2024-01-02", "7", None, None, None),
        (3, 1, True, None, "", None, None, None),
        (4, 0, True, None, None, "First", None, {"grade": "x"}),
        (4, 1, True, None, None, "Second", None, {"grade": "y"}),
        (5, 0, False, None, None, "Resent", None, None),
        (8, 0, True, "2024-01-03", "8", None, None, None),
        (9, 0, True, None, None, None, "J66", None),
    ]


def test_download_writes_files_that_a_first_load_reads(spark):
    attempts = spark.createDataFrame(
        [(1, "a", "k_data", 1, "0", "success", 2)],
        "run_id long, code string, request string, attempt int, error_code string, error_msg string, n_rows long",
    )
    cache = new_workspace(spark, "download")
    for _ in range(2):
        download_market(made_up_answers(spark), attempts, P.BENCHMARK, cache)
        rows = cached_records(spark, cache).orderBy("file", "pos").collect()
        # The second run has no bars of the benchmark, so it failed.
        assert [(r.file, r.pos, r.code, r.close or r.code_name or r.rows, r.industry) for r in rows] == [
            ("download_log", 0, "a", "2", None),
            ("index_bars", 0, P.BENCHMARK, "5", None),
            ("instrument_info", 0, "a", "First", "J66"),
            ("instrument_info", 1, "b", None, None),
            ("share_bars", 0, "a", "7", None),
            ("share_bars", 1, "a", None, None),
        ]
