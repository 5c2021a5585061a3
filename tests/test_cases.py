"""Hand-worked cases: small inputs built here, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from marketframe.functions.coerce import parse_date, parse_number
from marketframe.operators import incremental, normalize, quality, regimes, returns, timeseries
from marketframe.schemas import MACRO_DATA, STOCK_PRICE

D = dt.date
BENCH = "IDX"


def bars(spark, rows):
    """Price rows ``(code, date, open, high, low, close, volume)``; adj_close = close."""
    full = [(c, d, o, h, lo, cl, v, cl) for c, d, o, h, lo, cl, v in rows]
    return spark.createDataFrame(full, STOCK_PRICE)


def observations(spark, rows):
    """Observation rows ``(series_id, date, value)`` of one payload, in order."""
    stamp = dt.datetime(2021, 1, 1)
    data = [(1, i, s, stamp, d, v) for i, (s, d, v) in enumerate(rows)]
    return spark.createDataFrame(
        data, "payload_id long, pos int, series_id string, fetched_at timestamp, date date, value double"
    )


def test_parsers_accept_only_whole_layouts(spark):
    df = spark.createDataFrame(
        [("2021-02-28",), ("2021/02/28",), ("20210228",), ("2021-02-30",), ("0000-00-00",),
         ("",), (None,), ("2021-2-28",), (" 2021-02-28",), ("n/a",), ("0000-01-01",),
         ("00000101",)],
        "t string",
    )
    got = [r[0] for r in df.select(parse_date("t")).collect()]
    assert got == [D(2021, 2, 28)] * 3 + [None] * 9
    nums = spark.createDataFrame(
        [("1.5",), ("-2",), (".5",), ("1e3",), ("",), ("--",), ("NaN",), ("N/A",), ("null",),
         ("1e400",), (" 1",), (None,)],
        "t string",
    )
    got = [r[0] for r in nums.select(parse_number("t")).collect()]
    assert got == [1.5, -2.0, 0.5, 1000.0] + [None] * 8


def test_c1_month_end_resample_and_panel_fill(spark):
    obs = observations(
        spark,
        [
            ("A", D(2020, 1, 15), 1.0),
            ("A", D(2020, 1, 31), None),
            ("A", D(2020, 6, 10), 6.0),
            ("B", D(2020, 1, 31), 10.0),
            ("B", D(2020, 2, 28), 20.0),
            ("C", D(2020, 10, 5), 7.0),
        ],
    )
    resampled = timeseries.month_end_resample(timeseries.usable_observations(obs))
    a = {r["date"]: r["value"] for r in resampled.where("series_id = 'A'").collect()}
    assert a == {
        D(2020, 1, 31): 1.0,
        D(2020, 2, 29): None,
        D(2020, 3, 31): None,
        D(2020, 4, 30): None,
        D(2020, 5, 31): None,
        D(2020, 6, 30): 6.0,
    }
    panel = timeseries.monthly_panel(resampled, 2)
    got = {(r["series_id"], r["date"]): (r["raw_value"], r["clean_value"]) for r in panel.collect()}
    assert got == {
        ("A", D(2020, 1, 31)): (1.0, 1.0),
        ("A", D(2020, 2, 29)): (None, 1.0),
        ("A", D(2020, 3, 31)): (None, 1.0),
        ("A", D(2020, 6, 30)): (6.0, 6.0),
        ("A", D(2020, 10, 31)): (None, 6.0),
        ("B", D(2020, 1, 31)): (10.0, 10.0),
        ("B", D(2020, 2, 29)): (20.0, 20.0),
        ("B", D(2020, 3, 31)): (None, 20.0),
        ("B", D(2020, 4, 30)): (None, 20.0),
        ("C", D(2020, 10, 31)): (7.0, 7.0),
    }


def test_bounded_fill_never_reaches_past_its_limit(spark):
    rows = [("S", D(2020, m, 1), 5.0 if m == 1 else None) for m in range(1, 7)]
    df = spark.createDataFrame(rows, "series_id string, date date, value double")
    filled = [r["value"] for r in timeseries.bounded_forward_fill(df, 2).orderBy("date").collect()]
    assert filled == [5.0, 5.0, 5.0, None, None, None]


def test_c2_regimes_average_run_means(spark):
    months = [D(2020, m, 28) for m in range(1, 7)]
    rates = [1.0, 2.0, 3.0, 3.0, 2.0, 3.0]
    fx = [100.0, 110.0, 121.0, 121.0, 108.9, 141.57]
    rows = [(d, "FEDFUNDS", r) for d, r in zip(months, rates)] + [
        (d, "DEXCHUS", x) for d, x in zip(months, fx)
    ]
    macro = spark.createDataFrame(rows, MACRO_DATA)
    detail, runs, summary = regimes.regime_analysis(macro, "FEDFUNDS", "DEXCHUS")
    ordered = detail.orderBy("date").collect()
    assert [r["cycle_type"] for r in ordered] == ["flat", "hike", "hike", "flat", "cut", "hike"]
    assert [r["group_key"] for r in ordered] == [1, 2, 2, 3, 4, 5]
    means = {r["cycle_type"]: r["avg_fx_change"] for r in summary.collect()}
    assert means == pytest.approx({"cut": -0.1, "hike": 0.2})
    assert runs.count() == 3


def day(n: int) -> dt.date:
    return D(2020, 3, n)


def _c3_bars(spark):
    index = [(BENCH, day(n), 10.0, 11.0, 9.0, 10.0, 1e6) for n in range(1, 11)]
    share = [
        ("S", day(1), 99.0, 101.0, 98.0, 100.0, 10.0),
        ("S", day(2), 99.0, 121.0, 98.0, 120.0, 10.0),
        ("S", day(3), 180.0, 180.0, 180.0, 180.0, 10.0),
        ("S", day(5), 99.0, 101.0, 88.0, 90.0, 10.0),
        ("S", day(6), 1.0, 2.0, 0.0, 0.0, 0.0),
        ("S", day(7), 49.0, 51.0, 48.0, 50.0, None),
        ("S", day(8), 49.0, 51.0, 48.0, 50.0, 10.0),
    ]
    return bars(spark, index + share)


def test_c3_quality_checks(spark):
    b = _c3_bars(spark)
    anomalies = {r["date"].day: r["issue_value"] for r in quality.price_anomalies(b, BENCH, 0.2).collect()}
    assert anomalies == pytest.approx({5: -0.5, 6: -1.0})
    zero = {r["date"].day: r["issue_value"] for r in quality.zero_volume(b, BENCH).collect()}
    assert zero == {6: 0.0, 7: None}
    missing = [r["date"].day for r in quality.missing_days(b, BENCH).collect()]
    assert missing == [4]


def test_c3_unknown_prices_can_hide_a_one_price_bar(spark):
    rows = [
        (BENCH, D(2020, 3, 1), 1.0, 1.0, 1.0, 1.0, 1.0),
        ("S", D(2020, 3, 1), 10.0, 10.0, 10.0, 10.0, 1.0),
        ("S", D(2020, 3, 2), None, 20.0, 20.0, 20.0, 1.0),
        ("S", D(2020, 3, 3), 30.0, 31.0, 29.0, 30.0, 1.0),
    ]
    flagged = [r["date"].day for r in quality.price_anomalies(bars(spark, rows), BENCH, 0.2).collect()]
    assert flagged == [3]


def test_c4_returns_volatility_and_excess(spark):
    b = bars(
        spark,
        [
            ("S", D(2019, 12, 31), 80.0, 80.0, 80.0, 80.0, 1.0),
            ("S", D(2020, 1, 2), 100.0, 100.0, 100.0, 100.0, 1.0),
            ("S", D(2020, 1, 3), 75.0, 75.0, 75.0, 75.0, 1.0),
            ("S", D(2020, 12, 31), 150.0, 150.0, 150.0, 150.0, 1.0),
            (BENCH, D(2020, 1, 2), 1000.0, 1000.0, 1000.0, 1000.0, 1.0),
            (BENCH, D(2020, 12, 31), 1100.0, 1100.0, 1100.0, 1100.0, 1.0),
        ],
    )
    vol = {r["ym"]: (r["avg_daily_return"], r["volatility"])
           for r in returns.monthly_return_volatility(b, BENCH).collect()}
    assert vol == {"2020-01": pytest.approx((0.0, 0.25)), "2020-12": pytest.approx((1.0, 0.0))}
    info = spark.createDataFrame([Row(code="S", name="Share")])
    excess = {r["year"]: (r["annual_return"], r["hs300_return"], r["excess_return"], r["name"])
              for r in returns.annual_excess_returns(b, info, BENCH).collect()}
    assert excess["2019"] == (0.0, None, None, "Share")
    assert excess["2020"][:3] == pytest.approx((0.5, 0.1, 0.4))


def test_daily_return_crosses_month_buckets_and_nulls(spark):
    rows = [("S", D(2020, m, 15), 1.0, 1.0, 1.0, c, 1.0)
            for m, c in [(1, 10.0), (2, 11.0), (4, None), (5, 5.0), (9, 0.0), (10, 3.0)]]
    got = {r["date"].month: r["ret"] for r in returns.daily_returns(bars(spark, rows), BENCH).collect()}
    assert got == {1: None, 2: pytest.approx(0.1), 4: None, 5: None, 9: -1.0, 10: None}


def test_c5_normalisation_keeps_the_last_landed_row(spark):
    feed = spark.createDataFrame(
        [
            (0, 1, "api", "2020-01-02", "A", "1", "1", "1", "10", "5"),
            (1, 1, "api", "2020-01-02", "A", "1", "1", "1", "11", "5"),
            (2, 1, "api", "junk", "A", "1", "1", "1", "12", "5"),
            (3, 1, "api", "2020-01-03", None, "1", "1", "1", "13", "5"),
            (4, 1, "api", "2020-01-03", "A", "1", "1", "1", "junk", "5"),
        ],
        "seq long, run_id long, origin string, date string, code string, "
        "open string, high string, low string, close string, volume string",
    )
    got = {(r["code"], r["date"]): r["close"] for r in normalize.normalize_prices(feed).collect()}
    assert got == {("A", D(2020, 1, 2)): 11.0, ("A", D(2020, 1, 3)): None}
    reasons = {r["seq"]: r["reason"] for r in normalize.rejected_bars(feed).collect()}
    assert reasons == {2: "date", 3: "code"}

    records = spark.createDataFrame(
        [(0, 1, "api", "A", "one", None, None, None), (1, 1, "api", "A", "two", None, None, None),
         (2, 1, "api", "Z", "three", None, None, None)],
        "seq long, run_id long, origin string, code string, code_name string, ipoDate string, "
        "industry string, latest_total_market_value string",
    )
    watch = spark.createDataFrame(
        [("A", "share", D(2020, 1, 1)), ("B", "share", D(2020, 1, 1))],
        "code string, kind string, added_on date",
    )
    names = {r["code"]: r["name"] for r in normalize.normalize_instruments(records, watch).collect()}
    assert names == {"A": "one", "B": None}


def _c6(spark):
    stored = bars(
        spark,
        [("A", D(2020, 1, 1), 1.0, 1.0, 1.0, 10.0, 1.0), ("A", D(2020, 1, 3), 1.0, 1.0, 1.0, 30.0, 1.0)],
    )
    incoming = bars(
        spark,
        [
            ("A", D(2020, 1, 2), 1.0, 1.0, 1.0, 20.0, 1.0),
            ("A", D(2020, 1, 3), 1.0, 1.0, 1.0, None, 1.0),
            ("A", D(2020, 1, 4), 1.0, 1.0, 1.0, 40.0, 1.0),
            ("B", D(2020, 1, 1), 1.0, 1.0, 1.0, 5.0, 1.0),
        ],
    )
    return stored, incoming


def test_c6_upsert_replaces_with_nulls_and_is_idempotent(spark):
    stored, incoming = _c6(spark)
    once = incremental.upsert(stored, incoming, ["code", "date"])
    got = {(r["code"], r["date"].day): r["close"] for r in once.collect()}
    assert len(got) == 5 and got[("A", 3)] is None
    twice = incremental.upsert(once, incoming, ["code", "date"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_c6_increment_keeps_only_bars_after_the_mark(spark):
    stored, incoming = _c6(spark)
    new = incremental.new_bars_only(incoming, stored)
    assert sorted((r["code"], r["date"].day) for r in new.collect()) == [("A", 4), ("B", 1)]
    late = incremental.late_bars(incoming, stored)
    assert [(r["code"], r["date"].day) for r in late.collect()] == [("A", 2)]


def test_c6_macro_increment_never_restates_before_the_resume_point(spark):
    stored = spark.createDataFrame([(D(2020, 1, 31), "S", 1.0)], MACRO_DATA)
    obs = observations(spark, [("S", D(2020, 1, 30), 9.0), ("S", D(2020, 3, 10), 3.0)])
    resume = incremental.resume_points(obs, stored, D(2000, 1, 1))
    rows = incremental.macro_increment(timeseries.usable_observations(obs), resume, 2).collect()
    assert [(r["date"], r["value"]) for r in rows] == [(D(2020, 3, 31), 3.0)]


def test_c7_listing_age_boundary(spark):
    info = spark.createDataFrame(
        [("A", "n", "J66货币金融服务", D(2010, 1, 3), None),
         ("B", "n", "j66货币金融服务", D(2010, 1, 4), None),
         ("C", "n", "J66货币金融服务", None, None),
         ("D", "n", "J66 货币金融 服务", D(2000, 1, 1), None),
         ("E", "n", None, D(2000, 1, 1), None)],
        "code string, name string, industry string, list_date date, market_cap double",
    )
    passed = [r["code"] for r in returns.seasoned_industry_screen(info, "货币金融服务", D(2020, 1, 1), 10).collect()]
    assert passed == ["A"]
    ages = {r["code"]: r["age_days"] for r in returns.listing_age(info, D(2020, 1, 1)).collect()}
    assert ages["A"] == 3650 and ages["C"] is None


def test_unpivot_inverts_pivot_whatever_the_column_order(spark):
    long = spark.createDataFrame(
        [(D(2020, 1, 31), "X", 1.0), (D(2020, 1, 31), "Y", 2.0), (D(2020, 2, 29), "Y", 3.0)], MACRO_DATA
    )
    wide = long.groupBy("date").pivot("series_id", ["Y", "X"]).agg(F.first("value"))
    back = timeseries.unpivot_long(wide.select("Y", "date", "X"), "date")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, long.collect()))


def test_results_do_not_depend_on_partitioning(spark):
    b = _c3_bars(spark)
    one = sorted(map(tuple, returns.daily_returns(b.coalesce(1), BENCH).collect()))
    many = sorted(map(tuple, returns.daily_returns(b.repartition(7), BENCH).collect()))
    assert one == many


def test_first_load_without_macro_data_skips_the_macro_table(spark, tmp_path):
    from marketframe.plans.bootstrap import bootstrap_load
    from marketframe.plans.store import Workspace
    from marketframe.sources.tables import read_table
    from tests.conftest import folder

    path = folder("sf0.001")
    tables = {n: read_table(spark, path, n) for n in ("bar_feed", "instrument_feed", "watchlist", "load_log")}
    tables["macro_payloads"] = read_table(spark, path, "macro_payloads").where("false")
    ws = Workspace(spark, str(tmp_path / "ws"))
    metrics = {r["metric"]: r["value"] for r in bootstrap_load(
        ws, tables, BENCH, 0.2, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), 2).collect()}
    assert "macro_rows" not in metrics and metrics["stock_price_rows"] > 0
    logged = [r["table_name"] for r in ws.spark.read.parquet(ws.path("update_log")).collect()]
    assert "macro_data" not in logged[-2:] and logged[-2:] == ["stock_price", "stock_info"]


def test_bucketed_upsert_equals_plain_upsert(spark):
    stored, incoming = _c6(spark)
    older = bars(spark, [("A", D(2019, 5, 6), 1.0, 1.0, 1.0, 7.0, 1.0)])
    stored = stored.unionByName(older)
    plain = incremental.upsert(stored, incoming, ["code", "date"])
    bucketed = incremental.upsert(stored, incoming, ["code", "date"], incremental.calendar_year())
    assert sorted(map(tuple, bucketed.collect())) == sorted(map(tuple, plain.collect()))
    assert bucketed.count() == 6


def test_rolling_volatility_blocks_match_one_plain_window(spark, tmp_path):
    from pyspark.sql import Window

    from marketframe.operators import risk

    rows = []
    for code, n in (("S", 90), ("T", 5)):
        for i in range(n):
            close = 100.0 + ((i * 37) % 11) - (5.0 if i % 13 == 0 else 0.0)
            rows.append((code, D(2020, 1, 1) + dt.timedelta(days=i), 1.0, 1.0, 1.0, close, 1.0))
    b = bars(spark, rows)
    got = risk.rolling_volatility(b, BENCH, window=5, periods_per_year=4, block_rows=4)
    rets = returns.daily_returns(b, BENCH).where("ret IS NOT NULL")
    frame = Window.partitionBy("code").orderBy("date").rowsBetween(-4, 0)
    plain = rets.select(
        "code", "date",
        F.when(F.count("ret").over(frame) == 5, F.stddev_samp("ret").over(frame) * 2.0).alias("v"),
    )
    a = {(r["code"], r["date"]): r["volatility"] for r in got.collect()}
    e = {(r["code"], r["date"]): r["v"] for r in plain.collect()}
    assert a.keys() == e.keys()
    for k in e:
        assert (a[k] is None and e[k] is None) or a[k] == pytest.approx(e[k])
    assert all(v is None for (code, _), v in a.items() if code == "T")


def test_macro_increment_can_restate_recent_months(spark):
    stored = spark.createDataFrame([(D(2020, 1, 31), "S", 1.0)], MACRO_DATA)
    obs = observations(spark, [("S", D(2020, 1, 30), 9.0), ("S", D(2020, 3, 10), 3.0)])
    resume = incremental.resume_points(obs, stored, D(2000, 1, 1), lookback_months=1)
    assert [r["resume_date"] for r in resume.collect()] == [D(2020, 1, 1)]
    rows = incremental.macro_increment(timeseries.usable_observations(obs), resume, 2).collect()
    assert sorted((r["date"], r["value"]) for r in rows) == [
        (D(2020, 1, 31), 9.0),
        (D(2020, 2, 29), 9.0),
        (D(2020, 3, 31), 3.0),
    ]
