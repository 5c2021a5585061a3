"""Plan shapes: no Python in the analytics, no cartesian products, no single
partition over the bars, filters and column pruning reaching the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from marketframe import params as P
from marketframe.operators import normalize, quality
from marketframe.plans import catalog
from marketframe.sources.tables import read_table
from tests.conftest import folder, normalize_rows


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


BAR_JOBS = [
    "normalize_prices",
    "daily_return",
    "monthly_return_volatility",
    "annual_return",
    "annual_excess_return",
    "annual_price_volume",
    "dq_price_anomaly",
    "dq_zero_volume",
    "expected_trading_days",
    "dq_missing_days",
    "new_bars_only",
    "late_bars_ignored",
    "source_fallback",
    "download_log",
    "select_slice",
    "rolling_volatility",
    "annual_beta",
    "annual_max_drawdown",
    "upsert_prices",
]


@pytest.mark.parametrize("job", BAR_JOBS)
def test_bar_jobs_stay_on_the_jvm_and_partitioned(spark, job):
    text = plan(getattr(catalog, job)(spark, folder("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
    assert "SinglePartition" not in text


def test_slice_filters_reach_the_scan(spark):
    text = plan(catalog.select_slice(spark, folder("sf0.001")))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any(
        "GreaterThanOrEqual(date,2020-01-01)" in line
        and "LessThanOrEqual(date,2020-12-31)" in line
        and "Not(EqualTo(code,sh.009999))" in line
        for line in pushed
    )


def test_daily_return_reads_only_the_columns_it_needs(spark):
    text = plan(catalog.daily_return(spark, folder("sf0.001")))
    assert "ReadSchema: struct<code:string,date:date,adj_close:double>" in text


def test_returns_over_the_clustered_table_need_no_shuffle(spark):
    text = plan(catalog.clustered_daily_return(spark, folder("sf0.001")))
    assert "Bucketed: true" in text and "Exchange" not in text


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_ordered_result_is_delivered_in_position_order(spark, where):
    rows = catalog.ordered_result(spark, folder(where)).collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["code"].encode("utf-8"), r["year"]) for r in rows]
    assert keys == sorted(keys)


def test_price_anomalies_sort_one_price_of_each_bar(spark):
    bars = read_table(spark, folder("sf0.001"), "price_store")
    shown = plan(quality.price_anomalies(bars, P.BENCHMARK, P.ANOMALY_THRESHOLD))
    sorted_rows = re.search(r"\) Window\nInput \[\d+\]: \[(.*)\]", shown).group(1)
    assert set(re.findall(r"(\w+)#", sorted_rows)) == {"code", "date", "adj_close", "differs"}


def test_a_long_landing_order_is_kept_once_a_row(spark):
    feed = read_table(spark, folder("sf0.001"), "bar_feed")
    parts = feed.withColumn("seq", F.struct(F.lit("file").alias("file"), "seq"))
    found = normalize.normalize_prices(parts)
    functions = re.search(r"Functions \[(\d+)\]: \[partial_max_by", plan(found))
    assert functions.group(1) == "1"
    assert normalize_rows(found.collect()) == normalize_rows(normalize.normalize_prices(feed).collect())


def test_the_query_of_a_load_is_put_together_in_few_calls(spark, monkeypatch):
    bars = read_table(spark, folder("sf0.001"), "bar_feed")
    client, sent = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command
    # Calls that start with "m" only free what Python no longer needs.
    monkeypatch.setattr(client, "send_command", lambda c, *a, **kw: (c[0] == "m" or sent.append(c), send(c, *a, **kw))[1])
    normalize.normalize_prices(bars, within=["run_id"])
    assert len(sent) < 150


def test_quality_checks_sort_more_partitions_of_a_larger_table(spark, monkeypatch):
    bars = read_table(spark, folder("sf0.001"), "price_store")
    monkeypatch.setattr(quality, "BARS_PER_TASK", bars.count() // 20)
    plan = quality.quality_findings(bars, P.BENCHMARK, P.ANOMALY_THRESHOLD, P.RUN_TIME)._jdf.queryExecution().toString()
    physical = plan[plan.index("== Physical Plan ==") :]
    dealt = re.findall(r"hashpartitioning\(code#\d+, (\d+)\), (\w+)", physical)
    assert [int(n) >= 20 for n, why in dealt if why == "REPARTITION_BY_NUM"] == [True, True]
    assert all(why == "REPARTITION_BY_NUM" for _, why in dealt)


@pytest.mark.parametrize("job", [catalog.dq_price_anomaly, catalog.dq_missing_days])
def test_single_checks_sort_more_partitions_of_a_larger_table(spark, monkeypatch, job):
    monkeypatch.setattr(quality, "BARS_PER_TASK", 100)
    shown = job(spark, folder("sf0.001"))._jdf.queryExecution().toString()
    tasks = re.findall(r"hashpartitioning\(code#\d+, (\d+)\), REPARTITION_BY_NUM", shown)
    assert tasks and all(int(n) > 8 for n in tasks)
