"""Properties of the text parsers, checked against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketframe.functions.coerce import parse_date, parse_number

NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
LAYOUTS = ((r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), (r"[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d"), (r"[0-9]{8}", "%Y%m%d"))


def python_number(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def python_date(text):
    if text is None:
        return None
    for pattern, fmt in LAYOUTS:
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


number_text = st.one_of(
    st.text(alphabet="0123456789+-.eE dfNaIn", max_size=8),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(-10**12, 10**12).map(str),
    st.none(),
)
date_text = st.one_of(
    st.dates(min_value=dt.date(1, 1, 1)).map(lambda d: d.strftime(
        ("%Y-%m-%d", "%Y/%m/%d", "%Y%m%d")[d.toordinal() % 3])),
    st.builds(
        lambda y, m, d, sep: f"{y:04d}{sep}{m:02d}{sep}{d:02d}",
        st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["-", "/", ""]),
    ),
    st.text(alphabet="0123456789-/ ", max_size=11),
    st.none(),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(number_text, min_size=50, max_size=200))
def test_number_parser_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", parse_number("t").alias("v")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == python_number(text), text


@settings(max_examples=5, deadline=None)
@given(st.lists(date_text, min_size=50, max_size=200))
def test_date_parser_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["d"] for r in df.select("i", parse_date("t").alias("d")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == python_date(text), text


row_key = st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(1, 6))


@settings(max_examples=5, deadline=None)
@given(
    st.dictionaries(row_key, st.one_of(st.none(), st.floats(-5, 5)), max_size=12),
    st.dictionaries(row_key, st.one_of(st.none(), st.floats(-5, 5)), max_size=12),
)
def test_upsert_is_idempotent_and_keeps_keys_unique(spark, stored_rows, incoming_rows):
    from marketframe.operators.incremental import calendar_year, upsert

    schema = "code string, date date, close double"

    def frame(rows):
        return spark.createDataFrame(
            [(c, dt.date(2019 + d % 2, d, 1), v) for (c, d), v in rows.items()], schema
        )

    stored, incoming = frame(stored_rows), frame(incoming_rows)
    once = upsert(stored, incoming, ["code", "date"], calendar_year())
    twice = upsert(once, incoming, ["code", "date"], calendar_year())
    first = sorted(map(tuple, once.collect()))
    assert first == sorted(map(tuple, twice.collect()))
    keys = [(c, d) for c, d, _ in first]
    assert len(keys) == len(set(keys)) == len(set(stored_rows) | set(incoming_rows))
    expected = {**{(c, dt.date(2019 + d % 2, d, 1)): v for (c, d), v in stored_rows.items()},
                **{(c, dt.date(2019 + d % 2, d, 1)): v for (c, d), v in incoming_rows.items()}}
    assert {(c, d): v for c, d, v in first} == expected


def test_normalisation_ignores_physical_row_order(spark):
    import os

    from marketframe.operators.normalize import normalize_prices
    from marketframe.sources.tables import read_table

    feed = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "bar_feed")
    one = normalize_prices(feed.coalesce(1)).collect()
    shuffled = normalize_prices(feed.repartition(7, "seq").sortWithinPartitions(F.rand(7))).collect()
    assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, shuffled), key=repr)
