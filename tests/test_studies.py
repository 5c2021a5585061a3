"""Studies on small tables made up for the test."""

from __future__ import annotations

import datetime as dt

from marketframe.operators.studies import macro_lead_lag


def test_a_series_that_changes_evenly_has_no_correlation(spark):
    months = [dt.date(2024, m, 28) for m in (1, 2, 3, 4)]
    series = {"even": (1.0, 2.0, 3.0, 4.0), "level": (5.0, 5.0, 5.0, 5.0), "uneven": (1.0, 2.0, 4.0, 5.0)}
    macro = [(d, s, v) for s, values in series.items() for d, v in zip(months, values, strict=True)]
    bars = [("index", d, v) for d, v in zip(months, (10.0, 11.0, 22.0, 24.2), strict=True)]
    found = macro_lead_lag(
        spark.createDataFrame(macro, "date date, series_id string, value double"),
        spark.createDataFrame(bars, "code string, date date, adj_close double"),
        "index",
        1,
    )
    rows = {(r.series_id, r.lag): (r.n_months, r.correlation and round(r.correlation, 9)) for r in found.collect()}
    assert rows == {
        ("even", 0): (3, None),
        ("even", 1): (2, None),
        ("level", 0): (3, None),
        ("level", 1): (2, None),
        ("uneven", 0): (3, 1.0),
        ("uneven", 1): (2, -1.0),
    }
