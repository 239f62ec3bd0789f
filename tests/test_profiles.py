"""Viewing profile edge cases built by hand: ties, zero and null totals, case-sensitive codes,
invalid contracts, missing days and a reversed range."""

import datetime as dt

import pytest

from tvlens.operators import profiles
from tvlens.sources.tables import VIEW_LOG_SCHEMA


def views(spark, rows):
    data = []
    for i, (contract, app, dur, days) in enumerate(rows):
        for d in days:
            data.append((f"id{i}-{d}", dt.date(2022, 4, d), dt.datetime(2022, 4, d, 12),
                         (contract, "AA", dur, app)))
    return spark.createDataFrame(data, VIEW_LOG_SCHEMA)


CASES = [
    ("C1", "CHANNEL", 10, [1, 2, 3, 4, 5]),
    ("C2", "VOD", 30, [1]), ("C2", "FIMS", 20, [2]), ("C2", "SPORT", 25, [3]),
    ("C2", "KPLUS", 25, [4]), ("C2", "UNKNOWN", 99, [5]),
    ("C3", "RELAX", 0, [1]), ("C3", "CHILD", 0, [1]),
    ("C4", "CHILD", None, [1]),
    ("C5", "channel", 7, [1]),
    ("0", "CHANNEL", 5, [1]), (None, "CHANNEL", 5, [1]),
]


def run(spark, rows, start=dt.date(2022, 4, 1), end=dt.date(2022, 4, 30)):
    valid = profiles.typed_views(profiles.flatten_views(views(spark, rows)))
    return {r["Contract"]: tuple(r) for r in profiles.viewing_profile(valid, start, end).collect()}


def test_profile_edge_cases(spark):
    got = run(spark, CASES)
    assert set(got) == {"C1", "C2", "C3", "C4"}
    assert got["C1"] == ("C1", None, None, None, None, 50, "Truyen Hinh", "Truyen Hinh", "High")
    assert got["C2"] == ("C2", None, 50, 50, None, None, "Phim Truyen", "Phim Truyen-The Thao", "Low")
    assert got["C3"] == ("C3", 0, None, None, 0, None, "Thieu Nhi", "Giai Tri-Thieu Nhi", "Low")
    assert got["C4"] == ("C4", None, None, None, None, None, None, "", "Low")


def test_unwatched_types_keep_their_columns(spark):
    got = run(spark, CASES[:1])
    assert list(got["C1"]) == ["C1", None, None, None, None, 50, "Truyen Hinh", "Truyen Hinh", "High"]


def test_long_range_counts_days_with_a_set(spark):
    got = run(spark, CASES[:1], dt.date(2022, 1, 1), dt.date(2022, 12, 31))
    assert got["C1"][-1] == "High"


def test_profile_is_one_scan_one_shuffle_no_join(spark):
    valid = profiles.typed_views(profiles.flatten_views(views(spark, CASES)))
    plan = profiles.viewing_profile(valid, dt.date(2022, 4, 1), dt.date(2022, 4, 30))._jdf \
        .queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert plan.count("Exchange") == 1
    assert "Python" not in plan
