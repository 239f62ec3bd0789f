"""Sessions at once, profile history and returning contracts, on small rows made up for the tests."""

import datetime as dt

import pytest

from tests.conftest import data_dir
from tvlens.operators import concurrency, history, returning, search_box
from tvlens.plans import viewing

DAY = dt.date(2022, 4, 1)
NOON = dt.datetime(2022, 4, 1, 12)


def peaks(spark, rows):
    sessions = spark.createDataFrame(rows, "type string, received_at timestamp_ntz, TotalDuration bigint, extra string")
    return sorted(map(tuple, concurrency.peak_sessions(sessions).collect()))


def test_sessions_that_only_touch_do_not_overlap(spark):
    rows = [("a", NOON, 60, ""), ("a", NOON + dt.timedelta(seconds=60), 60, ""), ("b", NOON, 0, ""), ("b", None, 5, ""), ("b", NOON, 86401, ""),
            ("b", NOON, 2**62, ""), ("b", NOON, None, "")]
    assert peaks(spark, rows) == [(DAY, "a", 2, 1, NOON - dt.timedelta(seconds=60))]
    assert peaks(spark, []) == []


def test_session_over_midnight_runs_on_both_days(spark):
    midnight = dt.datetime(2022, 4, 2)
    rows = [("a", midnight + dt.timedelta(hours=1), 7200, ""), ("a", midnight, 3600, ""), ("a", midnight + dt.timedelta(hours=1), 86400, "")]
    assert peaks(spark, rows) == [(DAY, "a", 3, 3, midnight - dt.timedelta(hours=1)), (midnight.date(), "a", 2, 2, midnight)]


def test_history_joins_equal_days_and_keeps_returning_states(spark):
    rows = [("c", 1, "The Thao", 5), ("c", 2, "The Thao", 5), ("c", 4, "Giai Tri", 20), ("c", 5, "The Thao", 30), ("n", 3, "Giai Tri", None)]
    valid = spark.createDataFrame([(c, dt.date(2022, 4, d), t, n) for c, d, t, n in rows],
                                  "Contract string, file_date date, type string, TotalDuration bigint")
    found = [(r[0], r[1].day, r[2] and r[2].day, *r[3:]) for r in history.profile_history(valid).orderBy("Contract", "valid_from").collect()]
    assert found == [("c", 1, 3, "The Thao", "The Thao", "Low"), ("c", 4, 4, "Giai Tri", "Giai Tri-The Thao", "Low"),
                     ("c", 5, None, "The Thao", "Giai Tri-The Thao", "Low"), ("n", 3, None, None, "", "Low")]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_states_in_force_are_the_profile(spark, sf):
    columns = ["Contract", *history.STATE]
    now = viewing.viewing_profile_history(spark, data_dir(sf)).where("valid_to is null").select(columns)
    profile = viewing.viewing_profile(spark, data_dir(sf)).select(columns)
    assert now.exceptAll(profile).count() == profile.exceptAll(now).count() == 0 < now.count()


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_returning_contracts_within_the_error(spark, sf):
    found = viewing.approx_returning_contracts(spark, data_dir(sf)).collect()
    views = viewing.valid_views(spark, data_dir(sf), check_days=False).select("Contract", "file_date").distinct().collect()
    weeks = [{r["Contract"] for r in views if first <= r["file_date"] <= last} for first, last in viewing.WEEKS]
    assert [(r["week_a"], r["week_b"]) for r in found] == [(a, b) for a in range(1, 6) for b in range(a + 1, 6)]
    for r in found:
        a, b = weeks[r["week_a"] - 1], weeks[r["week_b"] - 1]
        assert abs(r["either_est"] - len(a | b)) <= 0.05 * len(a | b)
        assert abs(r["both_est"] - len(a & b)) <= 0.05 * len(a | b)


def test_ranges_without_views_are_empty(spark):
    valid = spark.createDataFrame([("c", DAY), ("c", DAY), ("d", DAY)], "Contract string, file_date date")
    later = DAY + dt.timedelta(1)
    for rows, either in ((valid, 2.0), (valid.limit(0), 0.0)):
        found = returning.returning(returning.daily_summaries(rows), [(DAY, DAY), (later, later)])
        assert [tuple(r) for r in found.collect()] == [(1, 2, either, 0.0)]


def test_play_belongs_to_the_latest_search(spark):
    at = dt.datetime(2022, 6, 1, 9, 50)
    after = lambda minutes: at + dt.timedelta(minutes=minutes)
    searches = spark.createDataFrame([(1, at, "s1", "x"), (1, at, "s2", "y"), (1, after(5), "s3", "z"), (2, at, "s4", "x")],
                                     "user_id bigint, searched_at timestamp_ntz, search_id string, keyword_norm string")
    plays = spark.createDataFrame([(1, at, "p"), (1, after(35), "q"), (1, after(35), "o"), (1, after(36), "r"), (2, after(-1), "p"), (3, at, "p")],
                                  "user_id bigint, started_at timestamp_ntz, title_norm string")
    followed = search_box.plays_of_searches(searches, plays)
    assert sorted(map(tuple, followed.collect())) == [("s2", "y", "p"), ("s3", "z", "o"), ("s3", "z", "q")]
    assert sorted(map(tuple, search_box.search_outcomes(searches, followed).collect())) == [
        ("x", 2, 0, 0, None, 0), ("y", 1, 1, 1, "p", 1), ("z", 1, 1, 2, "o", 1)]


def test_completions_leave_out_prefixes_that_end_in_a_space(spark):
    rows = spark.createDataFrame([("ab c", 1), ("ab c", 1), ("ab", 1), ("ab", 2), ("", 3)], "keyword_norm string, user_id bigint")
    found = sorted(map(tuple, search_box.completions(rows, 4).collect()))
    assert found == [(p, r, k, n) for p in ("a", "ab") for r, k, n in ((1, "ab", 2), (2, "ab c", 1))] + [("ab c", 1, "ab c", 1)]
