"""Search suggestions, repair accuracy, churn risk and segments, on small rows made up for the tests."""

import datetime as dt

import pytest

from tests.conftest import data_dir
from tvlens.operators import churn, repair, suggestions
from tvlens.plans import learning, searching

AT = dt.datetime(2022, 6, 1, 9, 50)


def test_steps_cross_hours_and_end_after_half_an_hour(spark):
    rows = [(1, AT, "a", "x"), (1, AT + dt.timedelta(minutes=30), "b", "y"), (1, AT + dt.timedelta(minutes=31), "c", "y"),
            (1, AT + dt.timedelta(minutes=61, seconds=1), "d", "x"), (2, AT, "f", "y"), (2, AT, "e", "x")]
    events = spark.createDataFrame(rows, "user_id bigint, searched_at timestamp_ntz, search_id string, keyword_norm string")
    assert sorted(map(tuple, suggestions.search_steps(events).collect())) == [(1, "x", "y"), (2, "x", "y")]
    assert [tuple(r) for r in suggestions.suggestions(suggestions.search_steps(events)).collect()] == [("x", 1, "y", 2, 2)]
    assert suggestions.search_steps(events.limit(0)).count() == 0


def test_suggestions_keep_the_first_of_ties(spark):
    steps = spark.createDataFrame([(1, "x", k) for k in "dcba"] + [(1, "x", "d")], "user_id bigint, keyword_norm string, next_norm string")
    found = suggestions.suggestions(steps, 2).orderBy("rank").collect()
    assert [(r["next_norm"], r["steps"], r["users"]) for r in found] == [("d", 2, 1), ("a", 1, 1)]


def test_missing_search_folders_are_an_error(spark, scratch_dir):
    with pytest.raises(FileNotFoundError, match="202206"):
        searching.search_comparison_from_folders(spark, scratch_dir)


def test_repair_accuracy_counts(spark):
    repairs = spark.createDataFrame([("me nam", "mẹ năm"), ("Fox", "box"), ("vtv", "htv"), ("unjudged", "x")], "keyword string, repaired string")
    titles = spark.createDataFrame([("me nam", "Mẹ  Năm "), ("me nam", "other"), ("Fox", "fox"), ("vtv", "vtv1"), ("kept", "KEPT"),
                                    ("unjudged", None), ("unjudged", " "), ("never searched", "a")], "keyword string, title string")
    searches = spark.createDataFrame([(k,) for k in ("me nam", "me nam", "Fox", "vtv", "kept", "unjudged", None)], "keyword string")
    assert tuple(repair.accuracy(repairs, searches, titles).first()) == (4, 2, 3, 1, 1, 1 / 3)
    assert tuple(repair.accuracy(repairs, searches, titles.limit(0)).first()) == (0, 0, 0, 0, 0, None)


def test_silence_and_risk(spark):
    day = dt.date(2022, 4, 1)
    rows = [(f"busy{i}", day + dt.timedelta(d)) for i in range(40) for d in range(0, 30, 3)] + [(f"rare{i}", day) for i in range(40)]
    rows += [("late", dt.date(2022, 4, 25))]
    views = spark.createDataFrame(rows, "Contract string, file_date date")
    found = {r["Contract"]: r for r in churn.silence_risk(views, day, dt.date(2022, 4, 21)).collect()}
    assert len(found) == 80 and "late" not in found
    assert all(r["silent"] == name.startswith("rare") for name, r in found.items())
    assert found["rare1"]["risk"] > 0.8 and found["busy1"]["risk"] < 0.2
    assert churn.silence_risk(views.limit(0), day, dt.date(2022, 4, 21)).count() == 0


def test_risk_beats_the_average(spark):
    errors = churn.holdout_errors(learning.contract_churn_risk(spark, data_dir("sf0.01")))
    assert errors["error"] < errors["baseline"]


def test_segments_hold_every_contract(spark):
    found = learning.contract_segments(spark, data_dir("sf0.001")).cache()
    assert found.count() == found.select("Contract").distinct().count() > 0
    assert found.where("activity <= 0 or activity > 1 or segment < 0 or segment > 3").count() == 0
    sizes = learning.models.segment_profiles(found).agg({"contracts": "sum"}).first()[0]
    assert sizes == found.count()


def test_report_agrees_with_predictions(spark):
    row = learning.genre_model_holdout_report(spark, data_dir("sf0.01")).first()
    splits = {r["split"]: r["count"] for r in learning.keyword_genre_model(spark, data_dir("sf0.01")).groupBy("split").count().collect()}
    assert (row["holdout"], row["labelled"]) == (splits["holdout"], splits["holdout"] + splits["train"])
    assert row["accuracy"] == row["correct"] / row["holdout"] >= row["baseline"]
