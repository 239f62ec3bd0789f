"""Title recommendations, on plays made up for the tests and on the play log."""

import collections
import datetime as dt
import logging
import random

from tests.conftest import data_dir
from tvlens.operators import recommendations
from tvlens.plans import learning

AT = dt.datetime(2022, 6, 1)


def watched(spark, rows):
    return spark.createDataFrame([(u, t, AT + dt.timedelta(hours=i)) for i, (u, t) in enumerate(rows)], "user_id bigint, title string, at timestamp_ntz")


def test_titles_near_ones_own_come_before_popular_ones(spark):
    rows = [(u, t) for u in (1, 2, 3) for t in "ab"] + [(u, "p") for u in range(10, 20)] + [(4, "a")]
    seen = watched(spark, rows)
    popular = recommendations.popular_titles(seen, 2)
    assert [r["title"] for r in popular.where("user_id = 4").orderBy("rank").collect()] == ["p", "b"]
    found = recommendations.recommend(seen, popular, 2)
    assert [r["title"] for r in found.where("user_id = 4").orderBy("rank").collect()] == ["b", "p"]
    assert [r["title"] for r in found.where("user_id = 1").collect()] == ["p"]  # nothing else is left
    assert recommendations.recommend(seen.limit(0), recommendations.popular_titles(seen.limit(0))).count() == 0


def test_weights_are_summed_where_the_titles_of_a_user_lie(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "PER_PART", 20, raising=False)
    draw = random.Random(5)
    rows = sorted({(draw.randrange(15), f"t{draw.randrange(30)}") for _ in range(120)}, key=lambda r: draw.random())
    seen = watched(spark, rows)
    near = {r["title"]: r["near"] for r in recommendations.nearby_titles(seen).collect()}
    weights = collections.defaultdict(collections.Counter)
    for user, title in rows:
        weights[user].update({other: weight for other, weight in near[title] if (user, other) not in rows})
    found = recommendations.recommend(seen, recommendations.popular_titles(seen.limit(0)), 3)
    assert {(r["user_id"], r["rank"], r["title"]) for r in found.collect()} == {
        (user, i, t) for user, sums in weights.items() for i, (t, _) in enumerate(sorted(sums.items(), key=lambda x: (-x[1], x[0]))[:3], 1)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Generate inline")].rpartition("Window ")[2]


def test_better_than_popular_titles(spark, caplog):
    with caplog.at_level(logging.INFO):
        found = learning.title_recommendations(spark, data_dir("sf0.1"))
    shares = caplog.records[-1].args
    assert shares["hits"] > shares["popular"] > 0
    assert found.count() == found.select("user_id", "title").distinct().count() == 10 * found.select("user_id").distinct().count()
