"""Repair of spellings that nobody typed rightly, on keywords made up for the tests."""

from itertools import pairwise
from math import log

from tests.conftest import data_dir
from tvlens.operators import repair, wording
from tvlens.operators.search import with_norm
from tvlens.plans import learning
from tvlens.session import cut_lineage
from tvlens.sources.tables import read_table


def repaired(spark, rows):
    found = repair.repair_spelling(with_norm(spark.createDataFrame(rows, "keyword string, n bigint")))
    return {r["keyword"]: r["repaired"] for r in found.collect()}


KNOWN = [("mùa trăng", 100), ("trăng vàng", 100), ("vàng con", 100), ("con mùa", 100)]


def test_words_known_from_other_keywords(spark):
    found = repaired(spark, [*KNOWN, ("muatrangvang", 1), ("trang con", 1), ("Con Trăg", 1), ("con vtv7", 1), ("avatar", 50), ("́ con con", 1), ("😀", 1)])
    assert all(found[k] == k for k, _ in KNOWN)
    assert found["muatrangvang"] == "mùa trăng vàng"
    assert found["trang con"] == "trăng con"
    assert found["Con Trăg"] == "con trăng"
    assert found["con vtv7"] == "con vtv7" and found["avatar"] == "avatar" and found["😀"] == "😀"
    assert found["́ con con"].endswith("con con")


def test_no_keywords(spark):
    assert repaired(spark, KNOWN[:1]) == {"mùa trăng": "mùa trăng"}
    empty = with_norm(spark.createDataFrame([], "keyword string, n bigint"))
    assert repair.repair_spelling(empty).count() == 0


def test_keys_of_long_keywords_stay_in_their_tasks(spark):
    rows = [(i, f"{'pasted text ' * 200}{i}", 1) for i in range(5)]
    norms = cut_lineage(spark.createDataFrame(rows, "id bigint, keyword_norm string, n bigint"))
    found = repair._corrections(norms)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Only the distinct lengths are sent to every task, once for each use of the keys.
    assert plan.count("BroadcastExchange") == plan.count("LeftSemi") > 0
    assert found.count() == 0


def test_repeated_searches_are_looked_up_once(spark):
    searches = cut_lineage(spark.createDataFrame([("mua",)] * 50, "keyword string"))
    repairs = spark.createDataFrame([("mua", "mùa")], "keyword string, repaired string")
    counts = repair.accuracy(repairs, searches, spark.createDataFrame([("mua", "Mùa"), ("con", "con")], "keyword string, title string"))
    assert tuple(counts.first()) == (1, 0, 1, 1, 0, 1.0)
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [keyword" in plan.partition("LeftSemi")[2]


def test_best_reading_is_the_likeliest_of_all():
    place = wording.PLACE
    step = lambda at, to, form, count, penalty=0.0: {"at": at, "to": to, "form": form, "count": count, "penalty": penalty}
    steps = [step(0, 2, "ab", 40), step(0, 3, "abc", 7, 1.0), step(0, place, "abcd", 1), step(2, place, "cd", 30, 2.0), step(3, place, "d", 9, 2.0),
             step(place, 2 * place, "e", 20), step(place, 2 * place, "é", 10)]
    pairs = {("cd", "é"): 25, ("ab", "cd"): 3, ("d", "e"): 9}

    def paths(at):
        if at == 2 * place:
            yield []
        for s in steps:
            if s["at"] == at:
                yield from ([s, *rest] for rest in paths(s["to"]))

    def cost(path):
        first = path[0]["penalty"] - log(0.5 * path[0]["count"] / 100)
        return first + sum(b["penalty"] - log(0.5 * b["count"] / 100 + 0.5 * pairs.get((a["form"], b["form"]), 0) / a["count"]) for a, b in pairwise(path))

    expected = " ".join(s["form"] for s in min(paths(0), key=cost))
    assert wording.best_reading(steps[::-1], pairs, 100) == expected


def test_repairs_of_judged_keywords(spark):
    root = data_dir("sf0.01")
    found = repair.accuracy(learning.keyword_repair(spark, root), read_table(spark, root, "search_log"), read_table(spark, root, "keyword_titles")).first()
    assert found["repaired_right"] >= 15 and found["spoiled"] == 0
