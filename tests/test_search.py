"""Search comparison and vocabulary on hand-built searches; top-keyword rules."""

from tvlens.operators import search


def searches(spark, rows):
    return spark.createDataFrame(rows, "period string, user_id bigint, keyword string")


ROWS = [
    ("June", 1, "alpha"), ("June", 1, "alpha"), ("June", 1, "beta"), ("July", 1, "beta"),
    ("June", 2, "beta"), ("June", 2, "alpha"),
    ("June", 3, None), ("June", 3, None), ("June", 3, "gamma"),
    ("July", 4, "omega"),
    ("June", 5, "Alpha"), ("June", 5, "alpha "), ("June", 5, "alpha "),
    ("June", None, "delta"), ("July", None, "delta"),
]


def test_comparison_edge_cases(spark):
    got = sorted((tuple(r) for r in search.compare_periods(searches(spark, ROWS)).collect()),
                 key=lambda r: (r[0] is None, r[0] or 0, r[1] or "", r[2] or ""))
    assert got == [
        (1, "alpha", "beta"), (2, "alpha", None), (3, None, None), (4, None, "omega"),
        (5, "alpha ", None), (None, None, "delta"), (None, "delta", None),
    ]


def test_vocabulary_has_each_value_once(spark):
    comp = search.compare_periods(searches(spark, ROWS))
    vocab = [r[0] for r in search.vocabulary(comp).collect()]
    assert sorted(vocab, key=lambda v: (v is None, v or "")) == ["alpha", "alpha ", "beta", "delta", "omega", None]


def test_top_keyword_is_partial_aggregate(spark):
    counts = search.search_frequency(searches(spark, ROWS))
    plan = search.top_keyword(counts)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert "partial_min" in plan


def test_comparison_overlap(spark):
    comp = search.compare_periods(searches(spark, ROWS))
    row = search.comparison_overlap(comp).first()
    # user 1 both months; users 2 and 5 June only (user 3's top keyword is null); user 4 July only
    assert tuple(row) == (1, 2, 1, 0, 2)
