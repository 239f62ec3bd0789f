"""Approximate queries stay within their error bounds of the exact DuckDB counts; the learned
genre model beats the majority baseline on its hold-out."""

import math

import duckdb
import pytest

from tests.conftest import data_dir
from tvlens import presets
from tvlens.plans import labelling, learning, searching, viewing

NORM = ("trim(regexp_replace(lower(replace(replace(strip_accents(keyword), 'đ', 'd'), 'Đ', 'd')), "
        "'[\\t\\n\\v\\f\\r\\x85\\pZ]+', ' ', 'g'), ' ')")
VALID = ("_source.Contract IS NOT NULL AND _source.Contract <> '0' AND _source.AppName IN "
         "('CHANNEL', 'RELAX', 'CHILD', 'FIMS', 'VOD', 'KPLUS', 'SPORT')")


def exact(sql, root):
    con = duckdb.connect()
    for t in ("view_log", "search_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_daily_contracts(spark, sf):
    root = data_dir(sf)
    want = dict(exact(f"SELECT file_date, COUNT(DISTINCT _source.Contract) FROM view_log WHERE {VALID} GROUP BY 1", root))
    got = {r[0]: r[1] for r in viewing.approx_daily_contracts(spark, root).collect()}
    assert set(got) == set(want)
    assert all(abs(got[d] - want[d]) <= 0.05 * want[d] for d in want)


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_approx_distinct_per_month(spark, sf):
    root = data_dir(sf)
    want = {r[0]: r[1:] for r in exact(
        f"SELECT substr(folder, 1, 6), COUNT(DISTINCT user_id), COUNT(DISTINCT keyword), "
        f"COUNT(DISTINCT CASE WHEN {NORM} <> '' THEN {NORM} END) FROM search_log GROUP BY 1", root)}
    got = {r[0]: r[1:] for r in searching.approx_distinct_per_month(spark, root).collect()}
    assert set(got) == set(want)
    for p in want:
        for g, w in zip(got[p], want[p]):
            assert abs(g - w) <= 0.03 * w


def test_approx_keyword_reach(spark):
    root = data_dir("sf0.01")
    want = dict(exact(
        f"SELECT {NORM} AS n, COUNT(DISTINCT user_id) FROM search_log WHERE (folder LIKE '202206%' OR "
        f"folder LIKE '202207%') AND user_id IS NOT NULL AND keyword IS NOT NULL AND {NORM} <> '' GROUP BY 1", root))
    got = {r[0]: r[1] for r in searching.approx_keyword_reach(spark, root).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k] == w if w < 100 else abs(got[k] - w) <= 0.05 * w


def test_approx_duration_quantiles(spark):
    root = data_dir("sf0.01")
    rows = exact(f"SELECT _source.AppName, _source.TotalDuration FROM view_log WHERE {VALID} "
                 f"AND _source.TotalDuration IS NOT NULL", root)
    by_type = {}
    for app, d in rows:
        by_type.setdefault(presets.APP_TYPES[app], []).append(d)
    got = {r.type: r for r in viewing.approx_duration_quantiles(spark, root).collect()}
    assert set(got) == set(by_type)
    for t, values in by_type.items():
        values.sort()
        n = len(values)
        assert got[t].records == n
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_keyword_batches_on_pending_keywords(spark):
    root = data_dir("sf0.01")
    pending = {r[0] for r in labelling.pending_keywords(spark, root).collect()}
    batches = labelling.keyword_batches(spark, root).collect()
    assert {r.keyword for r in batches} == pending and len(batches) == len(pending)
    sizes = {}
    for r in batches:
        sizes[r.batch_no] = sizes.get(r.batch_no, 0) + 1
    assert len(sizes) == math.ceil(len(pending) / 100)
    assert sum(1 for s in sizes.values() if s != 100) <= 1


def test_genre_model_beats_majority_baseline(spark, scratch_dir):
    root = data_dir("sf0.01")
    preds = learning.keyword_genre_model(spark, root, report_dir=scratch_dir).collect()
    assert {r.category for r in preds} <= set(presets.GENRES)
    assert all(0.0 <= r.confidence <= 1.0 for r in preds)
    assert {r.split for r in preds} == {"train", "holdout", "unlabelled"}
    assert len({r.keyword for r in preds}) == len(preds)
    import json
    report = json.loads(spark.read.text(f"{scratch_dir}/holdout_report").first()[0])
    assert report["accuracy"] >= report["baseline"]


def test_keyword_repair_of_known_pairs(spark):
    """Typed keywords, made up for the test, with their searches and the spelling that was meant."""
    from tvlens.operators import repair, search
    typed = {"tây du ký": (40, "tây du ký"), "tay du ky": (90, "tây du ký"), "tay du kky": (2, "tây du ký"), "taydu ky": (1, "tây du ký"),
             "htv 2": (3, "htv 2"), "vtv11": (50, "vtv11"), "kenh 11": (2, "kenh 11"), "kênh4": (99, "kênh4"), "sctv3": (4, "sctv3"), "SCTV 1": (90, "SCTV 1"),
             "music": (300, "music"), "músic": (1, "music"), "magic": (290, "magic")}
    rows = search.with_norm(spark.createDataFrame([(k, n) for k, (n, _) in typed.items()], "keyword string, n long"))
    assert {r["keyword"]: r["repaired"] for r in repair.repair_spelling(rows).collect()} == {k: want for k, (_, want) in typed.items()}


def test_segments_cover_every_contract(spark):
    root = data_dir("sf0.001")
    rows = learning.contract_segments(spark, root)
    profiles = learning.contract_segment_profiles(spark, root)
    assert rows.count() == rows.select("Contract").distinct().count() > 0
    assert 1 < profiles.count() <= 4


def test_repair_passes_over_forms_with_other_digits(spark):
    """Keywords made up for the test."""
    from tvlens.operators import repair
    rows = spark.createDataFrame([(k, k, n) for k, n in (("phim bo1", 1000), ("phim bom", 100), ("phim box", 1))], "keyword string, keyword_norm string, n long")
    got = {r["keyword"]: r["repaired"] for r in repair.repair_spelling(rows).collect()}
    assert got == {"phim bo1": "phim bo1", "phim bom": "phim bom", "phim box": "phim bom"}
