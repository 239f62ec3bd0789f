"""Reply parsing and genre lookups on a hand-written reply."""

import datetime as dt

from tvlens.operators import labels

# made-up model reply for the test, with a header, duplicate labels, a third field,
# a bare keyword, an off-list genre and a carriage return
REPLY = ("# Batch 1\nalpha ### Drama\nalpha ### Action\nbeta ### Sports ### extra\n\n  # BATCH 2\n"
         "beta\ndelta ### Fantasy\r\n gamma -  Drama\n")


def replies(spark, reply=REPLY, keywords=("alpha", "beta", "delta", "epsilon")):
    return spark.createDataFrame(
        [("r1", 1, 1, None, list(keywords), reply, None, "m"),
         ("r1", 1, 1, None, list(keywords), reply, None, "m"),
         ("r2", 2, 1, None, ["x"], None, "timeout", "m")],
        "request_id string, batch_no bigint, attempt int, requested_at timestamp_ntz, "
        "keywords array<string>, reply string, error string, model string")


def test_dictionary(spark):
    got = {r[0]: (r[1], r[2]) for r in labels.label_dictionary(replies(spark)).collect()}
    assert got == {"alpha": ("Action", True), "beta": ("Sports", True), "delta": ("Fantasy", False)}


def test_reply_lines_positions(spark):
    got = [(r["line_no"], r["line"]) for r in labels.reply_lines(replies(spark)).orderBy("line_no").collect()]
    assert got == [(2, "alpha ### Drama"), (3, "alpha ### Action"), (4, "beta ### Sports ### extra"),
                   (7, "beta"), (8, "delta ### Fantasy"), (9, " gamma -  Drama")]


def test_coverage(spark):
    r = labels.reply_coverage(replies(spark)).collect()
    assert [(x.sent, x.answered, x.missing, x.unknown) for x in r] == [(4, 3, 1, 0)]


def test_enrichment_preserves_rows(spark):
    comp = spark.createDataFrame(
        [(1, "alpha", "beta"), (2, "alpha", None), (3, None, None), (4, None, "omega"),
         (5, "alpha ", None), (None, "delta", None), (None, None, "delta"), (6, "Alpha", None)],
        "user_id bigint, June_Most_Search string, July_Most_Search string")
    dic = labels.label_dictionary(replies(spark))
    for limit in (2_000_000, 0):
        got = sorted((tuple(r) for r in labels.attach_genres(comp, dic, broadcast_rows=limit).collect()),
                     key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))
        assert got == [
            (1, "alpha", "beta", "Action", "Sports"), (2, "alpha", None, "Action", None),
            (3, None, None, None, None), (4, None, "omega", None, None), (5, "alpha", None, "Action", None),
            (6, "Alpha", None, None, None), (None, None, "delta", None, "Fantasy"),
            (None, "delta", None, "Fantasy", None)]


def test_most_searched_genre_over_all_searches(spark, scratch_dir):
    """Two titles of one genre outweigh a single title searched more often; made-up searches and replies."""
    from tvlens.plans.labelling import user_top_genre
    from tvlens.sources.tables import MODEL_REPLIES_SCHEMA, SEARCH_LOG_SCHEMA
    reply = "a ### Drama\nb ### Drama\nc ### Action\nd ### Comedy"
    spark.createDataFrame([("r", 1, 1, dt.datetime(2022, 8, 5), ["a", "b", "c", "d"], reply, None, "m")],
                          MODEL_REPLIES_SCHEMA).write.parquet(f"{scratch_dir}/model_replies.parquet")
    june = [(1, k) for k in ("a", "a", " b", "b", "c", "c", "c")] + [(2, "unknown"), (3, "c"), (3, "d"), (None, "a")]
    rows = [(str(i), "20220601", None, u, k, "web") for i, (u, k) in enumerate(june)]
    rows += [("x", "20220702", None, 3, "A", "web"), ("y", "20220703", None, 3, "d ", "web"), ("z", "20220801", None, 4, "a", "web")]
    spark.createDataFrame(rows, SEARCH_LOG_SCHEMA).write.parquet(f"{scratch_dir}/search_log.parquet")
    assert sorted(map(tuple, user_top_genre(spark, scratch_dir).collect())) == [
        (1, "Drama", 4, None, 0), (2, None, 0, None, 0), (3, "Action", 1, "Comedy", 1)]
