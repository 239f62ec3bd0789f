"""Corpus operators against brute force, round trips and held-out labels, on small rows made up for the tests."""

import collections
import datetime as dt
import hashlib
import os
import random
import re
import tracemalloc
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from tvlens.llm import bagminhash, fingerprints, language, linking, mixing, neighbours, overlap, packing, passages, pii, urls, warc
from tvlens.llm.words import WORD_PATTERN, chunks, joined

WORD = re.compile(WORD_PATTERN)
DOCS = "doc_id long, text string"


def words(seed, n, vocabulary=5000):
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


def test_archives_read_back_what_was_written(spark, scratch_dir):
    rows = [(1, "http://a.b/ c\n", "<p>ü</p>"), (2, None, "<p>ü</p>"), (3, "x", None), (4, "x", ""), (5, "y", "one\r\n\r\nWARC/1.1\r\n"),
            (5, "y", "one\r\n\r\nWARC/1.1\r\n")]
    warc.write_warc(spark.createDataFrame(rows, "k long, u string, h string"), f"{scratch_dir}/w", "k", "u", "h")
    read = warc.read_warc(spark, f"{scratch_dir}/w")
    got = {(r["record_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload"] and bytes(r["payload"])) for r in read.collect()}
    name = "<urn:capture:{}>".format
    assert got == {(name(1), "revisit", name(2), 9, None), (name(2), "response", None, 9, "<p>ü</p>".encode()),
                   (name(3), "revisit", name(4), 0, None), (name(4), "response", None, 0, b""),
                   (name(5), "response", None, 17, b"one\r\n\r\nWARC/1.1\r\n")}
    assert read.count() == 6
    assert read.where("record_type = 'revisit' and payload_bytes > 0").count() == 1
    assert warc.read_warc(spark, f"{scratch_dir}/w", payload=False).where("payload is not null").count() == 0


def test_archives_are_dated_in_utc_and_read_by_several_tasks(spark, scratch_dir):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
    try:
        pages = spark.range(400).select("id", F.lit("x").alias("u"), F.repeat(F.col("id").cast("string"), 50).alias("h"))
        warc.write_warc(pages.repartition(8), f"{scratch_dir}/w", "id", "u", "h")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    read = warc.read_warc(spark, f"{scratch_dir}/w")
    written = dt.datetime.strptime(read.first()["date"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=dt.timezone.utc)
    assert abs(dt.datetime.now(dt.timezone.utc) - written) < dt.timedelta(minutes=30)
    assert read.select(F.spark_partition_id()).distinct().count() > 1 and read.count() == 400


def test_mixing_meets_every_target(spark):
    rows = [(i, " ".join(words(i, 3 + i % 40)), s) for i, s in enumerate(["a"] * 300 + ["b"] * 30 + ["c"] * 90 + [None] * 60)] + [(999, None, "b")]
    docs = spark.createDataFrame(rows, DOCS + ", source string").withColumn("copies", F.lit("kept"))
    weigh = lambda s: mixing.cycled_weights(s, (1, 2, 3))
    mixed = mixing.mix(docs, weigh)
    assert mixed.columns == docs.columns
    taken = dict(mixed.groupBy("source").agg(F.sum(mixing.count_words(F.col("text")))).collect())
    size = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in ("a", "b", "c", None)}
    weight, target, total = {"a": 1, "b": 2, "c": 3, None: 1}, {}, sum(size.values())
    while True:  # share by weight, clamp, share the rest again
        left = {s: w for s, w in weight.items() if s not in target}
        share = {s: (total - sum(target.values())) * w / sum(left.values()) for s, w in left.items()}
        over = {s: 3 * size[s] for s in share if share[s] > 3 * size[s]}
        if not over:
            target |= share
            break
        target |= over
    assert all(abs(taken[s] - target[s]) <= 1 for s in size)
    assert sorted(mixed.select("doc_id", "text").collect(), key=str) == sorted(mixing.mix(docs, weigh).select("doc_id", "text").collect(), key=str)
    assert mixing.mix(docs.limit(0), weigh).count() == 0


def test_repeated_passages_like_brute_force(spark):
    shared = words("s", 70)
    texts = [words(i, 120) for i in range(8)] + [words("x", 20) + shared + words("y", 30), shared + words("z", 60), words("q", 10) + shared[:55],
                                               words("r", 49), words("r", 49), ["a"] * 200, ["a"] * 90]
    texts.append(texts[0][:60] + ["new"] + texts[0][60:])
    texts += [words(f"h{i}", 9) + shared + words(f"t{i}", 9) for i in range(12)]
    rows = [(i, " \n".join(t)) for i, t in enumerate(texts)] + [(900, None), (901, ""), (902, " \t ")]
    seen, expected = {}, {900: (0, 0, ""), 901: (0, 0, ""), 902: (0, 0, "")}
    for i, t in enumerate(texts):
        keep = [True] * len(t)
        for s in range(len(t) - 49):
            if seen.setdefault(tuple(t[s:s + 50]), i) < i:
                keep[s:s + 50] = [False] * 50
        expected[i] = (len(t), keep.count(False), " ".join(w for w, k in zip(t, keep) if k))
    docs = spark.createDataFrame(rows, DOCS)
    for bucket in (2000, 3):  # sorted buckets, then windows grouped by Spark
        passages.BUCKET, before = bucket, passages.BUCKET
        got = {r[0]: tuple(r[1:]) for r in passages.without_repeats(docs).collect()}
        passages.BUCKET = before
        assert got == expected
    assert passages.without_repeats(docs.limit(0)).count() == 0


def test_packing_holds_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, " ".join(words(i, 10 * i)) + " It's DONE!! é") for i in range(60)] + [(70, None), (71, ""), (71, ""), (72, "long " * 9000)]
    pieces = packing.pack(spark.createDataFrame(rows, DOCS), path).toPandas()
    tokenizer = packing.CachedTokenizer(path).tokenizer
    for i, text in rows:
        own = pieces[pieces["doc_id"] == i].sort_values("start")
        ids = np.concatenate([np.frombuffer(b, "<u4") for b in own["ids"]]).tolist()
        assert ids == (tokenizer.encode(text or "", add_special_tokens=False).ids + [1]) * (2 if i == 71 else 1)
    filled = pieces.groupby("sequence_id")["length"].sum().tolist()
    assert filled[:-1] == [2048] * (len(filled) - 1)
    assert (pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")["length"].cumsum().sort_index()
            == pieces["offset"] + pieces["length"]).all()


def test_each_word_of_a_large_vocabulary_is_tokenized_once(monkeypatch):
    learned = []

    def together(self, words):
        learned.extend(words)
        return [len(w) for w in words], np.ones(len(words), np.int64)

    monkeypatch.setattr(packing.CachedTokenizer, "_together", together)
    coder = packing.CachedTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    letters = [chr(97 + i) for i in range(26)]
    distinct = ["".join(w) for w in product(letters, letters, letters, letters[:15], letters[:2])]  # 527,280
    texts = [" ".join(distinct[i:i + 20_000]) for i in range(0, len(distinct), 20_000)]
    for _ in range(2):
        for data, ends in joined(texts):
            assert (coder.encode(data, ends)[0] == 5).all()
    assert len(learned) == len(distinct)


def test_a_full_memory_of_words_starts_anew(monkeypatch):
    monkeypatch.setattr(packing, "MOST_UNITS", 50)
    coder = packing.CachedTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text in [" ".join(words(seed, n)) + " It's DONE!! é" for seed, n in enumerate([5, 30, 30, 400, 20, 0, 45])]:
        ids, ends = coder.encode(*next(joined([text])))
        assert ids.tolist() == coder.tokenizer.encode(text, add_special_tokens=False).ids and ends.tolist() == [len(ids)]


def test_numbers_of_hashes_that_share_a_cell():
    hashes = np.array([k << 32 | low for low in (0, 1, 255) for k in range(20)], np.uint64)
    numbers = packing.Numbering(len(hashes))
    for part in np.split(hashes, 4):
        assert (numbers.find(part) == -1).all()
        numbers.add(part)
    assert numbers.find(hashes[::-1]).tolist() == list(range(len(hashes)))[::-1]
    assert numbers.find(hashes + np.uint64(1 << 40)).tolist() == [-1] * len(hashes)


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    key = packing.hilbert_key(grid, bits=3)
    assert sorted(key) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(key)], axis=0)).sum(axis=1) == 1).all()


def test_url_rules_like_brute_force(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x", "block"), ("b.a.com", "/x/", "allow"), ("net", "", "block"), ("net", "/ok", "allow")]
    urls_ = [None, "", "a.com/x", "http://A.com/x1?q", "http://b.a.com/x/y#z", "http://b.a.com/x", "http://aa.com", "http://aa.com/", "ftp://q.net?x/ok",
             "http://q.net/ok", "http://xnet/", "http:///x", "http://org/"]
    got = urls.judge_urls(spark.createDataFrame([(u,) for u in urls_], "url string"), spark.createDataFrame(rules, "host string, path string, verdict string"))
    for r in got.collect():
        rest = re.split("://", r["url"] or "", maxsplit=1)[1:] or [""]
        host = re.match("[^/?#]*", rest[0])[0]
        path = re.match("[^?#]*", rest[0][len(host):])[0]
        fit = [x for x in rules if ("." + host.lower()).endswith("." + x[0]) and path.startswith(x[1])]
        best = max(fit, key=lambda x: len(x[0] + x[1]), default=None)
        assert (r["rule"], r["verdict"]) == ((best[0] + best[1], best[2]) if best else (None, "allow")), r


def test_url_columns_of_any_name(spark):
    pages = spark.createDataFrame([("http://a.net/", "k", "f")], "url string, _keys string, _fit string")
    rules = spark.createDataFrame([("net", "", "block")], "host string, path string, verdict string")
    assert urls.judge_urls(pages, rules).first().asDict() == {
        "url": "http://a.net/", "_keys": "k", "_fit": "f", "host": "a.net", "path": "/", "rule": "net", "verdict": "block"}
    host, path = urls.split_url(F.col("address"))
    assert tuple(spark.createDataFrame([("x://H/p?q",)], "address string").select(host, path).first()) == ("h", "/p")


def test_personal_data_like_the_plain_patterns():
    draw = random.Random(1)
    parts = ["a.b@c.de", "@", "x@y", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123-4567", "+1", " ", "_", "7", "-", "é"]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randrange(1, 9)))
        want = []
        for kind, pattern in plain.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                        "card": 16 <= len(digits) <= 19 and pii.luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                    want.append((kind, *m.span()))
        assert [s[:3] for s in pii.find(text) if s[0] in pii.BASE_KINDS] == want, text
    # The account number is a published example.
    assert pii.redact("Pay DE89 3704 0044 0532 0130 00 NOW, a@b.de") == "Pay [IBAN] NOW, [EMAIL]"
    assert pii.find("1" * 200_000 + "@") == [] and pii.redact(None) is None


def test_account_numbers_next_to_each_other():
    # Published examples of account numbers, and a start made up for the test that belongs to none.
    numbers = ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "TR330006100519786457841326", "SA0380000000608010167519", "AE070331234567890123456"]
    assert pii.redact(" ".join(numbers)) == " ".join(["[IBAN]"] * 5)
    assert pii.redact(f"AB12 {numbers[0]} {numbers[0]}") == "AB12 [IBAN] [IBAN]"


def test_secrets_need_a_word_near_them():
    # Strings made up for the test; none opens anything.
    key = "9c8b45435718dcc700c184a7e303cdc64c6a8f7f"
    assert pii.redact(f'token = "{key}"; API_KEY: Zk3Qx9Lm2Vb7Tn4Rw8Yp=') == 'token = "[SECRET]"; API_KEY: [SECRET]'
    plain = [f"commit {key}", "the key is in /home/user/notes/2021/january-report", "password: correct-horse-battery-staple", "token 1234567890123456789"]
    assert [pii.redact(t) for t in plain] == plain


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").where("text is not null and lang is not null")
    network = language.train_on(docs.where("doc_id % 4 != 2"))
    rest = docs.where("doc_id % 4 = 2").select("lang", "text").toPandas()
    found, scores = language.predict(network, rest["text"].tolist())
    assert (rest["lang"] == found).mean() > 0.95 and 0 <= min(scores) <= max(scores) <= 1
    assert language.predict(network, [None, "", "12 !!"]) == (["und"] * 3, [0.0] * 3)


def test_training_takes_different_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "train", lambda texts, languages: (texts, languages))
    rows = [(f"text {i % 9}", lang) for i in range(90) for lang in "ab"]
    texts, languages = language.train_on(spark.createDataFrame(rows, "text string, lang string"), 6)
    assert languages == ["a"] * 6 + ["b"] * 6 and len(set(texts[:6])) == len(set(texts[6:])) == 6


def test_texts_in_several_languages_stay(spark):
    # Made up for the test: three languages of words from alphabets of their own.
    draw = random.Random(6)
    write = lambda letters, n: " ".join("".join(draw.choices(letters, k=5)) for _ in range(n))
    a, b, c = "abcdefgh", "ijklmnop", "qrstuvwx"
    rows = [(i, write((a, b, c)[i % 3], 200), "abc"[i % 3]) for i in range(90)]
    mixed = " ".join([write(a, 430), write(b, 430), write(c, 430)])
    rows += [(100, mixed, None), (101, mixed, "a"), (102, "12 !!", "a"), (103, None, "a"), (104, write(c, 200), None)]
    kept = {r["doc_id"]: r["lang"] for r in corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, DOCS + ", lang string"), "").collect()}
    assert set(kept) == {*range(90), 100, 101, 104} and kept[101] == "a" and kept[104] == "c"


def test_texts_in_no_clear_language_go_whatever_their_label(spark, monkeypatch):
    # Made up for the test: texts that begin with x count as unclear.
    is_clear = lambda text, network: F.struct(F.lit("a").alias("lang"), F.lit(1.0).alias("score"), F.when(text.startswith("x"), 0.3).otherwise(0.9).alias("clear"))
    monkeypatch.setattr(language, "language_of", is_clear)
    rows = [(1, "x" * 40, "a"), (2, "x" * 40, None), (3, "b" * 40, "a"), (4, "x 12", "a"), (5, "x 12", None), (6, "b 12", None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, DOCS + ", lang string"), "").collect()
    assert {r["doc_id"] for r in kept} == {3, 4, 6}


def test_only_texts_with_personal_data_change(spark):
    # made-up addresses
    texts = [None, "", "no data", "room 12", "write to jo@example.com", "from 10.0.0.1 on"]
    rows = spark.createDataFrame(list(enumerate(texts)), DOCS).coalesce(1).withColumn("hidden", pii.without_personal_data(F.col("text")))
    assert [r["hidden"] for r in rows.orderBy("doc_id").collect()] == [pii.redact(t) for t in texts]


def test_weighted_signatures_are_unbiased():
    draw, errors = np.random.default_rng(0), []
    for _ in range(200):
        hashes, a = np.sort(draw.integers(0, 2**63, 50).astype(np.uint64)), draw.integers(0, 9, 50)
        b = np.where(draw.random(50) < 0.7, a, draw.integers(0, 9, 50))
        bags = [(hashes[c > 0], c[c > 0]) for c in (a, b)]
        one, other = bagminhash.signatures(bags)
        errors.append((one == other).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.012


@pytest.mark.parametrize("classes", [bagminhash.near_duplicates, fingerprints.similar_documents])
def test_near_duplicates_join_one_class(spark, classes):
    rows = []
    for i in range(20):
        base = words(i, 300)
        near = base[:150] + ["changed"] + base[151:]
        rows += [(3 * i, " ".join(base)), (3 * i + 1, "\n".join(near)), (3 * i + 2, " ".join(base))]
    rows += [(100, None), (101, ""), (102, "short text"), (103, "short  text"), (104, "other text")]
    got = dict(classes(spark.createDataFrame(rows, DOCS)).collect())
    assert got == {**{i: i // 3 * 3 for i in range(60)}, 100: 100, 101: 100, 102: 102, 103: 102, 104: 104}
    assert classes(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("room", [4096, 12])
def test_near_classes_follow_links_between_joined_and_other_members(spark, room, monkeypatch):
    # All share one key; texts are alike if they start at most 8 words apart, so only a chain joins them.
    monkeypatch.setattr(linking, "MOST_BITMAPS", room)
    monkeypatch.setattr(linking, "MOST_ELEMENTS", room * 100)
    starts = [*range(0, 240, 8), *range(300, 324, 8), *range(400, 1200, 10)]
    rows = [(i, " ".join(f"w{j}" for j in range(s, s + 100))) for i, s in enumerate(starts)]
    random.Random(3).shuffle(rows)
    near = linking.near_classes(spark.createDataFrame(rows, DOCS), lambda chunk: [np.array([7])] * len(chunk), np.unique, 0.85)
    got = {r["doc_id"]: r["class_id"] for r in near.collect()}
    assert got == {i: 0 if i < 30 else 30 if i < 33 else i for i, _ in rows}


def edited_copies(seed, n, size=170, least=1, most=8):
    """Copies of earlier copies, each with some words changed."""
    draw = random.Random(seed)
    texts = [words(seed, size)]
    while len(texts) < n:
        copy = list(draw.choice(texts))
        for _ in range(draw.randrange(least, most)):
            copy[draw.randrange(len(copy))] = f"n{draw.randrange(10**9)}"
        texts.append(copy)
    return texts


def components(n, linked):
    """Smallest member reachable from each of ``n``, by brute force."""
    found = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and found[i] != found[j]:
                low, high = sorted((found[i], found[j]))
                found = [low if f == high else f for f in found]
    return found


def test_documents_linked_by_ngrams_like_brute_force(spark):
    texts = edited_copies(1, 300) + edited_copies(2, 60, 12, 0, 2) + [words(i, i % 6) for i in range(40)]
    texts += [[w.upper() for w in texts[5]], texts[7] * 2, texts[7] * 3]
    sets = [{tuple(w.lower() for w in t[i:i + 4]) for i in range(max(1, len(t) - 3))} if t else set() for t in texts]
    want = components(len(texts), lambda i, j: 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) > 0)
    rows = [(i, " ".join(t) if t else None) for i, t in enumerate(texts)]
    got = {r[0]: tuple(r[1:]) for r in overlap.linked_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, want, strict=True))}
    assert len(set(want)) > 100 and overlap.linked_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_near_duplicates_in_a_dense_group_like_brute_force(spark):
    texts = edited_copies(4, 300)
    bags = [collections.Counter(tuple(t[i:i + 5]) for i in range(len(t) - 4)) for t in texts]
    want = components(len(texts), lambda i, j: (bags[i] & bags[j]).total() >= 0.8 * (bags[i] | bags[j]).total())
    got = dict(bagminhash.near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], DOCS)).collect())
    assert sum(got[i] == c for i, c in enumerate(want)) > 290


def test_next_documents_and_edits(spark):
    rows = [(i * 7 % 101, " ".join(words(i, i % 13 * 5))) for i in range(101)] + [(500, None)]
    got = {r["doc_id"]: r for r in fingerprints.edit_report(spark.createDataFrame(rows, DOCS), 6).collect()}
    ordered = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(got) == len(rows)
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert fingerprints.edit_report(spark.createDataFrame([], DOCS), 6).count() == 0


def test_nearest_vectors_like_brute_force(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(400, 12)).round(3)
    x[50:80] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (950, [0.0] * 12), (1000, [float("nan")] * 12), (1050, [None] * 12)]
    got = {}
    for r in neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    unit, hits = x / np.linalg.norm(x, axis=1)[:, None], 0
    for q in range(0, 400, 50):
        near = (unit @ unit[q]).round(12)
        near[q] = -2
        hits += len(set(np.lexsort((np.arange(400), -near))[:5]) & set(got[q]))
    assert set(got) == set(range(0, 400, 50)) and hits >= 36
    assert got[0] == [50, 51, 52, 53, 54] and got[50] == [0, 51, 52, 53, 54]


def test_nearest_among_many_nearly_equal_vectors(spark):
    draw = np.random.default_rng(4)
    x = np.concatenate([draw.normal(size=12) + draw.normal(size=(500, 12)) * 1e-3, draw.normal(size=(100, 12))])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = {}
    for r in neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    for q in range(0, 500, 50):
        assert got[q] == [i for i in np.argsort(-(unit @ unit[q])) if i != q][:5]


def test_words_of_texts():
    texts = ["a b  a", None, "", "é\x0ba", "x" * 3_000_000 + " y"]
    found = [h.tolist() for chunk in chunks(texts) for h in chunk]
    assert [len(f) for f in found] == [len(WORD.findall(t or "")) for t in texts]
    assert found[0][0] == found[0][2] == found[3][1] != found[0][1]


def test_hashing_words_takes_little_memory_however_many_texts():
    texts = ["some words of a text " * 100] * 3000
    tracemalloc.start()
    try:
        assert sum(len(hashes) for chunk in chunks(texts) for hashes in chunk) == 1_500_000
        assert tracemalloc.get_traced_memory()[1] < 25e6
    finally:
        tracemalloc.stop()


def test_keys_are_shuffled_once_to_find_the_shared_ones(spark):
    keys = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (3, 3), (3, 3)], "group long, id long")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shared = linking._shared(keys)
        assert shared._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        assert sorted(map(tuple, shared.select("group", "id").collect())) == [(1, 1), (1, 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
