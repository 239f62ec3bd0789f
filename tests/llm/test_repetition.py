"""Periodic stretches and collocations against brute force, on small rows made up for the tests."""

import collections
import hashlib
import random
import re

import numpy as np

from tvlens.llm import periodic, phrases, queries
from tvlens.llm.words import WORD_PATTERN


def runs_of(words):
    """Start, length and smallest period of every run, by comparing all distances."""
    found, n = {}, len(words)
    for p in range(1, n // 2 + 1):
        i = 0
        while i + p < n:
            start = i
            while i + p < n and words[i] == words[i + p]:
                i += 1
            if i - start + p >= max(12, 2 * p):
                found.setdefault((start, i - start + p), p)
            i += 1
    return sorted((s, length, p) for (s, length), p in found.items())


def periodic_words(draw):
    n, letters = draw.randrange(90), draw.choice([1, 2, 3, 20])
    words = [draw.randrange(letters) for _ in range(n)]
    if n > 20 and draw.random() < 0.6:
        first = draw.randrange(n)
        period = 1 + (n - first) // draw.randrange(2, 8)
        words[first:] = [words[first + i % period] for i in range(n - first)]
    return words


def test_runs_like_brute_force():
    draw = random.Random(1)
    for _ in range(400):
        words = periodic_words(draw)
        hashes = np.array(words, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        assert [tuple(r) for r in periodic.find_runs(hashes, len(words)).tolist()] == runs_of(words)


def test_report_of_repetitions(spark):
    draw = random.Random(2)
    rows = [(i, " \t\n"[i % 3].join(f"é{w}" for w in periodic_words(draw))) for i in range(200)]
    rows += [(200, None), (201, ""), (202, " \n"), (203, "long " * 30_000), (203, "long " * 30_000)]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for i, text in rows:
        words = re.findall(WORD_PATTERN, text or "") if i != 203 else []
        runs = runs_of(words) if i != 203 else [(0, 30_000, 1)]
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        gone = {w for s, length, p in runs for w in range(s + p, s + length)}
        kept = " ".join(w for j, w in enumerate(words) if j not in gone) if i != 203 else "long"
        want.append((i, len(runs), *best, best[1] and 1000 * best[1] // best[2], digest("".join("%d,%d,%d\n" % r for r in runs)), digest(kept)))
    got = queries.repetition_report(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert queries.repetition_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_collocations_like_brute_force(spark, monkeypatch):
    monkeypatch.setattr(phrases, "MOST_BITS", 64)  # lets everything through, which must not change the result
    draw = random.Random(3)
    common = ["new york city hall", "Of the", "of the", "ice cream", "a a a", "x"]
    rows = [(draw.choice(["en", "de", None]), "".join(draw.choice(common) + draw.choice([" ", " ", "  ", "\t", ", ", ".", "\n", ";"]) for _ in range(60)))
            for _ in range(120)] + [("en", None), ("en", ""), ("fr", "ice cream"), (None, "...")]
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").lower()):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    want = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if a >= 50 and len(p) > 1}
        inside = {p[i:i + n] for p, a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if a >= f[p[i:i + n]]}
        scored = []
        for p in found.keys() - inside:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p), f[p[:k]], f[p[k:]]))
        want += [(lang, i, p, -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:20], 1)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert len(want) > 30 and sorted(map(tuple, phrases.collocations(docs, least=50, top=20).collect())) == sorted(want)
    assert phrases.collocations(docs.limit(0)).count() == 0
