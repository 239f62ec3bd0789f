"""Connected components, spelling clusters, device groups, sessions and label propagation
against brute-force versions on small generated inputs (odd rows included)."""

import datetime as dt
import random

from tvlens.functions.text import fold_text
from tvlens.operators import clusters, graph, propagation, sessions


def brute_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(200)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(150)]
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(100, 140)]  # a long chain
    df = spark.createDataFrame(edges, "u string, v string")
    nd = spark.createDataFrame([(n,) for n in nodes], "node string")
    got = {r.node: r.component for r in graph.connected_components(df, nd).collect()}
    assert got == brute_components(edges, nodes)


def test_components_on_star_shaped_and_chain_inputs(spark):
    shapes = [
        [(1, 2)],                                              # one edge, already a star
        [(2, 1), (3, 1), (4, 1)],                              # a star around its smallest node
        [(5, i) for i in (1, 2, 3, 4, 6, 7, 8)],               # a hub that is not the smallest
        [(i + 1, i) for i in range(30)],                       # a chain, larger to smaller
        [(i, i + 1) for i in range(40, 70)] + [(70, 40)],      # a ring
        [(1, 1), (2, 3), (3, 2), (2, 3), (9, 9)],              # self loops and repeated edges
    ]
    for edges in shapes:
        nodes = sorted({n for e in edges for n in e} | {100})  # 100 is isolated
        df = spark.createDataFrame(edges, "u int, v int")
        nd = spark.createDataFrame([(n,) for n in nodes], "node int")
        got = {r.node: r.component for r in graph.connected_components(df, nd).collect()}
        assert got == brute_components(edges, nodes), edges


def test_device_groups(spark):
    rows = [("A", "aa01"), ("B", "AA01"), ("B", "bb02"), ("C", "BB02"), ("D", "dd04"), ("E", None),
            ("A", "aa01"), ("F", "ff06"), ("F", "ff07")]
    got = {r.Contract: (r.group_id, r.group_size, r.boxes) for r in clusters.shared_device_groups(
        spark.createDataFrame(rows, "Contract string, Mac string")).collect()}
    assert got == {"A": ("A", 3, 2), "B": ("A", 3, 2), "C": ("A", 3, 2), "D": ("D", 1, 1), "F": ("F", 1, 2)}


def lev1(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    s, t = sorted((a, b), key=len)
    return any(t[:i] + t[i + 1:] == s for i in range(len(t)))


def test_spelling_clusters_match_brute_force(spark):
    # made-up typed titles: spacing variants, one-letter typos, short words
    words = ["nguoi phan xu", "nguoiphan xu", "nguoi phan su", "nguoi phan", "running man",
             "runing man", "runningman", "abcd", "abce", "vtv3", "vtv 3", "vtv4", "a", "harry potter",
             "hary potter", "harry pottr", "harry pott", "x y z", "xyz"]
    norms = sorted({fold_text(w) for w in words})
    edges = [(a, b) for a in norms for b in norms if a < b and (
        a.replace(" ", "") == b.replace(" ", "") or (min(len(a), len(b)) >= 5 and lev1(a, b)))]
    expect = brute_components(edges, norms)
    df = spark.createDataFrame([(n,) for n in norms], "keyword_norm string")
    got = {r.keyword_norm: r.cluster_id for r in clusters.spelling_clusters(df).collect()}
    assert got == expect


def brute_sessions(rows, gap=dt.timedelta(minutes=30)):
    out = []
    by_user = {}
    for u, ts, kw in rows:
        if u is not None and ts is not None:
            by_user.setdefault(u, []).append((ts, kw))
    for u, evs in by_user.items():
        evs.sort(key=lambda e: e[0])
        cur = [evs[0]]
        for e in evs[1:]:
            if e[0] - cur[-1][0] > gap:
                out.append((u, cur))
                cur = []
            cur.append(e)
        out.append((u, cur))
    return {(u, c[0][0], c[-1][0], len(c), len({k for _, k in c if k is not None})) for u, c in out}


def test_sessions_match_brute_force(spark):
    rnd = random.Random(5)
    base = dt.datetime(2022, 6, 1, 22, 0)
    rows = []
    for _ in range(400):
        u = rnd.choice([1, 2, 3, None])
        ts = base + dt.timedelta(minutes=rnd.choice([0, 10, 29, 30, 31, 45, 59, 60, 61, 90, 150, 300]) * rnd.random() * 3)
        rows.append((u, ts.replace(microsecond=0), rnd.choice(["a", "b", None, "c"])))
    rows += [(7, base, "x"), (7, base + dt.timedelta(minutes=30), "y"), (7, base + dt.timedelta(minutes=61), "x")]
    rows += [(8, None, "z")]
    df = spark.createDataFrame(rows, "user_id bigint, searched_at timestamp_ntz, keyword string")
    got = {tuple(r) for r in sessions.search_sessions(df, 30).collect()}
    assert got == brute_sessions(rows)


def brute_propagation(members, seeds, rounds=30):
    nodes = sorted({n for _, n in members})
    sess = {}
    for s, n in set(members):
        sess.setdefault(s, set()).add(n)
    w = {}
    for ns in sess.values():
        for a in ns:
            for b in ns:
                if a != b:
                    w[(a, b)] = w.get((a, b), 0) + 1
    state = {n: seeds.get(n) for n in nodes}
    for _ in range(rounds):
        nxt = {}
        for n in nodes:
            if n in seeds:
                nxt[n] = seeds[n]
                continue
            score = {}
            for (a, b), x in w.items():
                if a == n and state[b] is not None:
                    score[state[b]] = score.get(state[b], 0) + x
            nxt[n] = min(score, key=lambda c: (-score[c], c)) if score else state[n]
        if nxt == state:
            break
        state = nxt
    return state


def test_propagation_matches_brute_force(spark):
    rnd = random.Random(11)
    nodes = [f"k{i}" for i in range(30)]
    members = [(f"s{rnd.randrange(25)}", rnd.choice(nodes)) for _ in range(120)]
    seeds = {"k0": "Drama", "k1": "Action", "k2": "Drama", "k3": "Music"}
    m = spark.createDataFrame(members, "session string, node string")
    sd = spark.createDataFrame(list(seeds.items()), "node string, category string")
    got = {r.node: r.category for r in propagation.propagate_labels(m, sd, 30).collect()}
    assert got == brute_propagation(members, seeds)
