"""Reports over current answers, graph jobs and learned labels."""

from __future__ import annotations

from collections import defaultdict

from marketlens.operators import graphs as G
from marketlens.operators import reports as R
from marketlens.plans import answer_jobs, report_jobs


def test_components_match_union_find(spark):
    edges = [("b", "c"), ("c", "d"), ("x", "y"), ("e", "d")]
    nodes = spark.createDataFrame([(n,) for n in "abcdexyz"], "node string")
    got = {r.node: (r.component, r.size) for r in G.connected_components(
        nodes, spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == {"a": ("a", 1), "b": ("b", 4), "c": ("b", 4), "d": ("b", 4), "e": ("b", 4),
                   "x": ("x", 2), "y": ("x", 2), "z": ("z", 1)}


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("a", "c", 1.0)]
    nodes = ["a", "b", "c", "d"]
    got = {r.node: r.rank for r in G.pagerank(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    nbr = defaultdict(dict)
    for s, d, w in edges:
        nbr[s][d] = w
        nbr[d][s] = w
    rank = {n: 1 / 4 for n in nodes}
    for _ in range(500):
        dangling = sum(rank[n] for n in nodes if not nbr[n])
        rank = {v: 0.15 / 4 + 0.85 * (sum(rank[u] * nbr[u][v] / sum(nbr[u].values())
                                         for u in nbr[v]) + dangling / 4) for v in nodes}
    assert abs(sum(got.values()) - 1) < 1e-9
    for n in nodes:
        assert abs(got[n] - rank[n]) < 1e-8


def test_pagerank_matches_direct_solve_on_random_graph(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    nodes = [f"n{i}" for i in range(60)]
    pairs = {}
    for _ in range(150):
        a, b = sorted(rng.choice(40, 2, replace=False))   # n40..n59 stay isolated
        pairs[(nodes[a], nodes[b])] = float(rng.integers(1, 6))
    for i in range(1, 40, 3):                              # a hub linked to every third node
        pairs[("n0", nodes[i])] = 9.0
    got = {r.node: r.rank for r in G.pagerank(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame([(a, b, w) for (a, b), w in pairs.items()],
                              "src string, dst string, weight double")).collect()}
    n = len(nodes)
    idx = {v: i for i, v in enumerate(nodes)}
    w = np.zeros((n, n))
    for (a, b), x in pairs.items():
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = x
    out = w.sum(axis=1)
    trans = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    # rank = 0.15/N + 0.85 * (trans^T rank + isolated mass / N), with ranks summing to 1.
    m = 0.85 * (trans.T + np.outer(np.ones(n), out == 0) / n)
    rank = np.linalg.solve(np.eye(n) - m, np.full(n, 0.15 / n))
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in nodes:
        assert abs(got[v] - rank[idx[v]]) < 1e-9


def test_current_reports_follow_definitions(spark, sf001):
    current = answer_jobs.current_answers(spark, sf001).collect()
    latest = {r.url: r.response_id for r in answer_jobs.latest_answer_per_article(spark, sf001).collect()}
    assert {r.link: r.response_id for r in current} == latest
    pairs = defaultdict(set)
    for r in current:
        inv = sorted(set(r.investors or []))
        for i, a in enumerate(inv):
            for b in inv[i + 1:]:
                pairs[(a, b)].add(r.article_id)
    got = {(r.investor_a, r.investor_b): r.n_articles
           for r in report_jobs.investor_coinvestment_pairs(spark, sf001).collect()}
    assert got == {k: len(v) for k, v in pairs.items()}
    stages = defaultdict(lambda: [set(), 0, None])
    for r in current:
        if r.funding_rounds and r.financial_metrics:
            amount = max(r.financial_metrics)
            for s in set(r.funding_rounds):
                stages[s][0].add(r.article_id)
                stages[s][1] += amount
                stages[s][2] = amount if stages[s][2] is None else max(stages[s][2], amount)
    got = {r.stage: (r.n_articles, r.total_amount, r.max_amount)
           for r in report_jobs.funding_amount_by_stage(spark, sf001).collect()}
    assert got == {k: (len(v[0]), v[1], v[2]) for k, v in stages.items()}


def test_weekly_change_fills_gaps(spark):
    import datetime as dt
    rows = [("a", dt.date(2025, 1, 6), ["T"]), ("b", dt.date(2025, 1, 22), ["T", "T"])]
    df = spark.createDataFrame(rows, "article_id string, publication_date date, trends array<string>")
    got = [(str(r.week), r.n_articles, r.change) for r in R.weekly_trend_change(df).orderBy("week").collect()]
    assert got == [("2025-01-06", 1, None), ("2025-01-13", 0, -1), ("2025-01-20", 1, 1)]
