"""Rank laws on random graphs, checked against a plain Python computation."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from linkrank.operators import rank as r


def brute_force(pages, edges, iterations, damping=0.85, initial=None, start=0, n=None):
    """The update rule, evaluated directly (the trusted, slow way)."""
    n = n or len(pages)
    deg = {p: 0 for p in pages}
    for s, _ in edges:
        deg[s] += 1
    ranks = dict(initial) if initial else {p: 1.0 / n for p in pages}
    history = {start: dict(ranks)}
    for k in range(start + 1, iterations + 1):
        recv = {p: 0.0 for p in pages}
        for s, d in edges:
            if ranks.get(s) is not None:
                recv[d] += ranks[s] / deg[s]
        ranks = {p: 0.15 / n + recv[p] * damping for p in pages}
        history[k] = dict(ranks)
    return history


def random_graph(seed):
    rng = random.Random(seed)
    pages = [f"p{i}" for i in range(rng.randint(1, 30))]
    edges = [(rng.choice(pages), rng.choice(pages)) for _ in range(rng.randint(0, 80))]
    # A hub that receives a large share of the links.
    edges += [(rng.choice(pages), pages[0]) for _ in range(rng.randint(0, 40))]
    return pages, edges


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_matches_brute_force_and_laws(spark, seed):
    pages, edges = random_graph(seed)
    pdf = spark.createDataFrame([(p,) for p in pages], "title string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    graph, states = r.run_ranking(pdf, edf, snapshots=range(0, 9))
    expect = brute_force(pages, edges, 8)
    n = len(pages)
    totals = {}
    dead = {}
    for k in range(0, 9):
        got = {x.title: (x.rank, x.out_degree) for x in states[k].collect()}
        assert set(got) == set(pages)
        for p in pages:
            assert math.isclose(got[p][0], expect[k][p], rel_tol=1e-12, abs_tol=1e-15)
            if k:
                assert got[p][0] >= 0.15 / n - 1e-15
        totals[k] = sum(v[0] for v in got.values())
        dead[k] = sum(v[0] for v in got.values() if v[1] == 0)
    for k in range(1, 9):
        assert math.isclose(totals[k], 0.15 + 0.85 * (totals[k - 1] - dead[k - 1]), rel_tol=1e-9)


def test_resuming_equals_an_unbroken_run(spark):
    pages, edges = random_graph(11)
    pdf = spark.createDataFrame([(p,) for p in pages], "title string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    graph, states = r.run_ranking(pdf, edf, snapshots=[3, 8])
    saved = states[3].select("title", "rank")
    resumed = r.iterate(graph, initial=saved, start=3)[8]
    a = {x.title: x.rank for x in states[8].collect()}
    b = {x.title: x.rank for x in resumed.collect()}
    assert a.keys() == b.keys()
    assert all(math.isclose(a[t], b[t], rel_tol=1e-12) for t in a)


def test_hot_sources_are_spread_and_ranks_unchanged(spark):
    # One source holds most of the edges, so it is split over buckets.
    pages = [f"q{i}" for i in range(50)]
    edges = [("q0", pages[i % 50]) for i in range(3000)] + [(p, "q1") for p in pages]
    pdf = spark.createDataFrame([(p,) for p in pages], "title string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    graph = r.prepare_graph(pdf, edf, partitions=16)
    assert graph.hot_count == 1
    hub = graph.edges.where(F.col("src") == graph.key_of(F.lit("q0")))
    buckets = hub.select("bucket").distinct().count()
    assert buckets > 1
    got = {x.title: x.rank for x in r.iterate(graph)[8].collect()}
    expect = brute_force(pages, edges, 8)[8]
    assert all(math.isclose(got[p], expect[p], rel_tol=1e-12) for p in pages)


def test_no_pages(spark):
    pdf = spark.createDataFrame([], "title string")
    edf = spark.createDataFrame([], "src string, dst string")
    graph, states = r.run_ranking(pdf, edf)
    assert graph.n == 0 and states[8].count() == 0
    assert r.report(states[8].select("title", "rank"), 0).count() == 0


def test_title_keys_give_the_same_ranks(spark):
    pages, edges = random_graph(7)
    pdf = spark.createDataFrame([(p,) for p in pages], "title string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    hashed = r.prepare_graph(pdf, edf)
    plain = r.prepare_graph(pdf, edf, hash_keys=False)
    assert hashed.hashed and not plain.hashed
    a = {x.title: x.rank for x in r.iterate(hashed)[8].collect()}
    b = {x.title: x.rank for x in r.iterate(plain)[8].collect()}
    assert a.keys() == b.keys()
    assert all(math.isclose(a[t], b[t], rel_tol=1e-12) for t in a)
