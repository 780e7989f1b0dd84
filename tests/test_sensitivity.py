"""Ranks for several dampings: against plain Python, against single rankings, and shared positions over many tasks."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from linkrank.jobs import export
from linkrank.operators import rank as r
from linkrank.operators import sensitivity
from linkrank.operators.order import shared_positions


def plain_ranks(pages: list[str], edges: list[tuple[str, str]], damping: float) -> dict[str, float]:
    ranks = dict.fromkeys(pages, 1 / len(pages))
    degree = {p: sum(s == p for s, _ in edges) for p in pages}
    for _ in range(8):
        ranks = {p: (1 - damping) / len(pages) + damping * sum(ranks[s] / degree[s] for s, d in edges if d == p)
                 for p in pages}
    return ranks


def plain_position(values: list[float], own: float) -> int:
    return 1 + sum(v > own and v - own >= 1e-9 * v for v in values)


def test_moves_equal_plain_python(spark):
    rng = random.Random(5)
    pages = [f"p{i}" for i in range(30)]
    edges = [(f"p{rng.randrange(20)}", f"p{int(30 * rng.random() ** 2)}") for _ in range(90)]
    graph = r.prepare_graph(spark.createDataFrame([(p,) for p in pages], "title string"),
                            spark.createDataFrame(edges, "src string, dst string"))
    expected = {d: plain_ranks(pages, edges, d / 100) for d in (80, 85, 90)}
    rows = sensitivity.rank_moves(graph).collect()
    assert sorted(row.title for row in rows) == sorted(pages)
    for row in rows:
        for d, ranks in expected.items():
            assert row[f"rank_{d}"] == pytest.approx(ranks[row.title], rel=1e-12)
            assert row[f"position_{d}"] == plain_position(list(ranks.values()), ranks[row.title])
        assert row.change_80_85 == row.position_80 - row.position_85
        assert row.change_85_90 == row.position_85 - row.position_90
    assert any(row.change_80_85 for row in rows)


def test_no_pages_give_no_rows(spark):
    graph = r.prepare_graph(spark.createDataFrame([], "title string"), spark.createDataFrame([], "src string, dst string"))
    assert sensitivity.rank_moves(graph).collect() == []


def test_middle_damping_is_the_ordinary_rank(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    usual = export.rank_iterations(spark, tables).where("iteration = 8").select("title", "rank")
    both = export.rank_sensitivity(spark, tables).join(usual, "title", "full")
    off = F.abs(F.col("rank") - F.col("rank_85")) > 1e-12 * F.col("rank")
    assert both.where(F.col("rank").isNull() | F.col("rank_85").isNull() | off).count() == 0


def test_equal_values_share_a_position_over_many_tasks(spark):
    values = [0.5] * 70 + [0.5 * (1 + 1e-12)] * 30 + [0.4] * 3 + [0.9, 0.1]
    rows = [(g, v + g * (v > 0.8), i) for g in (0, 1) for i, v in enumerate(values)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        found = shared_positions(spark.createDataFrame(rows, "g int, v double, i int"), "g", "v", "i", 1e-9).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(found) == len(rows)
    for row in found:
        assert row.position == plain_position([v for g, v, _ in rows if g == row.g], row.v), row
