"""Rank a graph with several dampings at once and see which pages move.

With ``w0`` = 1/N on every page and ``wk`` what arrives when all of ``wk-1`` is
passed on along the links, the rank after ``n`` updates with damping ``d`` is
``(1 - d) * (w0 + d * w1 + ... + d^(n-1) * wn-1) + d^n * wn``. So the links carry
one number each per update, whatever the number of dampings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators import rank as r
from linkrank.operators.order import shared_positions

DAMPINGS = (0.80, 0.85, 0.90)
#: Ranks that are this close, relative to the greater one, share a position.
SAME_RANK = 1e-9


def ranks_by_damping(graph: r.RankGraph, dampings: tuple[float, ...] = DAMPINGS,
                     iterations: int = r.ITERATIONS) -> DataFrame:
    """(key, rank_0, rank_1, ...): each page's rank for each damping after the last update."""
    if not graph.n:
        return graph.pages.select("key", *(F.lit(None).cast("double").alias(f"rank_{i}") for i in range(len(dampings))))
    walks = [r.initial_ranks(graph)]
    for k in range(1, iterations + 1):
        walks.append(r.checkpoint_state(k, r.update_ranks(graph, walks[-1], damping=1.0)))
    weighted = [walk.select("key", *(
        (F.col("rank") * F.lit(d ** k * (1.0 if k == iterations else r.teleport(d)))).alias(f"rank_{i}")
        for i, d in enumerate(dampings))) for k, walk in enumerate(walks)]
    return reduce(DataFrame.unionByName, weighted).groupBy("key").agg(
        *(F.sum(f"rank_{i}").alias(f"rank_{i}") for i in range(len(dampings))))


def rank_moves(graph: r.RankGraph, dampings: tuple[float, ...] = DAMPINGS, iterations: int = r.ITERATIONS) -> DataFrame:
    """Ranks, positions and changes of position for each damping, side by side.

    Columns, for dampings of 0.80 and 0.85: title, rank_80, rank_85,
    position_80, position_85, change_80_85. A position is 1 plus the number of
    pages with a greater rank; a positive change means that the page rises.
    """
    ranks = ranks_by_damping(graph, dampings, iterations)
    labels = [f"{round(100 * d)}" for d in dampings]
    each = ranks.select("key", F.posexplode(F.array(*(f"rank_{i}" for i in range(len(dampings))))).alias("run", "rank"))
    placed = shared_positions(each, "run", "rank", "key", SAME_RANK)
    wide = placed.groupBy("key").agg(
        *(F.max(F.when(F.col("run") == i, F.col("rank"))).alias(f"rank_{d}") for i, d in enumerate(labels)),
        *(F.max(F.when(F.col("run") == i, F.col("position"))).alias(f"position_{d}") for i, d in enumerate(labels)))
    return wide.join(graph.titles, "key").select(
        "title", *(f"rank_{d}" for d in labels), *(f"position_{d}" for d in labels),
        *((F.col(f"position_{a}") - F.col(f"position_{b}")).alias(f"change_{a}_{b}") for a, b in zip(labels, labels[1:])))
