"""Jobs whose output SQL cannot state exactly: estimates and printed doubles.

Estimates are checked against the exact answer within their allowed error;
written text is read back and compared with the rows it was written from.
"""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from linkrank.jobs import export, lists, records
from linkrank.operators import graph as g


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_targets_estimate(spark, tables):
    est = records.approx_distinct_targets(spark, tables).first()["distinct_targets"]
    exact = records.distinct_links(spark, tables).select("dst").distinct().count()
    assert abs(est - exact) <= 0.02 * exact


def _position_ok(values, q, v, tolerance):
    """Some occurrence of v sits within tolerance of position q * N."""
    n = len(values)
    spots = [i + 1 for i, x in enumerate(values) if x == v]
    return spots and min(abs(i - q * n) for i in spots) <= tolerance * n + 1


def test_indegree_quantiles(spark, tables):
    got = {r.q: r.in_degree for r in export.approx_indegree_quantiles(spark, tables).collect()}
    eg = export.export_graph(spark, tables)
    values = sorted(r.in_degree for r in g.in_degrees(eg.edges, eg.pages).collect())
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for q, v in got.items():
        assert _position_ok(values, q, v, 0.001), (q, v)


def test_rank_quantiles(spark, tables):
    got = {r.q: r.rank for r in export.approx_rank_quantiles(spark, tables).collect()}
    exact = sorted(r.rank for r in export.rank_iterations(spark, tables)
                   .where(F.col("iteration") == 8).collect())
    for q, v in got.items():
        near = [x for x in exact if math.isclose(x, v, rel_tol=1e-9)]
        assert near, (q, v)
        assert _position_ok(exact, q, near[0], 0.001), (q, v)


def test_written_ranking_is_one_ordered_file(spark, tables):
    lines = records.write_ranking(spark, tables).orderBy("position").collect()
    report = records.rank_wiki_records(spark, tables).orderBy("position").collect()
    assert [r.position for r in lines] == [r.position for r in report]
    for line, row in zip(lines, report):
        title, rank = line.line.split("\t")
        assert title == row.title
        assert math.isclose(float(rank), row.rank, rel_tol=1e-9)
