"""Physical plans: no Python on the ranking path, edges never reshuffled."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkrank.jobs import export, records
from linkrank.operators import graph as g
from linkrank.operators import rank as r


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def static_plans(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def graph(spark):
    pages = spark.createDataFrame([(f"p{i}",) for i in range(40)], "title string")
    edges = spark.createDataFrame([(f"p{i}", f"p{(i * 7) % 40}") for i in range(200)],
                                  "src string, dst string")
    return r.prepare_graph(pages, edges)


def edge_scan_is_not_reshuffled(text: str) -> bool:
    lines = text.splitlines()
    scans = [i for i, line in enumerate(lines)
             if "InMemoryTableScan" in line and "dst#" in line and "src#" in line]
    assert scans, text
    for i in scans:
        depth = len(lines[i]) - len(lines[i].lstrip(" :+-"))
        for j in range(i - 1, -1, -1):
            d = len(lines[j]) - len(lines[j].lstrip(" :+-"))
            if d < depth:
                if "Join" in lines[j]:
                    break
                if "Exchange" in lines[j]:
                    return False
                depth = d
    return True


def test_update_plan(spark, static_plans):
    gr = graph(spark)
    ranks = r.initial_ranks(gr)
    step = r.update_ranks(gr, ranks)
    text = plan_text(step)
    assert "Python" not in text
    assert edge_scan_is_not_reshuffled(text)


def test_links_are_looked_up_without_being_sorted(spark, static_plans):
    """Sorting all links of a task takes more memory than a table of its pages."""
    gr = graph(spark)
    update = plan_text(r.update_ranks(gr, r.initial_ranks(gr)))
    assert "ShuffledHashJoin [src#" in update and "Sort [src#" not in update
    pages = spark.range(40).selectExpr("concat('p', id) as title")
    links = spark.range(200).selectExpr("concat('p', id % 40) as src", "concat('p', id % 50) as dst")
    red = plan_text(g.drop_red_links(links, pages, pages_bytes=10**12))
    assert "ShuffledHashJoin" in red and "Sort [" not in red and "SortMergeJoin" not in red
    gr.release()


def test_plan_size_constant_over_iterations(spark, static_plans):
    gr = graph(spark)
    sizes = []
    ranks = r.initial_ranks(gr)
    for k in range(1, 5):
        ranks = r.checkpoint_state(k, r.update_ranks(gr, ranks))
        sizes.append(len(plan_text(r.update_ranks(gr, ranks)).splitlines()))
    assert len(set(sizes)) == 1


def test_page_texts_are_not_shuffled(spark, static_plans, data_root):
    """Only keys are grouped to find records that were read twice."""
    lines = plan_text(records.parse_pages(spark, f"{data_root}/sf0.001")).splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "xml#" in line]
    assert len(scans) == 1
    depth = len(lines[scans[0]]) - len(lines[scans[0]].lstrip(" :+-"))
    for line in reversed(lines[:scans[0]]):
        above = len(line) - len(line.lstrip(" :+-"))
        if above < depth:
            assert "Exchange" not in line
            depth = above


def test_links_to_a_hub_are_spread_when_red_links_go(spark):
    pages = spark.createDataFrame([(f"P{i}",) for i in range(50)], "title string")
    edges = spark.range(20_000).selectExpr(
        "concat('P', id) as src", "case when id % 2 = 0 then 'P0' when id % 20 = 1 then 'Red' when id % 20 = 3 then null "
                                  "else concat('P', id % 60) end as dst")
    conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        kept = g.drop_red_links(edges, pages, pages_bytes=10**12)
        want = g.drop_red_links(edges, pages, pages_bytes=0)
        assert kept.columns == ["src", "dst"] and kept.count() == want.count() and kept.exceptAll(want).isEmpty()
        sizes = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < 0.3 * sum(sizes)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_preparing_a_graph_makes_its_edges_once(spark):
    made = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    pages = spark.createDataFrame([(f"P{i}",) for i in range(10)], "title string")
    edges = spark.range(100).selectExpr("concat('P', id % 7) as src", "concat('P', id % 10) as dst") \
        .mapInArrow(counted, "src string, dst string")
    graph = r.prepare_graph(pages, edges)
    assert graph.titles.count() == 10 and graph.edges.count() == 100
    assert made.value == 100
    graph.release()


def test_red_links_go_in_more_tasks_if_there_are_more_links(spark, monkeypatch):
    monkeypatch.setattr(g, "EDGES_PER_TASK", 500)
    pages = spark.createDataFrame([(f"P{i}",) for i in range(3000)], "title string")
    edges = spark.range(20_000).selectExpr("concat('P', id % 100) as src", "concat('P', id % 4000) as dst")
    kept = g.drop_red_links(edges, pages, pages_bytes=10**12)
    sizes = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 15_000 and max(sizes) < 1000


def test_edges_lie_in_no_more_partitions_with_more_shuffle_partitions(spark, static_plans):
    """More partitions of edges would send more sums for the same links."""
    edges = spark.range(5000).selectExpr("concat('P', id % 97) as src", "concat('P', id % 89) as dst")
    pages = edges.select(F.col("src").alias("title")).distinct()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        graph = r.prepare_graph(pages, edges)
        assert graph.edges.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        assert edge_scan_is_not_reshuffled(plan_text(r.update_ranks(graph, r.initial_ranks(graph))))
        graph.release()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_titles_are_joined_once_to_the_ranks_of_all_iterations(spark, static_plans, data_root):
    plan = plan_text(export.rank_iterations(spark, f"{data_root}/sf0.001"))
    assert sum("Join" in line for line in plan.splitlines()) == 1
