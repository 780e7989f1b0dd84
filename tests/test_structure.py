"""Jobs on the link structure against answers worked out by hand and by plain Python."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from math import isclose

import pytest

from linkrank.functions import markup
from linkrank.jobs import records
from linkrank.operators.redirects import follow_redirects
from linkrank.operators.related import related_pages


def graph(spark, titles, links):
    return (spark.createDataFrame([(t,) for t in titles], "title string"),
            spark.createDataFrame(links, "src string, dst string"))


def reach(starts, follow):
    seen, left = set(starts), list(starts)
    while left:
        for page in follow[left.pop()] - seen:
            seen.add(page)
            left.append(page)
    return seen


def plain_bow_tie(titles, links):
    out, back = defaultdict(set), defaultdict(set)
    for a, b in links:
        out[a].add(b)
        back[b].add(a)
    core = min((reach([t], out) & reach([t], back) for t in titles), key=lambda pages: (-len(pages), min(pages)))
    before, after = reach(core, back), reach(core, out)
    near = reach(core, defaultdict(set, {t: out[t] | back[t] for t in titles}))
    return {t: "core" if t in core else "in" if t in before else "out" if t in after else "side" if t in near else "island"
            for t in titles}


@pytest.fixture(scope="module")
def odd(spark, data_root):
    """The folder of small tables, its page titles and its links between pages."""
    tables = os.path.join(data_root, "odd")
    titles = {r.title for r in records.page_vertices(spark, tables).collect()}
    links = [(r.src, r.dst) for r in records.distinct_links(spark, tables).collect()]
    return tables, titles, links


def plain_ranks(titles, links, start=None):
    """Ranks after eight updates, restarting at ``start`` (default: all pages)."""
    start = start or titles
    base = {t: 1 / len(start) if t in start else 0.0 for t in titles}
    degree = defaultdict(int)
    for a, _ in links:
        degree[a] += 1
    ranks = base
    for _ in range(8):
        received = defaultdict(float)
        for a, b in links:
            received[b] += ranks[a] / degree[a]
        ranks = {t: 0.15 * base[t] + 0.85 * received[t] for t in titles}
    return ranks


def plain_related(links, k):
    linkers = defaultdict(set)
    for a, b in links:
        linkers[b].add(a)
    found = set()
    for page, mine in linkers.items():
        near = sorted((-len(mine & other) / len(mine | other), -len(mine & other), title)
                      for title, other in linkers.items() if title != page and mine & other)
        found |= {(page, i, title, -shared, -similarity) for i, (similarity, shared, title) in enumerate(near[:k], 1)}
    return found


def test_related_pages_of_a_long_list(spark):
    """A page that links to very many others is paired in small blocks, and its entries count as one kind."""
    links = [("list", f"entry{i:03}") for i in range(300)] + [("other", f"entry{i:03}") for i in range(0, 300, 7)]
    links += [(f"own{i}", f"entry{i:03}") for i in range(0, 300, 11)]
    titles = sorted({t for link in links for t in link})
    rows = [tuple(r) for r in related_pages(*graph(spark, titles, links), k=4, block=5).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_related(links, 4)


def test_titles_are_not_sent_with_pairs_of_related_pages(spark):
    """Pairs are found once, and only those that are listed meet their titles."""
    links = [(f"s{i % 9}", f"p{i % 20}") for i in range(90)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = related_pages(*graph(spark, sorted({t for link in links for t in link}), links))
        plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    counted = [i for i, line in enumerate(plan) if re.search(r"Aggregate \[kind#\d+, other#\d+\]", line)]
    limited = max(i for i, line in enumerate(plan[:counted[0]]) if "WindowGroupLimit [kind#" in line)
    assert len(counted) == 1 and not any("members#" in line for line in plan[limited:counted[0]])


def wiki(spark, folder, pages):
    """A table of invented records, one for each (title, text)."""
    rows = [("made-up.xml", i, f"<page><title>{t}</title><text>{text}</text></page>") for i, (t, text) in enumerate(pages)]
    spark.createDataFrame(rows, "dump_file string, byte_offset bigint, xml string").write.parquet(f"{folder}/wiki_records.parquet")
    return folder


def test_long_ways_of_redirects_keep_their_partitions(spark):
    ways = [(f"R{i}", f"R{i + 1}") for i in range(40)] + [("Loop1", "Loop2"), ("Loop2", "Loop1")]
    found = follow_redirects(spark.createDataFrame(ways, "title string, destination string"))
    assert {r.title: r.end for r in found.collect()} == {a: None if a.startswith("Loop") else "R40" for a, _ in ways}
    assert found.rdd.getNumPartitions() <= 8
