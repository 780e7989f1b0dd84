"""Edge cases: merged titles, numeric and marker titles, bad records, empty input."""

from __future__ import annotations

import math
import os

import pytest

from linkrank.operators import graph as g
from linkrank.operators import rank as r
from linkrank.operators import wiki
from linkrank.plans.wiki_graph import build_wiki_graph


def records(spark, *xmls):
    return spark.createDataFrame([("f.xml", i, x) for i, x in enumerate(xmls)],
                                 "dump_file string, byte_offset bigint, xml string")


def page(title, body=None):
    text = "" if body is None else f"<text>{body}</text>"
    return f"<page><title>{title}</title>{text}</page>"


def test_records_sharing_a_title_merge(spark):
    wg = build_wiki_graph(records(spark, page("A B", "[[C]] [[D]]"), page("A_B", "[[C]]"),
                                  page("C", ""), page("D", "")))
    assert wg.n == 3
    degs = {x.title: x.out_degree for x in g.out_degrees(wg.edges, wg.pages).collect()}
    assert degs["A_B"] == 3
    _, states = r.run_ranking(wg.pages, wg.edges, snapshots=[1])
    got = {x.title: x.rank for x in states[1].collect()}
    assert math.isclose(got["A_B"], 0.05, abs_tol=1e-12)
    assert math.isclose(got["C"], 0.238888888889, abs_tol=1e-12)
    assert math.isclose(got["D"], 0.144444444444, abs_tol=1e-12)


def test_record_read_twice_counts_once(spark):
    df = spark.createDataFrame([("f.xml", 7, page("A", "[[A]]"))] * 2,
                               "dump_file string, byte_offset bigint, xml string")
    wg = build_wiki_graph(df)
    assert wg.n == 1 and wg.edges.count() == 1


def test_numeric_titles_are_ordinary(spark):
    wg = build_wiki_graph(records(spark, page("A", "[[1999]]"), page("1999", "[[A]]")))
    _, states = r.run_ranking(wg.pages, wg.edges, snapshots=[1, 8])
    for k in (1, 8):
        for x in states[k].collect():
            assert math.isclose(x.rank, 0.5, abs_tol=1e-15)


def test_marker_title_is_ordinary(spark):
    wg = build_wiki_graph(records(spark, page("$", "[[Ghost]]")))
    assert wg.n == 1 and wg.edges.count() == 0
    assert [x.title for x in wg.pages.collect()] == ["$"]


def test_bad_records_are_dropped_and_quarantined(spark):
    df = records(spark, "<page><id>1</id><text>[[A]]</text></page>", page("", "[[A]]"),
                 page("A"), page("B", "[[A]]"))
    wg = build_wiki_graph(df)
    assert sorted(x.title for x in wg.pages.collect()) == ["A", "B"]
    assert wg.edges.count() == 1
    _, bad = wiki.quarantine_bad_records(df)
    assert sorted((x.byte_offset, x.reason) for x in bad.collect()) == [(0, "no_title"),
                                                                       (1, "empty_title")]
