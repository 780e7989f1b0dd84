"""Text formats: double printing, list and state lines, round trips."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.functions.text import format_double
from linkrank.operators import graph as g
from linkrank.sources import sinks


def test_format_double_layout():
    assert format_double(0.0037) == "0.0037"
    assert format_double(3.75e-8) == "3.75E-8"
    assert format_double(1e-3) == "0.001"
    assert format_double(9.99e-4) == "9.99E-4"
    assert format_double(1e7) == "1.0E7"
    assert format_double(9999999.0) == "9999999.0"
    assert format_double(1.0) == "1.0"
    assert format_double(100.0) == "100.0"
    assert format_double(1e23) == "1.0E23"
    assert format_double(2.5e-5) == "2.5E-5"
    assert format_double(0.1 + 0.2) == "0.30000000000000004"
    assert format_double(-0.5) == "-0.5"


@given(st.floats(allow_nan=False, allow_infinity=False, min_value=-1e300, max_value=1e300))
@settings(max_examples=500)
def test_format_double_round_trips_and_is_short(x):
    text = format_double(x)
    assert float(text) == x
    digits = text.split("E")[0].replace("-", "").replace(".", "").strip("0")
    assert len(digits) <= max(1, len(repr(abs(x)).split("e")[0].replace(".", "").strip("0")))


@given(st.lists(st.tuples(st.sampled_from("abcdé"), st.sampled_from("abcdé")), max_size=25))
@settings(max_examples=15, deadline=None)
def test_reverse_twice_is_identity(spark, edges):
    df = spark.createDataFrame(edges, "src string, dst string")
    twice = g.reverse_edges(g.reverse_edges(df))
    assert sorted(map(tuple, twice.collect())) == sorted(edges)


def test_page_count_line(spark, scratch):
    path = os.path.join(scratch, "count")
    sinks.write_page_count(spark.createDataFrame([(0,)], "n bigint"), path)
    assert [r.line for r in sinks.read_back(spark, path).collect()] == ["N=\t0"]
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1
