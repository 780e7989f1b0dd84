"""Stopped runs, repeated lines, text before the first record, deliveries in turn.

All dumps, lines and revisions here are made up for the tests.
"""

from __future__ import annotations

import gzip
import os

import pytest

from linkrank.jobs import records, revisions
from linkrank.sources import sinks

DUMP = ("<mediawiki><page id=\"9\"><title>No</title></page>\n<page><title>A</title><text>[[B]] [[C]]</text></page>"
        "<page><title>B</title><text>[[A]]</text></page>\n<page><title>C</title><text>[[A]]</text></page>")


@pytest.fixture()
def dump(scratch):
    folder = os.path.join(scratch, "dump")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.xml"), "w", encoding="utf-8") as f:
        f.write(DUMP)
    return folder


def test_ranking_file_is_in_order(spark, scratch):
    report = spark.range(5000).selectExpr("5000 - id AS position", "concat('t', 5000 - id) AS title",
                                          "1.0D AS rank").repartition(7)
    sinks.write_ranking(report, os.path.join(scratch, "ranking"))
    files = [f for f in os.listdir(os.path.join(scratch, "ranking")) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(scratch, "ranking", files[0]), encoding="utf-8") as f:
        assert [line.split("\t")[0] for line in f] == [f"t{k}" for k in range(1, 5001)]


def test_bad_records_are_written_and_good_ones_passed_on(spark, scratch):
    rows = spark.createDataFrame([("f", 0, "<page><title>A</title></page>"), ("f", 9, "<page></page>")],
                                 "dump_file string, byte_offset bigint, xml string")
    records.split_records(rows, scratch)
    bad = spark.read.json(os.path.join(scratch, "quarantine")).collect()
    assert [(r.dump_file, r.byte_offset, r.reason) for r in bad] == [("f", 9, "no_title")]
    assert [r.byte_offset for r in spark.read.parquet(os.path.join(scratch, "records")).collect()] == [0]
