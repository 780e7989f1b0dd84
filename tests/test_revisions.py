"""Latest revisions, merges and per-revision link changes."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest

from linkrank.jobs import revisions as jobs
from linkrank.operators import refresh
from linkrank.operators import revisions as rev
from linkrank.operators.sequence import with_previous

SCHEMA = "edit_id bigint, title string, rev_time timestamp, arrived_at timestamp, wikitext string"


def t(sec):
    return dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=sec)


def test_latest_live_revision_wins(spark):
    # Made-up revisions: late, repeated, deleted, and one title spelled two ways.
    rows = [(1, "A B", t(10), t(11), "[[X]]"), (2, "A_B", t(20), t(21), "[[Y]]"),
            (3, "A B", t(5), t(30), "[[Z]]"), (2, "A_B", t(20), t(21), "[[Y]]"),
            (4, "C", t(1), t(2), "[[A_B]]"), (5, "C", t(3), t(4), None),
            (6, "D", t(7), t(8), "x"), (7, "D", t(7), t(9), "y")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {x.title: (x.edit_id, x.wikitext) for x in rev.current_pages(df).collect()}
    assert got == {"A_B": (2, "[[Y]]"), "D": (7, "y")}


def test_merge_never_goes_back_in_time(spark):
    first = spark.createDataFrame([(1, "A", t(10), t(11), "new"), (2, "B", t(10), t(11), None)],
                                  SCHEMA)
    late = spark.createDataFrame([(3, "A", t(1), t(50), "old"), (4, "B", t(2), t(51), "old")],
                                 SCHEMA)
    table = rev.merge_latest(None, rev.latest_per_page(first))
    table = rev.merge_latest(table, rev.latest_per_page(late))
    assert {x.title: x.wikitext for x in rev.live(table).collect()} == {"A": "new"}
    again = rev.merge_latest(table, rev.latest_per_page(late))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, table.collect()))


def test_previous_row_across_many_partitions(spark):
    rng = random.Random(5)
    # One very busy key and a few quiet ones, spread over many partitions.
    rows = [(i, "hot" if i % 10 else f"k{i % 7}", rng.randint(0, 10_000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, key string, ts bigint").repartition(23)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        got = {x.id: x.prev_id for x in with_previous(df, "key", ["ts", "id"], ["id"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expect = {}
    for key in {k for _, k, _ in rows}:
        seq = sorted((ts, i) for i, k, ts in rows if k == key)
        prev = None
        for ts, i in seq:
            expect[i] = prev
            prev = i
    assert got == expect


def test_link_changes(spark):
    rows = [(1, "P", t(1), t(1), "[[A]] [[B]]"), (2, "P", t(2), t(2), "[[B]] [[C]] [[C]]"),
            (3, "P", t(3), t(3), None), (4, "P", t(4), t(4), "[[A]]"),
            (4, "P", t(4), t(4), "[[A]]"), (5, "Q", t(1), t(9), "[[P#x|y]]")]
    got = {x.edit_id: (list(x.added), list(x.removed))
           for x in rev.link_changes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (["A", "B"], []), 2: (["C"], ["A"]), 3: ([], ["B", "C"]),
                   4: (["A"], []), 5: (["P"], [])}


def test_wrong_ranks_are_noticed(spark):
    right = spark.createDataFrame([("a", 0.5), ("b", 0.25)], "title string, rank double")
    refresh.check_ranks(right, right)
    for wrong in ([("a", 0.5)], [("a", 0.5), ("b", 0.2500001)], [("a", 0.5), ("b", 0.25), ("c", 0.1)], [("a", 0.5), ("b", None)]):
        with pytest.raises(ValueError, match="full ranking"):
            refresh.check_ranks(spark.createDataFrame(wrong, "title string, rank double"), right)


def test_merging_edits_into_a_dump(spark, scratch):
    """Made-up pages: replaced, too new to replace, without a time, deleted and new; merging twice changes nothing."""
    def record(title, time, text):
        stamp = f"<timestamp>{time}</timestamp>" if time else ""
        return f"<page><title>{title}</title>{stamp}<text>{text}</text></page>"

    records = [record("A", "2026-03-01T00:00:10Z", "[[B]] [[Gone]]"), record("B", "2026-03-01T00:00:10Z", "[[A]]"),
               record("B", "2026-03-01T00:00:30Z", "[[A]]"), record("C", None, "[[A]]"), record("Gone", "2026-03-01T00:00:05Z", "")]
    spark.createDataFrame([("f", i, x) for i, x in enumerate(records)], "dump_file string, byte_offset bigint, xml string") \
        .write.parquet(f"{scratch}/wiki_records.parquet")
    edits = [(1, "A", t(10), t(11), "[[New page]] [[B]]"), (2, "B", t(20), t(21), "[[C]]"), (3, "C", t(0), t(1), "[[B]] [[C]]"),
             (4, "Gone", t(7), t(8), None), (5, "New page", t(1), t(2), "[[Gone]]"), (6, "Never", t(1), t(2), None)]
    spark.createDataFrame(edits, SCHEMA).write.parquet(f"{scratch}/page_edits.parquet")
    want = [("A", "edit", ["B", "New_page"]), ("B", "dump", ["A", "A"]), ("C", "edit", ["B", "C"]), ("New_page", "edit", [])]
    for _ in range(2):
        found = jobs.merge_edits_into_dump(spark, scratch, f"{scratch}/wiki").collect()
        assert sorted(map(tuple, found)) == want
