"""Link extraction and normalisation, title and body parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkrank.functions import markup

# Each case: a page body and its distinct normalised targets, in order.
LINK_CASES = [
    ("[[A]]", ["A"]),
    ("[[a]]", ["a"]),
    ("[[A B]]", ["A_B"]),
    ("[[A  B]]", ["A__B"]),
    ("[[ A ]]", ["_A_"]),
    ("[[A\tB]]", ["A_B"]),
    ("[[A\u000bB]]", ["A_B"]),
    ("[[A\u00a0B]]", ["A\u00a0B"]),
    ("[[A\nB]]", []),
    ("[[A\rB]]", []),
    ("[[A\u2028B]]", []),
    ("[[A\u0085B]]", []),
    ("[[A|x]]", ["A"]),
    ("[[A#s]]", ["A"]),
    ("[[A#s|x]]", ["A"]),
    ("[[A|x#y]]", ["A|x"]),
    ("[[#s]]", []),
    ("[[|x]]", []),
    ("[[A, B]]", ["A_B"]),
    ("[[,]]", []),
    ("[[A]b]]", ["A"]),
    ("[[A]b|c]]", ["A]b"]),
    ("[[[A]]]", ["[A"]),
    ("[[File:x|see [[B]] y]]", ["File:x"]),
    ("[[Category:X]]", ["Category:X"]),
    ("[[R&amp;D]]", ["R&amp;D"]),
    ("[[A]] [[A|x]] [[A#s]]", ["A"]),
    ("[[]]", []),
    ("[[]] [[A]]", []),
    ("[A] [[B]", []),
    ("x [[Ünïcødé ß]] y [[日本]]", ["Ünïcødé_ß", "日本"]),
]


@pytest.mark.parametrize("body,expected", LINK_CASES)
def test_link_targets(spark, body, expected):
    df = spark.createDataFrame([(body,)], "body string")
    got = df.select(markup.distinct_body_targets("body").alias("t")).first()["t"]
    assert got == expected


def test_raw_links_keep_order_and_repeats(spark):
    df = spark.createDataFrame([("[[B]] x [[A|y]] [[B]]",)], "body string")
    got = df.select(markup.wiki_links("body").alias("l")).first()["l"]
    assert got == ["[[B]]", "[[A|y]]", "[[B]]"]


TITLE_CASES = [
    ("<page><title>A B</title></page>", "A_B", ""),
    ("<page><title>A  B\tC</title></page>", "A__B_C", ""),
    ("<page><title>R&amp;D</title><text>[[x]]</text></page>", "R&amp;D", "[[x]]"),
    ("<page><title>Paris, Texas</title></page>", "Paris,_Texas", ""),
    ("<page><title></title></page>", "", ""),
    ("<page><id>1</id></page>", None, ""),
    ("<page><title>A</title><text xml:space=\"preserve\" /></page>", "A", ""),
    ("<page><title>A</title><text bytes=\"3\">a\nb</text><text>c</text></page>", "A", "a\nb"),
    ("<page><title>A</title><text>open", "A", ""),
]


@pytest.mark.parametrize("xml,title,body", TITLE_CASES)
def test_title_and_body(spark, xml, title, body):
    df = spark.createDataFrame([(xml,)], "xml string")
    row = df.select(markup.page_title("xml").alias("t"), markup.page_body("xml").alias("b")).first()
    assert row["t"] == title
    assert row["b"] == body


def test_whitespace_is_exactly_six_characters(spark):
    text = " \t\n\u000b\f\r  x"
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(markup.normalise_whitespace(F.col("s")).alias("s")).first()["s"]
    assert got == "______  x"
