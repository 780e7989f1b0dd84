"""Rearranged texts against cutting them with a plain search for units."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from linkrank.llm.fill_in_middle import UnitList, fill_in_middle, restored, unit_widths

# Invented texts, some with the marks that keep them from being rearranged.
ODD = [None, "", " ", "\n\n", "one", " one", "one ", "a b c d", "é 中文 😀 x y z", "<P>", "a <S> b", "<M", "$1 \\ $2 \\n",
       "tab\tand\rreturn\x0b\x0c", "x" * 300_000, "word <S >\n" * 40_000]


def plain(doc_id, text):
    """(units, form, prefix, middle, output) by the rule, written without a skip list."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    a, b, chance, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(units)
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or chance % 100 >= 50:
        return n, "plain", None, None, text
    first, second = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if order % 100 < 80:
        return n, "spm", len(prefix), len(middle), "<S>" + suffix + "<P>" + prefix + "<M>" + middle
    return n, "psm", len(prefix), len(middle), "<P>" + prefix + "<S>" + suffix + "<M>" + middle


def test_skip_list_reaches_every_rank():
    for size in (0, 1, 15, 16, 17, 256, 257, 5000):
        widths = np.random.default_rng(size).integers(1, 9, size)
        units = UnitList(widths)
        assert [units.characters_before(rank) for rank in range(size + 1)] == [0, *np.cumsum(widths).tolist()]


def test_units_cover_the_text():
    for text in ODD:
        assert unit_widths(text or "").sum() == len(text or "")


def test_rearranged_and_restored(spark):
    chance = random.Random(5)
    made_up = ["".join(chance.choice("ab <>PSM\n\té") for _ in range(chance.randrange(60))) for _ in range(300)]
    texts = ODD * 8 + made_up
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, Form string")
    found = fill_in_middle(docs).withColumn("back", restored(F.col("form"), F.col("rearranged")))
    assert found.columns == ["doc_id", "text", "n_units", "form", "prefix_chars", "middle_chars", "rearranged", "back"]
    rows = found.collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.rearranged) == plain(r.doc_id, r.text)
        assert r.back == (r.text or "")


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f")], "doc_id string, text string")
    first, second = fill_in_middle(docs, rearranged=100).collect()
    assert first == second and first.form != "plain"
    assert fill_in_middle(docs.limit(0)).count() == 0
