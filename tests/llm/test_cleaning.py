"""Cleaning steps on small made-up tables with nulls, repeated rows and clashing column names."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linkrank.llm import decontaminate, language, near_duplicates, quality, secrets

SCHEMA = "doc_id long, text string, leaks string, secrets string, lang string, score string"
ITEM = "which of these seven small birds sings the longest song before dawn"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "own", "own", "en", "own") for i, t in texts], SCHEMA)


def texts(frame):
    assert frame.columns == ["doc_id", "text", "leaks", "secrets", "lang", "score"]
    rows = frame.collect()
    assert all(r.leaks == r.secrets == r.score == "own" for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_leaks_are_cut(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    items = spark.createDataFrame([("a", ITEM), ("b", "Short one?"), ("c", None), ("d", "")], "item_id string, text string")
    docs = table(spark, [(1, f"Before: {ITEM.upper()}! After."), (2, None), (3, ""), (4, "a SHORT, one"), (4, "a SHORT, one"),
                         (5, "which of these seven small birds sings")])
    assert texts(decontaminate.remove_leaks(docs, items)) == [
        (1, "Before: ! After."), (2, None), (3, ""), (4, "a "), (4, "a "), (5, "which of these seven small birds sings")]


def test_secrets_are_replaced(spark):
    # The password is made up for this test.
    docs = table(spark, [(1, "é password = hunter22 end"), (2, None), (3, ""), (4, "password is long")])
    assert texts(secrets.redact_secrets(docs)) == [(1, "é [assign] end"), (2, None), (3, ""), (4, "password is long")]


def test_one_of_each_group_stays(spark):
    base = [f"w{i}" for i in range(100)]
    near = " ".join([*base[:-1], "other"])
    docs = table(spark, [(3, " ".join(base)), (2, near), (7, near), (7, near), (4, None), (5, ""), (6, "alone here")])
    assert texts(near_duplicates.drop_near_duplicates(docs)) == [(2, near), (4, None), (5, ""), (6, "alone here")]


def test_empty_tables(spark):
    docs, items = table(spark, []), spark.createDataFrame([], "item_id string, text string")
    assert texts(decontaminate.remove_leaks(docs, items)) == []
    assert texts(secrets.redact_secrets(docs)) == []
    assert texts(near_duplicates.drop_near_duplicates(docs)) == []
    assert language.identify_language(docs, language.learn_prototypes(docs)).collect() == []


@pytest.mark.parametrize("lang", [None, "und"])
def test_texts_stay_when_no_language_is_known(spark, lang):
    docs = spark.createDataFrame([(1, "some words", lang), (2, "1 + 2", lang), (3, None, lang), (4, "é", lang)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == [(1, "some words", lang), (4, "é", lang)]


def test_rare_languages_are_learnt(spark):
    rows = [("the cat sat on the mat", "en")] * 1500 + [("кошка сидит на ковре", "ru")] \
        + [(f"q{chr(97 + i % 26)}z", f"x{i}") for i in range(40)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    prototypes = language.learn_prototypes(docs)
    assert prototypes.languages == quality.build_references(docs).languages == sorted({lang for _, lang in rows})
    found = language.identify_language(docs.where("lang in ('en', 'ru')").distinct(), prototypes).collect()
    assert sorted((r.lang, r.lang_pred) for r in found) == [("en", "en"), ("ru", "ru")]


def test_repeats_count_as_written(spark):
    docs = spark.createDataFrame([("The end of it, the end of it",), ("the end of it, the end of it",)], "text string") \
        .withColumn("lang", F.lit("en"))
    found = quality.measure_quality(docs, quality.build_references(docs)).collect()
    assert {r.text[0]: r.n_repeat_words for r in found} == {"T": 0, "t": 6}


def test_memory_for_many_letters():
    """Five megabytes of made-up text with ten thousand different letters."""
    letters = np.random.default_rng(1).integers(0x4E00, 0x4E00 + 10_000, 1_700_000, np.uint32)
    text = pa.array([letters.astype("<u4").tobytes().decode("utf-32-le")])
    tracemalloc.start()
    blocks = language._bindings(text)
    triples = sum(len(next(blocks)[3]) for _ in range(20))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert triples == 20 * language.TRIPLE_BLOCK and peak < 200 << 20
