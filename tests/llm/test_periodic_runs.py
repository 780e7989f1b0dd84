"""Runs of repeated words against trying every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest

from linkrank.llm import queries
from linkrank.llm.periodic_runs import WaveletTree, collapse_runs, find_runs


def plain_runs(words, least_words=6, least_periods=4):
    """(start, length, period) of all runs, by start, then period."""
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i + period - start >= max(least_words, least_periods * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((a, b - a, p) for (a, b), p in found.items())


def plain_collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(a + p <= i < a + n for a, n, p in runs))


def made_up_words(chance: random.Random) -> list[str]:
    """Invented words with many repeats, some of them nested."""
    words: list[str] = []
    while chance.random() < 0.8:
        part = [chance.choice("abcdefgh"[:chance.choice([1, 2, 3, 8])]) for _ in range(chance.randrange(1, 12))]
        words += (part * chance.randrange(1, 9))[:chance.randrange(1, 80)]
    return words


def test_wavelet_tree():
    values = np.random.default_rng(1).permutation(50)
    tree = WaveletTree(values)
    for a, b, bound in [(0, 50, 17), (3, 31, 30), (7, 8, 0), (20, 50, 49)]:
        args = np.array([a]), np.array([b])
        part = sorted(values[a:b].tolist())
        assert tree.less(*args, np.array([bound])) == sum(v < bound for v in part)
        assert [int(tree.smallest(*args, np.array([i]))[0]) for i in range(b - a)] == part


def test_runs_of_several_texts():
    chance = random.Random(7)
    for _ in range(300):
        texts = [made_up_words(chance) for _ in range(chance.randrange(6))]
        starts = np.cumsum([0] + [len(t) for t in texts])
        ids = np.array([ord(w) for t in texts for w in t], np.int64)
        start, stop, period = find_runs(ids, starts)
        want = [(a + s, a + s + n, p) for t, s in zip(texts, starts.tolist()) for a, n, p in plain_runs(t)]
        assert list(zip(start.tolist(), stop.tolist(), period.tolist())) == want


def test_fewer_periods_are_refused():
    with pytest.raises(ValueError):
        find_runs(np.zeros(4, np.int64), np.array([0, 4]), least_periods=3)


def test_collapsed_texts(spark):
    chance = random.Random(3)
    texts = [" ".join(made_up_words(chance)) for _ in range(40)] + [
        None, "", " \n", "one", "A a " * 3, "ha " * 5, "ha " * 6, "ha\tha\nha ha  ha ha!", "x y " * 50_000, "x y " * 50_000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "id long, Text string, RUNS string")
    found = {r.id: r for r in collapse_runs(docs, "Text").collect()}
    assert collapse_runs(docs, "Text").columns == ["id", "Text", "n_words", "runs", "collapsed"]
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 10_000 else [(0, len(words), 2)]
        assert found[i].n_words == len(words)
        assert [tuple(r) for r in found[i].runs] == runs
        if len(words) < 10_000:
            assert found[i].collapsed == plain_collapse(words, runs)
    assert found[len(texts) - 1].collapsed == "x y"
    assert collapse_runs(docs.where("id < 0"), "Text").count() == 0


def test_report_names_the_run_that_repeats_most(spark):
    # Invented: a run of 4 periods, two of 5 and one of 4.5.
    text = "a b c a b c a b c a b c | d e d e d e d e d e | f g f g f g f g f g | h i h i h i h i h"
    row, none = run_rows = queries.run_report(spark.createDataFrame(
        [(1, text), (2, "no run")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (4, 13, 10, 2, 5000)
    assert none[:6] == (2, 0, None, None, None, None) and all(len(r.runs_sha256) == 64 for r in run_rows)
