"""Find licence notices in texts by an exact set-similarity join.

A block of words, line ends or not, holds a notice when it has a given share
of the notice's distinct words (containment) and those that tell the notice
from others. Blocks overlap: one starts at each word of the notice, and it is
little longer than the notice. Words are ordered by how often they occur in
all texts, rarest first. If a block is to have ``need`` words of a notice, one
of them is among the notice's rarest ``size - need + 1`` (its prefix), so only
blocks with such a word and enough others are compared in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import TERMS, Words, slices, split_words, with_text_columns

#: Share of a notice's distinct words that a block must have; as large a share of the longest block is the notice's length.
CONTAINMENT = 0.8
#: Labels, the notices that show them, and what must stand in a block's words to tell it from other notices.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", r"\bapache\b.*\bv?2\b"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted",
     r"\bredistribution\b.*\bbinary\b"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
     r"\bcommons attribution (?!non|no|share)"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", r"\bcc by nc (?!sa\b|nd\b)"),
    ("gpl", "This work is licensed under the GNU General Public License", r"\bgnu (general )?public\b"),
    ("mit", "Released under the MIT License", r"\bmit\b"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
     r"\bperson obtaining\b.*\bthis software\b"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     r"\bmozilla public\b.*\bv?2\b"),
]
#: Phrases that show a label wherever their words stand side by side.
PHRASES = [("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")]
FOUND = ("n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, "
         "license_labels array<string>, license_score double")


class Notice(NamedTuple):
    label: str
    words: list[str]  # distinct, rarest first
    need: int
    longest: int  # words in a block
    telling: str  # pattern that a block's words must match


def _spelled(words: Words) -> list[list[str]]:
    names = words.vocabulary.to_pylist()
    return [[names[i] for i in words.ids[a:b]] for a, b in zip(words.starts, words.starts[1:])]


def _word_counts(docs: DataFrame, wanted: list[str], text: str) -> dict[str, int]:
    """How often each wanted word occurs in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), TERMS)
                at = pc.index_in(pa.array(wanted, words.vocabulary.type), words.vocabulary).to_numpy(zero_copy_only=False)
                counts = np.append(np.bincount(words.ids, minlength=len(words.vocabulary)), 0)
                total += counts[np.where(np.isnan(at.astype(float)), -1, at).astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(wanted, pa.string()), pa.array(total)], names=["word", "n"])

    counts = docs.select(F.col(text).alias("text")).mapInArrow(run, "word string, n long")
    return {r["word"]: r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def order_notices(docs: DataFrame, notices: Sequence[tuple[str, str, str]] = NOTICES, containment: float = CONTAINMENT,
                  text: str = "text") -> list[Notice]:
    """The notices with their words in global order, rarest first."""
    spelled = _spelled(split_words(pa.array([t for _, t, _ in notices]), TERMS))
    counts = _word_counts(docs, sorted(set().union(*spelled)), text)
    return [Notice(label, sorted(set(words), key=lambda w: (counts.get(w, 0), w)),
                   ceil(containment * len(set(words)) - 1e-9), ceil(len(words) / containment - 1e-9), telling)
            for (label, _, telling), words in zip(notices, spelled) if words]


def _held_before(words: Words, wanted: list[str]) -> np.ndarray:
    """How many of the words before each place are wanted ones."""
    is_wanted = pc.is_in(words.vocabulary, pa.array(wanted, words.vocabulary.type)).to_numpy(zero_copy_only=False)
    return np.concatenate(([0], np.cumsum(is_wanted[words.ids]))) if len(words.ids) else np.zeros(1, np.int64)


def _join(words: Words, notice: Notice) -> Iterator[tuple[int, float]]:
    """(text, containment) of each block of words that holds the notice."""
    rare = _held_before(words, notice.words[:len(notice.words) - notice.need + 1])
    if not rare[-1]:
        return
    held = _held_before(words, notice.words)
    begins = np.flatnonzero(np.diff(held))
    rows = np.searchsorted(words.starts, begins, "right") - 1
    ends = np.minimum(begins + notice.longest, words.starts[rows + 1])
    near = (held[ends] - held[begins] >= notice.need) & (rare[ends] > rare[begins])
    for row, begin, end in zip(rows[near].tolist(), begins[near].tolist(), ends[near].tolist()):
        block = words.vocabulary.take(pa.array(words.ids[begin:end])).to_pylist()
        shared = len(set(block).intersection(notice.words))
        if shared >= notice.need and re.search(notice.telling, " ".join(block)):
            yield row, shared / len(notice.words)


def _phrase_places(words: Words, text_starts: np.ndarray, phrase: list[str]) -> np.ndarray:
    """Positions in ``words.ids`` where the phrase starts and ends within one text."""
    numbers = pc.index_in(pa.array(phrase, words.vocabulary.type), words.vocabulary).to_pylist()
    size = len(phrase)
    if None in numbers or len(words.ids) < size:
        return np.empty(0, np.int64)
    places = np.flatnonzero(words.ids[:len(words.ids) - size + 1] == numbers[0])
    for k in range(1, size):
        places = places[words.ids[places + k] == numbers[k]]
    row = np.searchsorted(text_starts, places, "right")
    return places[places + size <= text_starts[row]]


def find_licenses(docs: DataFrame, notices: list[Notice], phrases: Sequence[tuple[str, str]] = PHRASES,
                  text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with the licence phrases and notices of each text.

    ``n_phrases`` counts all places of phrases, ``first_word`` and
    ``last_word`` are the smallest and largest start among them (words from 0;
    null if there is none), ``phrase_labels`` and ``license_labels`` (those and
    the notices') are distinct and sorted, and ``license_score`` is the largest
    containment of a notice found, else 0. A null text is an empty one. Columns
    of ``docs`` with the new names are replaced.
    """
    spelled = [(p.split(), label) for p, label in phrases]

    def compute(batch: pa.RecordBatch) -> list:
        texts = pc.fill_null(batch.column(text).cast(pa.large_string()), "")
        words = split_words(texts, TERMS)
        starts = words.starts
        rows = batch.num_rows
        count = np.zeros(rows, np.int64)
        first, last = np.full(rows, np.iinfo(np.int64).max), np.full(rows, -1)
        phrase_labels: list[set] = [set() for _ in range(rows)]
        for phrase, label in spelled:
            places = _phrase_places(words, starts, phrase)
            row = np.searchsorted(starts, places, "right") - 1
            np.add.at(count, row, 1)
            np.minimum.at(first, row, places - starts[row])
            np.maximum.at(last, row, places - starts[row])
            for r in set(row.tolist()):
                phrase_labels[r].add(label)
        labels = [set(s) for s in phrase_labels]
        scores = np.zeros(rows)
        for notice in notices:
            for row, share in _join(words, notice):
                labels[row].add(notice.label)
                scores[row] = max(scores[row], share)
        none = count == 0
        return [np.diff(starts), count, pa.array(first, mask=none), pa.array(last, mask=none),
                [sorted(s) for s in phrase_labels], [sorted(s) for s in labels], scores]

    return with_text_columns(docs, text, FOUND, compute, keep_text)
