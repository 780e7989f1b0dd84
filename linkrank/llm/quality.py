"""Reject texts whose make-up is far from what their language looks like.

A reference for each language holds the shares of character classes and of
common words over all its documents. A document's own shares are compared
with them by Jensen-Shannon distance (base 2, 0 to 1). Short texts stray by
chance, so they are allowed more, and very short ones are not judged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import AS_WRITTEN, Words, binary_column, slices, split_words, with_text_columns

#: Words with at least this share of a language's words are its common words, so at most 1/share.
COMMON_SHARE = 0.004
#: A text of n words, these at least, may be LIMIT + CHANCE / sqrt(n) away from its language.
LEAST_WORDS = 50
LIMIT, CHANCE = 0.2, 1.5

SYMBOLS = b"#*$%&|<>"
#: Small letters, capitals, digits, white space, sentence marks, symbols, other characters.
CLASSES = 7
_CLASS = np.full(256, 5, np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[[9, 10, 11, 12, 13, 32]] = 0, 1, 2, 3
_CLASS[list(b".,;:!?'\"()-")] = 4
_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
_CLASS[128:192], _CLASS[192:] = CLASSES, 6  # bytes that continue a character count nothing

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "character_distance double, word_distance double, typical boolean")


class References(NamedTuple):
    """Shares by language; the last of the word shares is that of all other words."""

    languages: list[str]
    characters: np.ndarray
    words: list[list[str]]
    word_shares: list[np.ndarray]


def _character_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Characters of each class in each text, and symbols in each, with one byte of memory for a byte of text."""
    data = binary_column(texts)
    offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
    raw = np.frombuffer(data.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    counts, filled = np.zeros((CLASSES + 1, len(data)), np.int64), np.flatnonzero(np.diff(offsets))
    if len(filled):
        starts, classes = offsets[filled] - offsets[0], _CLASS[raw]
        for c in range(CLASSES):
            counts[c, filled] = np.add.reduceat(classes == c, starts, dtype=np.int64)
        counts[CLASSES, filled] = np.add.reduceat(_IS_SYMBOL[raw], starts, dtype=np.int64)
    return counts[:CLASSES].T, counts[CLASSES]


def build_references(docs: DataFrame, lang: str = "lang", text: str = "text") -> References:
    """References from all documents with a language. Null languages give none."""
    source = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            languages = part.column("lang").dictionary_encode()
            number = languages.indices.to_numpy()
            words = split_words(part.column("text"))
            counted = _pair_counts(np.repeat(number, np.diff(words.starts)), words.ids)
            characters = np.zeros((len(languages.dictionary), CLASSES), np.int64)
            np.add.at(characters, number, _character_counts(part.column("text"))[0])
            for owner, word, count in (
                    (counted[0], words.vocabulary.take(pa.array(counted[1])).cast(pa.string()), counted[2]),
                    # No word has a space, so these names are free for the character classes.
                    (np.repeat(np.arange(len(characters)), CLASSES),
                     pa.array([f" {c}" for c in range(CLASSES)] * len(characters), pa.string()), characters.ravel())):
                yield pa.RecordBatch.from_arrays(
                    [languages.dictionary.take(pa.array(owner)), word, pa.array(count, pa.int64())],
                    names=["lang", "word", "n"])

    counts = source.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    is_class = F.startswith("word", F.lit(" "))
    totals = counts.where(~is_class).groupBy("lang").agg(F.sum("n").alias("total"))
    found = counts.join(totals, "lang") \
        .where(is_class | (F.col("n") >= F.col("total") * COMMON_SHARE)).orderBy("lang", "word").collect()
    counts.unpersist()
    names = sorted({r["lang"] for r in found})
    place = {name: at for at, name in enumerate(names)}
    characters = np.zeros((len(names), CLASSES))
    words: list[list[str]] = [[] for _ in names]
    shares: list[list[float]] = [[] for _ in names]
    for r in found:
        at = place[r["lang"]]
        if r["word"][0] == " ":
            characters[at, int(r["word"])] = r["n"]
        else:
            words[at].append(r["word"])
            shares[at].append(r["n"] / r["total"])
    return References(names, characters / np.maximum(characters.sum(1, keepdims=True), 1), words,
                      [np.array([*s, max(0.0, 1 - sum(s))]) for s in shares])


def _pair_counts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of numbers and how often each occurs."""
    width = int(b.max()) + 1 if len(b) else 1
    pairs, count = np.unique(a.astype(np.int64) * width + b, return_counts=True)
    return pairs // width, pairs % width, count


def distance(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of ``shares`` from ``reference``."""
    middle = (shares + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(p > 0, p * np.log2(p / middle), 0).sum(1) for p in (shares, np.broadcast_to(reference, shares.shape))]
    return np.sqrt(np.clip(sum(parts) / 2, 0, 1))


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(1, keepdims=True), 1)


def _distances(words: Words, characters: np.ndarray, languages: list, refs: References) -> tuple[np.ndarray, np.ndarray]:
    """Distances from the row's own language, or the nearest one if it has none (NaN: no reference)."""
    rows = len(characters)
    near = np.full((2, rows), np.nan)
    spelled = pc.ascii_lower(words.vocabulary).to_pylist()
    row = np.repeat(np.arange(rows), np.diff(words.starts))
    for at, name in enumerate(refs.languages):
        mine = np.array([lang is None or lang == name for lang in languages], bool)
        if not mine.any():
            continue
        place = {w: i for i, w in enumerate(refs.words[at])}
        width = len(place) + 1
        column = np.fromiter((place.get(w, width - 1) for w in spelled), np.int64, len(spelled))
        counts = np.bincount(row * width + column[words.ids] if len(spelled) else row, minlength=rows * width)
        for k, found in enumerate((distance(_shares(characters), refs.characters[at]),
                                   distance(_shares(counts.reshape(rows, width)), refs.word_shares[at]))):
            near[k][mine] = np.fmin(near[k][mine], found[mine])
    return near[0], near[1]


def _repeated_words(words: Words) -> np.ndarray:
    """Words of each text that lie in a run of three which the text has more than once."""
    row = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
    covered = np.zeros(len(row), bool)
    whole = np.flatnonzero(row[2:] == row[:-2]) if len(row) > 2 else np.empty(0, np.int64)
    if len(whole):
        runs, size = row[whole].astype(np.int64), len(words.vocabulary)
        for k in range(3):
            _, runs, times = np.unique(runs * size + words.ids[whole + k], return_inverse=True, return_counts=True)
        again = whole[times[runs] > 1]
        for k in range(3):
            covered[again + k] = True
    return np.diff(np.concatenate(([0], np.cumsum(covered)))[words.starts])


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    lists = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    lines = lists.flatten().dictionary_encode()
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)), 0).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(texts)), np.diff(np.asarray(lists.offsets)))
    number = lines.indices.to_numpy()
    kept = filled[number]
    owner, _, times = _pair_counts(row[kept], number[kept])
    return np.bincount(owner, times - 1, minlength=len(texts)).astype(np.int64)


def measure_quality(docs: DataFrame, references: References, lang: str = "lang", text: str = "text",
                    keep_text: bool = True) -> DataFrame:
    """``docs`` with text measures, both distances and ``typical``, the verdict on them.

    A text is typical unless one of the distances is over the limit for its
    length. A language without a reference gives null distances and no verdict
    against its texts. Common words are found in any case; repeated ones count
    only as written. A null text is an empty one. Columns of
    ``docs`` with the new names are replaced.
    """
    def compute(batch: pa.RecordBatch) -> list:
        texts = batch.column(text)
        words = split_words(texts, AS_WRITTEN)
        n_words = np.diff(words.starts)
        characters, symbols = _character_counts(texts)
        by_character, by_word = _distances(words, characters, batch.column(lang).to_pylist(), references)
        limit = LIMIT + CHANCE / np.sqrt(np.maximum(n_words, 1))
        typical = (n_words < LEAST_WORDS) | ~((by_character > limit) | (by_word > limit))
        return [n_words, characters.sum(1) - characters[:, 3], symbols, _repeated_lines(texts), _repeated_words(words),
                pa.array(by_character, from_pandas=True), pa.array(by_word, from_pandas=True), typical]

    return with_text_columns(docs, text, MEASURES, compute, keep_text)
