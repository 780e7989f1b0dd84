"""Score texts with a hashed maximum-entropy language model.

The probability of a word is that of its class after the words before it,
times that of the word within its class. Classes follow a softmax over hashed
features: the word before, the one before that (a skip), and both as a pair.
Within a class only the word itself is a feature, whose best weights are the
logarithms of its counts. The most frequent words are classes of their own,
the others share classes by their first two letters, so unseen words have one.

Word counts cover all learning texts. Tasks improve the feature weights on
their own texts, and Spark averages what they have learnt, each feature by how
often a task saw it. Every learning text is used once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import slices, split_words, with_text_columns
from linkrank.session import work_dir

#: Ends each text; no word holds white space.
END = "\n"
ROUNDS, RATE, STEP_TOKENS = 2, 0.5, 4096
#: Scores stay within what single precision can take an exponential of.
MOST_SCORE = 60
#: Words with at least 1/FREQUENT of all tokens go to every task; there are FREQUENT at most.
FREQUENT = 1_000_000
_WEIGHT_ROWS = 128  # in one row of what tasks send


class Size(NamedTuple):
    """How much a model can tell apart: ``places`` are the hash places of each of the three features."""

    own_classes: int
    shared_classes: int
    places: int

    @property
    def classes(self) -> int:
        return self.own_classes + self.shared_classes


def size_for(distinct: int) -> Size:
    """The size of a model of texts with so many different words.

    Places grow with the cube root of the number of words and classes with
    its logarithm, so that what a task holds and sends stays far below what it
    reads, and the work for each word hardly grows.
    """
    bits = distinct.bit_length() + 1
    return Size(3 * bits // 2, 2 * bits, 1 + round(96 * distinct ** (1 / 3)))


class Model(NamedTuple):
    tokens: int
    distinct: int
    size: Size
    own: dict[str, int]
    class_sizes: np.ndarray  # counts plus one of the words of each class, and one for unseen words
    weights: np.ndarray
    frequent: dict[str, int]


class Tokens(NamedTuple):
    """The tokens of several texts one after another, and the words they number."""

    row: np.ndarray
    word: np.ndarray
    vocabulary: pa.Array
    classes: np.ndarray
    features: np.ndarray


def _read(texts: pa.Array, own: dict[str, int], size: Size) -> Tokens:
    words = split_words(texts)
    rows = len(texts)
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([END], words.vocabulary.type)])
    row = np.repeat(np.arange(rows), np.diff(words.starts) + 1)
    ends = words.starts[1:] + np.arange(rows)
    word = np.full(len(row), len(vocabulary) - 1, np.int64)
    inside = np.ones(len(row), bool)
    inside[ends] = False
    word[inside] = words.ids
    starts = pc.utf8_slice_codeunits(vocabulary, 0, 2).cast(pa.large_binary()).dictionary_encode()
    shared = np.array([zlib.crc32(s) % size.shared_classes for s in starts.dictionary.to_pylist()])
    kinds = size.own_classes + shared[starts.indices.to_numpy()]
    found = pc.index_in(pa.array(list(own), vocabulary.type), vocabulary).to_pylist()
    for number, at in zip(own.values(), found):
        if at is not None:
            kinds[at] = number
    hashes = np.fromiter(map(zlib.crc32, vocabulary.cast(pa.large_binary()).to_pylist()), np.int64, len(vocabulary))[word]
    before = np.zeros((2, len(row)), np.int64)  # 0 before the text begins
    for back in (1, 2):
        same = row[back:] == row[:-back]
        before[back - 1, back:][same] = hashes[:-back][same] + 1
    pair = (before[0] * 0x9E3779B1 + before[1] * 0x85EBCA77) >> 7
    features = np.stack([before[0], before[1], pair], 1) % size.places + np.arange(3) * size.places
    return Tokens(row, word, vocabulary, kinds[word], features)


def _scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Unnormalised log probabilities of the classes after the words before each token."""
    scores = weights.take(features[:, 0], 0)
    scores += weights.take(features[:, 1], 0)
    scores += weights.take(features[:, 2], 0)
    scores += weights[-1]
    return np.clip(scores, -MOST_SCORE, MOST_SCORE, out=scores)


def _log_probability(weights: np.ndarray, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Natural logarithms of the probabilities of ``classes``."""
    scores = _scores(weights, features)
    own = scores[np.arange(len(classes)), classes]
    return own - np.log(np.exp(scores, out=scores).sum(1))


def _group_sums(values: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Sum each run of ``count`` rows from ``first``, in place, by pairs of rows, pairs of pairs and so on."""
    place = np.arange(len(values)) - np.repeat(first, count)
    left = np.repeat(count, count) - place  # rows from here to the end of the run
    rows, step = np.flatnonzero((place % 2 == 0) & (left > 1)), 1
    while len(rows):
        values[rows] += values.take(rows + step, 0)
        step *= 2
        rows = rows[(place[rows] % (2 * step) == 0) & (left[rows] > step)]
    return values.take(first, 0)


def _learn(weights: np.ndarray, squares: np.ndarray, seen: np.ndarray, tokens: Tokens) -> None:
    """Gradient steps, each feature's shortened by the gradients it has had."""
    for at in range(0, len(tokens.row), STEP_TOKENS):
        features, classes = tokens.features[at:at + STEP_TOKENS], tokens.classes[at:at + STEP_TOKENS]
        slope = _scores(weights, features)
        np.exp(slope, out=slope)
        slope /= -slope.sum(1, keepdims=True)
        slope[np.arange(len(classes)), classes] += 1
        for column in features.T.astype(np.uint16 if len(weights) <= 1 << 16 else np.int32):  # short ones sort by radix
            order = np.argsort(column, kind="stable")
            column = column[order]
            first = np.flatnonzero(np.concatenate(([True], column[1:] != column[:-1])))
            rows, count = column[first], np.diff(first, append=len(column))
            total = _group_sums(slope.take(order, 0), first, count)
            squares[rows] += np.einsum("ij,ij->i", total, total)
            total *= (RATE / np.sqrt(squares[rows] + 1))[:, None]
            weights[rows] += total
            seen[rows] += count


def count_words(docs: DataFrame, own_text: str = "text") -> DataFrame:
    """``word, n, learnt``: occurrences in all texts of ``docs`` and in those with ``learn``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, own_text, 32 << 20):
                words = split_words(part.column(own_text))
                learn = part.column("learn").to_numpy(zero_copy_only=False).astype(bool)
                counts = np.bincount(words.ids, minlength=len(words.vocabulary))
                learnt = np.bincount(words.ids[np.repeat(learn, np.diff(words.starts))], minlength=len(words.vocabulary))
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([words.vocabulary.cast(pa.string()), pa.array([END])]),
                     pa.array(np.append(counts, len(learn))), pa.array(np.append(learnt, learn.sum()))],
                    names=["word", "n", "learnt"])

    return (docs.select("learn", own_text).mapInArrow(run, "word string, n long, learnt long")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("learnt").alias("learnt")))


def _class_of(word: Column, own: dict[str, int], size: Size) -> Column:
    shared = F.lit(size.own_classes) + F.pmod(F.crc32(F.substring(word, 1, 2).cast("binary")), F.lit(size.shared_classes))
    known = F.create_map(*[F.lit(x) for pair in own.items() for x in pair]) if own else None
    return (shared if known is None else F.coalesce(F.try_element_at(known, word), shared)).cast("int")


def _improved(docs: DataFrame, text: str, own: dict[str, int], size: Size, weights: np.ndarray) -> np.ndarray:
    """Weights after each task has learnt from its share of ``docs``."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value
        new = start.copy()
        squares, seen = np.zeros(len(start), np.float32), np.zeros(len(start), np.float32)
        for batch in batches:
            for part in slices(batch, text):
                _learn(new, squares, seen, _read(part.column(text), own, size))
        change = np.subtract(new, start, out=new).astype(np.float16)
        blocks = [b for b in range(0, len(start) - 1, _WEIGHT_ROWS) if seen[b:b + _WEIGHT_ROWS].any()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(blocks, pa.int32()), pa.array([change[b:b + _WEIGHT_ROWS].tobytes() for b in blocks], pa.binary()),
             pa.array([seen[b:b + _WEIGHT_ROWS].tobytes() for b in blocks], pa.binary())], names=["block", "change", "seen"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                seen = np.frombuffer(row["seen"], np.float32).astype(float)
                change = np.frombuffer(row["change"], np.float16).reshape(len(seen), -1)
                parts = [change * seen[:, None], seen]
                sums[row["block"]] = [a + b for a, b in zip(sums[row["block"]], parts)] if row["block"] in sums else parts
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), *(pa.array([s[k].astype(np.float32).tobytes() for s in sums.values()],
                                                          pa.binary()) for k in (0, 1))], names=["block", "change", "seen"])

    schema = "block int, change binary, seen binary"  # changes in half precision, then their sums in single
    new = weights.copy()
    # As many rows as the model has blocks, whatever the input.
    for row in docs.select(text).mapInArrow(run, schema).repartition("block").mapInArrow(add, schema).collect():
        seen = np.frombuffer(row["seen"], np.float32)
        change = np.frombuffer(row["change"], np.float32).reshape(len(seen), size.classes)
        new[row["block"]:row["block"] + len(seen)] += change / np.maximum(seen, 1)[:, None]
    shared.unpersist()
    return new


def train(docs: DataFrame, counts: DataFrame, text: str = "text", size: Size | None = None) -> Model:
    """A model of the texts in ``docs`` whose ``learn`` is true; ``counts`` is their :func:`count_words`.

    Its size follows the number of different words unless ``size`` is given.
    """
    total = counts.agg(F.sum("n"), F.sum("learnt"), F.count(F.when(F.col("learnt") > 0, 1))).first()
    every, tokens, distinct = (int(x or 0) for x in total)
    size = size or size_for(distinct)
    own = {r["word"]: i for i, r in enumerate(counts.where("learnt > 0").orderBy(F.desc("learnt"), "word")
                                              .limit(size.own_classes).collect())}
    sizes = np.ones(size.classes)
    sizes[:len(own)] = 0  # no unseen word belongs to a word's own class
    held = np.ones(size.classes)
    for r in counts.where("learnt > 0").groupBy(_class_of(F.col("word"), own, size).alias("c")).agg(
            F.sum("learnt").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        sizes[r["c"]] += r["n"] + r["v"]
        held[r["c"]] += r["n"]
    weights = np.zeros((3 * size.places + 1, size.classes), np.float32)
    weights[-1] = np.log(held / held.sum())
    turn = F.pmod(F.xxhash64(text), F.lit(ROUNDS))
    for number in range(ROUNDS):
        weights = _improved(docs.where(F.col("learn") & (F.coalesce(turn, F.lit(0)) == number)), text, own, size, weights)
    frequent = {r["word"]: r["learnt"] for r in counts.where(
        (F.col("n") >= every / FREQUENT) | (F.col("word") == END)).select("word", "learnt").toLocalIterator()}
    return Model(tokens, distinct, size, own, np.maximum(sizes, 1), weights, frequent)


def score_texts(docs: DataFrame, model: Model, counts: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_tokens, n_known, base_score, score``.

    ``score`` is the model's log10 probability of the words and the end of the
    text, ``base_score`` that by word counts alone. Rare words are looked up by
    a join, so the vocabulary may have any size. A null text is an empty one.
    Columns of ``docs`` with the new names are replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    added = "_tokens long, _known long, _counts double, _classes double, _rare array<string>"

    def compute(batch: pa.RecordBatch) -> list:
        own = shared.value
        tokens, rows = _read(batch.column(text), own.own, own.size), batch.num_rows
        count = np.array([own.frequent.get(w, -1) for w in tokens.vocabulary.to_pylist()])
        log_count, known = np.log10(np.maximum(count, 0) + 1), count > 0
        classes = np.empty(len(tokens.row))
        for at in range(0, len(classes), STEP_TOKENS):
            kinds = tokens.classes[at:at + STEP_TOKENS]
            classes[at:at + STEP_TOKENS] = _log_probability(own.weights, tokens.features[at:at + STEP_TOKENS], kinds)
        classes = classes / np.log(10) - np.log10(own.class_sizes)[tokens.classes]
        rare = (count < 0)[tokens.word]
        offsets = np.concatenate(([0], np.cumsum(np.bincount(tokens.row[rare], minlength=rows)))).astype(np.int32)
        return [np.bincount(tokens.row, minlength=rows),
                np.bincount(tokens.row[known[tokens.word]], minlength=rows),
                np.bincount(tokens.row, log_count[tokens.word], rows), np.bincount(tokens.row, classes, rows),
                pa.ListArray.from_arrays(pa.array(offsets), tokens.vocabulary.take(pa.array(tokens.word[rare])).cast(pa.string()))]

    folder = work_dir(spark, "scores")
    with_text_columns(docs, text, added, compute, keep_text=False) \
        .withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    scored = spark.read.parquet(folder)
    rare = (scored.select("_row", F.explode("_rare").alias("word")).join(counts.where("learnt > 0"), "word")
            .groupBy("_row").agg(F.count(F.lit(1)).alias("_more"), F.sum(F.log10(F.col("learnt") + 1)).alias("_more_counts")))
    known = F.col("_known") + F.coalesce("_more", F.lit(0))
    by_count = F.col("_counts") + F.coalesce("_more_counts", F.lit(0.0))
    new = {"n_tokens": F.col("_tokens"), "n_known": known,
           "base_score": by_count - F.col("_tokens") * F.lit(log10(model.tokens + model.distinct + 1)),
           "score": by_count + F.col("_classes")}
    kept = [c for c in docs.columns if c.lower() not in {text.lower(), *new}]
    return scored.drop("_rare").join(rare, "_row", "left").select(*kept, *(c.alias(n) for n, c in new.items()))


def train_and_score(docs: DataFrame, learn: Column, text: str = "text") -> tuple[DataFrame, Model]:
    """Learn from the rows of ``docs`` where ``learn`` holds (null: no) and score all of them."""
    marked = docs.withColumn("learn", F.coalesce(learn, F.lit(False)))
    folder = work_dir(docs.sparkSession, "word-counts")
    count_words(marked, text).write.parquet(folder)
    counts = docs.sparkSession.read.parquet(folder)
    model = train(marked, counts, text)
    return score_texts(docs, model, counts, text), model
