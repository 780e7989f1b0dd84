"""Find and cut passages of test items in training documents.

The items' words build one generalised suffix automaton. A document's words
stream through it; at each word the automaton knows the longest run of words,
ending there, that also stands in some item. A run is a leak when it has
``window`` words (the length limit) or covers a whole item that is shorter
(the coverage limit).

Null or empty texts have no words and no leaks; an item without words never
matches; repeated rows are judged alike.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import TERMS, split_words, with_text_columns

#: Item text put into one automaton; more text is matched in further passes.
BLOCK_BYTES = 1 << 20
FOUND = "n_words long, leaks array<struct<start:int,stop:int>>, leaked_items array<string>"
#: What one pass tells the next.
SO_FAR = "_leaks array<struct<start:int,stop:int>>, _leaked array<string>"
_WORD = re.compile(rb"[^ ]+")


class PassageAutomaton:
    """Suffix automaton of several word sequences that knows whose windows end in a state."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.shortest = window
        sequences = [(name, [self.numbers.setdefault(w, len(self.numbers)) for w in words])
                     for name, words in items if words]
        for _, sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        self.windows: list[dict[int, set[str]]] = [{} for _ in self.steps]
        for name, sequence in sequences:
            size = min(window, len(sequence))
            self.shortest = min(self.shortest, size)
            state = 0
            for position, word in enumerate(sequence, 1):
                state = self.steps[state][word]
                if position >= size:
                    owner = state
                    while self.length[self.link[owner]] >= size:
                        owner = self.link[owner]
                    self.windows[owner].setdefault(size, set()).add(name)

    def _add(self, length: int, link: int, steps: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.steps.append(steps)
        return len(self.steps) - 1

    def _split(self, state: int, word: int) -> int:
        """The state after ``word`` that holds runs no longer than ``state`` gives."""
        target = self.steps[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.steps[target]))
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: list[int], first: int) -> Iterator[tuple[int, int, set[str]]]:
        """(start, stop, items) of each item window in a run of known words."""
        state = length = 0
        for stop, word in enumerate(words, first + 1):
            while state and word not in self.steps[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.steps[state]:
                state = self.steps[state][word]
                length += 1
            owner = state
            while length >= self.shortest and self.length[owner] >= self.shortest:
                for size, names in self.windows[owner].items():
                    if size <= length:
                        yield stop - size, stop, names
                owner = self.link[owner]


def _merged(spans: Iterable[tuple[int, int]]) -> list[dict[str, int]]:
    merged: list[dict[str, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(stop, merged[-1]["stop"])
        else:
            merged.append({"start": start, "stop": stop})
    return merged


def _leaks(texts: pa.Array, automaton: PassageAutomaton) -> tuple[np.ndarray, list, list]:
    """(word counts, leaked word spans, leaked items) of each text."""
    words = split_words(texts, TERMS)
    number = automaton.numbers.get
    known = np.fromiter((number(w, -1) for w in words.vocabulary.cast(pa.large_binary()).to_pylist()),
                        np.int64, len(words.vocabulary))
    numbers = known[words.ids] if len(known) else np.empty(0, np.int64)
    # A match lies within a run of words that items have, and within one text.
    cuts = np.union1d(words.starts, np.flatnonzero(np.diff(numbers < 0)) + 1)
    long = np.flatnonzero(np.diff(cuts) >= automaton.shortest)
    spans: list[list] = [[] for _ in range(len(texts))]
    items: list[set] = [set() for _ in range(len(texts))]
    for start, stop in zip(cuts[long].tolist(), cuts[long + 1].tolist()):
        if numbers[start] >= 0:
            row = int(np.searchsorted(words.starts, start, "right")) - 1
            base = int(words.starts[row])
            for a, b, names in automaton.matches(numbers[start:stop].tolist(), start - base):
                spans[row].append((a, b))
                items[row] |= names
    return np.diff(words.starts), spans, items


def _automata(items: DataFrame, item_id: str, text: str, window: int) -> Iterator[PassageAutomaton]:
    """One automaton for each block of items, whatever the size of the table."""
    size = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    rows = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), text,
                        F.pmod(F.xxhash64(item_id, text), F.lit(blocks)).alias("block"))
    for block in range(blocks):
        found = rows.where(F.col("block") == block).collect()
        words = split_words(pa.array([r[1] for r in found], pa.string()), TERMS)
        spelled = words.vocabulary.cast(pa.large_binary()).to_pylist()
        yield PassageAutomaton(
            ((r[0], [spelled[i] for i in words.ids[a:b]])
             for r, a, b in zip(found, words.starts, words.starts[1:])), window)


def _scan(docs: DataFrame, items: DataFrame, window: int, text: str, item_id: str, item_text: str, added: str,
          finish: Callable[..., list], keep_text: bool) -> DataFrame:
    """``docs`` with the columns ``added``, which ``finish`` makes of texts, word counts, leaks and leaked items."""
    spark = docs.sparkSession
    automata = list(_automata(items, item_id, item_text, window))
    for number, automaton in enumerate(automata):
        shared = spark.sparkContext.broadcast(automaton)
        first, last = number == 0, number == len(automata) - 1

        def compute(batch: pa.RecordBatch, shared=shared, first=first, last=last) -> list:
            counts, spans, leaked = _leaks(batch.column(text), shared.value)
            if not first:  # add to what the passes before have found
                for row, before in enumerate(batch.column("_leaks").to_pylist()):
                    spans[row] += [(s["start"], s["stop"]) for s in before]
                for row, before in enumerate(batch.column("_leaked").to_pylist()):
                    leaked[row] |= set(before)
            leaks, names = [_merged(s) for s in spans], [sorted(i) for i in leaked]
            return finish(batch.column(text), counts, leaks, names) if last else [leaks, names]

        docs = with_text_columns(docs, text, added if last else SO_FAR, compute, keep_text or not last)
        if not last:
            docs = docs.checkpoint()
    return docs.drop("_leaks", "_leaked")


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
               item_id: str = "item_id", item_text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_words``, ``leaks`` (word spans, end exclusive) and ``leaked_items``.

    Words are runs of ASCII letters and digits and of non-ASCII characters, A
    to Z lower-cased. Columns of ``docs`` with these names are replaced. Items
    of more than ``BLOCK_BYTES`` of text take one pass for each block.
    """
    return _scan(docs, items, window, text, item_id, item_text, FOUND, lambda texts, *found: list(found), keep_text)


def _without(text: bytes, leaks: list[dict[str, int]]) -> bytes:
    places = [m.span() for m in _WORD.finditer(TERMS[np.frombuffer(text, np.uint8)].tobytes())]
    kept, at = [], 0
    for leak in leaks:
        kept.append(text[at:places[leak["start"]][0]])
        at = places[leak["stop"] - 1][1]
    return b"".join([*kept, text[at:]])


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without the leaked passages; other words, columns and documents stay as they are.

    A document that was nothing but leaks keeps what stood between them, such
    as punctuation. Nulls stay null.
    """
    def cut(texts: pa.Array, counts: np.ndarray, leaks: list, names: list) -> list:
        # Only texts with a leak are taken out of the column.
        rows = [row for row, spans in enumerate(leaks) if spans]
        whole = texts.cast(pa.large_binary())
        changed = [_without(whole[row].as_py(), leaks[row]) for row in rows]
        mask = np.zeros(len(texts), bool)
        mask[rows] = True
        return [pc.replace_with_mask(whole, pa.array(mask), pa.array(changed, pa.large_binary())).cast(pa.string())]

    return _scan(docs, items, window, text, item_id, item_text, f"`{text}` string", cut, True).select(docs.columns)
