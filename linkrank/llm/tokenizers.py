"""Public tokenizers applied piece by piece, each distinct piece once.

A text is cut before every single space that stands between two characters
that are no white space. No token of these tokenizers spans such a place, so
the tokens of a text are those of its pieces, and a worker need not encode a
piece that it has seen before.

Most pieces are words and marks. They are cut once more where letters and marks
meet, and the merges are applied to their words directly, without the steps that
other texts need first (see :class:`Words`).
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkrank.llm.words import give_back_memory

#: Pieces that a worker remembers; then it starts anew.
REMEMBERED = 500_000
#: Bytes of new pieces that are encoded in one call.
BATCH_BYTES = 1 << 16
#: Letters that normal forms and lower case change one by one, and marks that no token shares with a letter.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
MARKS = r"!\"#$%&()*+,\-./:;=?@\[\\\]^_`{}~"
#: Words and marks, each after one space or line end at most.
PLAIN = re.compile(rf" ?(?:[{LETTERS}]+|[{MARKS}]+)(?:\n?(?:[{LETTERS}]+|[{MARKS}]+))*")
PARTS = re.compile(rf" ?[{LETTERS}]+| ?[{MARKS}]+|\n")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The vocabulary file ``name`` in ``folder``, by default that in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pieces(text: str) -> list[str]:
    """Cut a text at safe places; each piece but the first starts with its space."""
    first, *parts = text.split(" ")
    found = [first]
    for part in parts:
        if part and found[-1] and not part[0].isspace() and not found[-1][-1].isspace():
            found.append(" " + part)
        else:
            found[-1] += " " + part
    return found


def joined(values: list[bytes], numbers: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """For each stretch of ``numbers`` from one start to the next, the values with these numbers side by side."""
    flat = pa.array(values, pa.large_binary()).take(pa.array(numbers))
    ends = np.frombuffer(flat.buffers()[1], np.int64)[starts].tolist()
    raw = memoryview(flat.buffers()[2] or b"")
    return [bytes(raw[a:b]) for a, b in zip(ends, ends[1:])]


def summed(values: list[int], numbers: np.ndarray, starts: np.ndarray) -> list[int]:
    """For each stretch of ``numbers`` from one start to the next, the sum of the values with these numbers."""
    return np.diff(np.concatenate(([0], np.cumsum(np.array(values, np.int64)[numbers])))[starts]).tolist()


class Words:
    """Token ids of words of :data:`LETTERS`, by the tokenizer's merges alone.

    What its other steps make of a letter is asked once for each. ``usable`` is
    false if they do not treat letters one by one.
    """

    def __init__(self, tokenizer):
        self.model = tokenizer.model
        letters = [c for c in map(chr, range(256)) if re.fullmatch(f"[{LETTERS}]", c)]

        def prepared(text: str) -> list[str]:
            text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
            return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else []

        self.table = {ord(c): "".join(prepared(c)) for c in letters}
        self.table[ord(" ")] = "".join(prepared(" a")).removesuffix(self.table[ord("a")])
        every = " " + "".join(letters)
        added = (token.content for token in tokenizer.get_added_tokens_decoder().values())
        self.usable = prepared(every) == [every.translate(self.table)] and not any(map(PLAIN.fullmatch, added))

    def ids(self, word: str) -> list[int]:
        """The tokens of a word that was translated by ``table``."""
        return [token.id for token in self.model.tokenize(word)]


class PieceEncoder:
    """What ``keep`` makes of the token ids of each piece, put together by ``combine`` (see :func:`joined`).

    Kept values of neighbouring parts are added.
    """

    def __init__(self, path: str, keep: Callable[[list[int]], object], combine: Callable[[list, np.ndarray, np.ndarray], list],
                 remembered: int = REMEMBERED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keep, self.combine, self.remembered = keep, combine, remembered
        self.known: dict[str, object] = {}
        self.known_words: dict[str, object] = {}
        self.known_marks: dict[str, object] = {}
        self.words = Words(self.tokenizer)

    def _encode(self, batch: list[str]) -> None:
        encoded = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        self.known.update(zip(batch, (self.keep(e.ids) for e in encoded)))

    def _plain(self, piece: str) -> object:
        """The kept value of a piece of words and marks, each of which is encoded once."""
        found = None
        for part in (piece,) if piece.lstrip(" ").isalpha() else PARTS.findall(piece):
            if part[-1].isalpha():
                word = part.translate(self.words.table)
                value = self.known_words.get(word)
                if value is None:
                    value = self.known_words[word] = self.keep(self.words.ids(word))
            else:
                value = self.known_marks.get(part)
                if value is None:
                    value = self.known_marks[part] = self.keep(self.tokenizer.encode(part, add_special_tokens=False).ids)
            found = value if found is None else found + value
        return found

    def learn(self, wanted: Iterable[str]) -> None:
        """Encode the pieces that are new, in batches of about equal bytes."""
        for known in (self.known, self.known_words, self.known_marks):
            if len(known) > self.remembered:
                known.clear()
        batch, size = [], 0
        for piece in set(wanted).difference(self.known):
            if self.words.usable and PLAIN.fullmatch(piece):
                self.known[piece] = self._plain(piece)
                continue
            batch.append(piece)
            size += len(piece)
            if size >= BATCH_BYTES:
                self._encode(batch)
                batch, size = [], 0
        if batch:
            self._encode(batch)

    def encode(self, texts: pa.Array) -> list:
        """The kept values of each text's pieces put together in order (null: an empty text)."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        lists = pc.split_pattern(texts, " ")
        coded = lists.flatten().dictionary_encode()
        words, numbers = coded.dictionary, coded.indices.to_numpy()
        starts = np.asarray(lists.offsets) - lists.offsets[0].as_py()
        empty = pc.equal(pc.binary_length(words), 0)
        opens, closes = (pc.or_(empty, pc.utf8_is_space(edge)).to_numpy(zero_copy_only=False)[numbers] for edge in (
            pc.utf8_slice_codeunits(words, 0, 1), pc.utf8_slice_codeunits(words, -1)))
        unsafe = np.concatenate(([False], opens[1:] | closes[:-1]))
        unsafe[starts[:-1]] = False
        unsafe = np.diff(np.concatenate(([0], np.cumsum(unsafe)))[starts]) > 0
        # Most texts have single spaces between words; only the others are cut one by one.
        cut = {row: pieces(texts[row].as_py()) for row in np.flatnonzero(unsafe).tolist()}
        spaced = pc.binary_join_element_wise(*(pa.scalar(x, words.type) if isinstance(x, str) else x for x in ("", words, " "))).to_pylist()
        firsts = words.take(pa.array(numbers[starts[:-1]])).to_pylist()
        self.learn(chain(spaced, firsts, *cut.values()))
        numbers = numbers.astype(np.int64)
        numbers[starts[:-1]] = np.arange(len(spaced), len(spaced) + len(firsts))
        found = self.combine([self.known[p] for p in chain(spaced, firsts)], numbers, starts)
        for row, parts in cut.items():
            found[row], = self.combine([self.known[p] for p in parts], np.arange(len(parts)), np.array([0, len(parts)]))
        return found


@lru_cache(maxsize=None)
def lengths(path: str) -> PieceEncoder:
    """This worker's encoder that keeps numbers of tokens."""
    return PieceEncoder(path, len, summed)


@lru_cache(maxsize=None)
def id_bytes(path: str, remembered: int = REMEMBERED) -> PieceEncoder:
    """This worker's encoder that keeps ids as little-endian unsigned 32-bit numbers."""
    return PieceEncoder(path, lambda ids: array("I", ids).tobytes(), joined, remembered)


def forget_pieces() -> None:
    """Free what this worker remembers, for other work that needs the memory."""
    lengths.cache_clear()
    id_bytes.cache_clear()
    give_back_memory()
