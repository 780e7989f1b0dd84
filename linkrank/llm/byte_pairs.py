"""Encode texts by a byte vocabulary with merge ranks, and decode them exactly.

Every prefix of a piece of text has exactly one token that can stand last in
its encoding: one that follows the last token of the prefix before it without
merging with it. So these last tokens are found from left to right, one byte
after the other, and walking back over them gives the encoding. A longer text
continues where the shorter one ended, and an edit changes only the last
tokens near it.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from linkrank.llm.tokenizers import PieceEncoder, joined
from linkrank.llm.words import with_text_columns

#: Pieces of English-like text that are encoded on their own: word endings after an apostrophe, and runs of letters,
#: of numbers and of other characters, each with the space before it, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stretches of text, pieces and pairs of tokens that a worker remembers; then it starts anew.
REMEMBERED_STRETCHES, REMEMBERED_PIECES, REMEMBERED_PAIRS = 300_000, 300_000, 500_000
_NEVER = 1 << 40


class Vocabulary:
    """Tokens with their ranks, and which of them stay apart side by side.

    A file has one token a line: its bytes in base64 and its rank. Merging
    takes the pair whose bytes together have the least rank, the leftmost of
    equal ones, until no pair is a token. Every token must arise that way,
    and each of the 256 bytes must be a token.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            found = ((base64.b64decode(token), int(rank)) for token, rank in map(bytes.split, lines))
            self.ranks = dict(sorted(found, key=lambda pair: pair[1]))
        if not all(bytes([byte]) in self.ranks for byte in range(256)):
            raise ValueError(f"{path} lacks a byte")
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.halves: dict[int, tuple[int, int]] = {}
        self.apart: dict[int, bool] = {}  # what stay_apart has found, by left << 32 | right
        for token, rank in self.ranks.items():
            if len(token) > 1:
                self.halves[rank] = self._last_merge(token, rank)

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int]:
        """The two tokens that merge into ``token``."""
        for cut in range(1, len(token)):
            left, right = self.ranks.get(token[:cut], rank), self.ranks.get(token[cut:], rank)
            if max(left, right) < rank and self._seam_holds(left, right, rank):
                return left, right
        raise ValueError(f"token {rank} cannot arise by merging")

    def _seam_holds(self, left: int, right: int, before: int = _NEVER) -> bool:
        """Whether nothing merges across the seam of two tokens, looking at merges of less than rank ``before``.

        Takes the tokens apart again, the latest merge first. At each step the
        two tokens at the seam would have merged, had their rank come before
        that of the merge just undone.
        """
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], _NEVER) < before:
                return False
            if right >= left and right in self.halves:
                before, right = right + 1, self.halves[right][0]  # of equal merges the left one comes first
            elif left in self.halves:
                before, left = left, self.halves[left][1]
            elif right in self.halves:
                before, right = right + 1, self.halves[right][0]
            else:
                return True

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether ``left`` and then ``right`` is how their bytes together are encoded."""
        known = self.apart.get(left << 32 | right)
        if known is None:
            if len(self.apart) >= REMEMBERED_PAIRS:
                self.apart.clear()
            known = self.apart[left << 32 | right] = self._seam_holds(left, right)
        return known


def shared(a: bytes, b: bytes) -> int:
    """How many bytes two pieces have in common at their starts."""
    most = min(len(a), len(b))
    for at in range(most):
        if a[at] != b[at]:
            return at
    return most


class Encoding:
    """A piece of text, as bytes, with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def _find_last(self, end: int) -> Iterator[int]:
        """The tokens that end the prefixes of ``end`` bytes and more, each once the one before it stands in ``last``."""
        data, last = self.data, self.last
        token_of, apart, stay_apart = self.vocabulary.ranks.get, self.vocabulary.apart.get, self.vocabulary.stay_apart
        for end in range(end, len(data) + 1):
            start = end - 1
            while True:
                token = token_of(data[start:end])
                if token is not None:
                    if not start:
                        break
                    fits = apart(last[start - 1] << 32 | token)
                    if fits or (fits is None and stay_apart(last[start - 1], token)):
                        break
                start -= 1
            yield token

    def append(self, more: bytes) -> None:
        """Add bytes at the end; nothing that is known changes."""
        self.data += more
        for token in self._find_last(len(self.last) + 1):
            self.last.append(token)

    def cut(self, size: int) -> None:
        """Keep the first ``size`` bytes."""
        self.data = self.data[:size]
        del self.last[size:]

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in the place of bytes ``start`` to ``stop``; returns how many prefixes were encoded anew.

        A last token depends on those of the ``longest`` prefixes before it
        alone. So once as many in a row are as they were, all others are too.
        """
        old, self.last = self.last[stop:], self.last[:start]
        self.data = self.data[:start] + new + self.data[stop:]
        same, edited = 0, start + len(new)
        for end, token in enumerate(self._find_last(start + 1), start + 1):
            self.last.append(token)
            same = same + 1 if end > edited and token == old[end - edited - 1] else 0
            if same == self.vocabulary.longest:
                self.last += old[end - edited:]
                return end - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        """The encoding of the whole piece."""
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class RankEncoder(PieceEncoder):
    """Encodes each distinct stretch of text once, as little-endian unsigned 32-bit ids."""

    def __init__(self, path: str, split: str = SPLIT):
        self.vocabulary = Vocabulary(path)
        self.split, self.combine = regex.compile(split), joined
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def learn(self, wanted: Iterable[str]) -> None:
        """Encode the stretches that are new.

        Their new pieces come in order, so that each begins where it differs
        from the one before.
        """
        if len(self.known) > REMEMBERED_STRETCHES:
            self.known.clear()
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces.clear()
        new = {stretch: self.split.findall(stretch) for stretch in set(wanted).difference(self.known)}
        encoding = Encoding(self.vocabulary)
        for piece in sorted(set(chain.from_iterable(new.values())).difference(self.pieces)):
            data = piece.encode()
            same = shared(encoding.data, data)
            encoding.cut(same)
            encoding.append(data[same:])
            self.pieces[piece] = array("I", encoding.ids()).tobytes()
        for stretch, found in new.items():
            self.known[stretch] = b"".join(map(self.pieces.__getitem__, found))


@lru_cache(maxsize=1)
def _encoder(path: str, split: str) -> RankEncoder:
    """This worker's encoder."""
    return RankEncoder(path, split)


@lru_cache(maxsize=1)
def _token_bytes(path: str) -> pa.Array:
    """The bytes of each token, by rank; null where no token has a rank."""
    with open(path, "rb") as lines:
        found = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return pa.array([found.get(rank) for rank in range(max(found) + 1)], pa.large_binary())


def encode_texts(docs: DataFrame, ranks: str, split: str = SPLIT, text: str = "text", name: str = "ids",
                 keep_text: bool = True) -> DataFrame:
    """``docs`` with the token ids of each whole text, as little-endian unsigned 32-bit numbers in one binary value.

    ``ranks`` is the vocabulary's file, which every executor needs. ``split``
    finds the pieces that are encoded each on their own; it must cover the
    whole text and may put a space between two characters that are no white
    space only at a piece's start. No special tokens are added, and their
    strings in a text are ordinary text. A null text is an empty one and has
    no ids. Repeated rows are each encoded; a column called ``name``, in any
    case, is replaced.
    """
    def compute(batch: pa.RecordBatch) -> list:
        return [_encoder(ranks, split).encode(batch.column(text))]

    return with_text_columns(docs, text, f"`{name}` binary", compute, keep_text)


def decode_texts(docs: DataFrame, ranks: str, ids: str = "ids", name: str = "decoded", keep_ids: bool = True) -> DataFrame:
    """``docs`` with the bytes that the token ids in ``ids`` stand for.

    Null ids give no bytes, an unknown id fails. The result is binary, since
    ids need not end where a character ends; cast it to string for text. A
    column called ``name``, in any case, is replaced.
    """
    def compute(batch: pa.RecordBatch) -> list:
        values = pc.fill_null(batch.column(ids).cast(pa.large_binary()), b"")
        ends = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
        raw = values.buffers()[2]
        numbers = np.frombuffer(raw, np.uint8)[ends[0]:ends[-1]].view("<u4") if raw else np.empty(0, np.uint32)
        found = _token_bytes(ranks).take(pa.array(numbers))
        if found.null_count:
            raise ValueError("an id stands for no token")
        # The bytes of all tokens lie side by side; only the texts' ends are new.
        starts = np.frombuffer(found.buffers()[1], np.int64)[:len(found) + 1] if len(found) else np.zeros(1, np.int64)
        return [pa.Array.from_buffers(pa.large_binary(), len(values), [
            None, pa.py_buffer(starts[(ends - ends[0]) // 4]), found.buffers()[2]]).cast(pa.binary())]

    return with_text_columns(docs, ids, f"`{name}` binary", compute, keep_ids)

