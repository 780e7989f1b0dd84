"""Pack tokenized documents into training sequences of a fixed size.

Bounded-space online best-fit: a task keeps a fixed number of open sequences
in a bitset keyed by free space. A piece goes where it leaves the least room;
if it fits nowhere, a new sequence opens, for which the fullest one closes.
Tasks pack shares of the pieces on their own. What is still open at their end
is packed once more, together.

A null text is an empty one and still has its end token. Repeated rows are
packed each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from linkrank.llm.tokenizers import REMEMBERED, forget_pieces, id_bytes
from linkrank.llm.words import slices
from linkrank.session import work_dir

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 1024
#: Pieces that one task packs, about; fewer when they carry their token ids.
TASK_PIECES, TASK_PIECES_WITH_IDS = 100_000, 20_000


class OpenSequences:
    """At most ``most`` sequences with free space, found by the space they have."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.spaces = 0  # bit f: some open sequence has f free places
        self.by_space: dict[int, list[int]] = {}
        self.open = self.begun = 0

    def _take(self, above: int) -> tuple[int, int] | None:
        """Remove the fullest open sequence with at least ``above`` free places."""
        fitting = self.spaces >> above
        if not fitting:
            return None
        space = above + (fitting & -fitting).bit_length() - 1
        held = self.by_space[space]
        sequence = held.pop()
        if not held:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence, space

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of ``length`` tokens, 1 to ``size``."""
        found = self._take(length)
        if found is None:
            if self.open == self.most:
                self._take(1)
            found = self.begun, self.size
            self.begun += 1
        sequence, space = found
        if space > length:
            self.by_space.setdefault(space - length, []).append(sequence)
            self.spaces |= 1 << (space - length)
            self.open += 1
        return sequence, self.size - space

    def unfinished(self) -> set[int]:
        return {s for held in self.by_space.values() for s in held}


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE_TOKENS,
                  doc_id: str = "doc_id", text: str = "text", keep_ids: bool = False,
                  remembered: int = REMEMBERED) -> DataFrame:
    """Pieces of at most ``size`` tokens: ``doc_id, piece, start, length, ids_crc32[, ids]``.

    A document is its text's token ids and then ``end_id``. Only documents of
    more than ``size`` tokens are cut. ``ids`` holds little-endian unsigned
    32-bit numbers. ``remembered`` stretches of text are encoded only once by a
    worker; fewer take less memory and more time.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    end = end_id.to_bytes(4, "little")
    schema = StructType([source.schema["doc_id"]]).add("piece", "integer").add("start", "long") \
        .add("length", "long").add("ids_crc32", "long")
    schema = schema.add("ids", "binary") if keep_ids else schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 12 << 20):
                documents = id_bytes(tokenizer, remembered).encode(part.column("text"))
                owner, pieces = [], []
                for row, ids in enumerate(documents):
                    ids += end
                    for number, at in enumerate(range(0, len(ids), 4 * size)):
                        own = ids[at:at + 4 * size]
                        owner.append(row)
                        pieces.append((number, at // 4, len(own) // 4, zlib.crc32(own), own))
                columns = list(zip(*pieces))
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][:len(schema) - 1]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(owner, pa.int64())),
                     *(pa.array(c, t) for c, t in zip(columns, types))], names=schema.names)
        forget_pieces()  # this worker may do other work next, or wait

    return source.mapInArrow(run, schema)


def _packed(pieces: DataFrame, tasks: int, turn: int, size: int, most: int) -> DataFrame:
    """``pieces`` with ``sequence_id, offset`` and whether the sequence is still ``open``."""
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()),
                         StructField("offset", LongType()), StructField("open", BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = (turn << 60) + (TaskContext.get().partitionId() << 36)
        sequences, held = OpenSequences(size, most), []
        for batch in batches:
            held.append((batch, [sequences.place(n) for n in batch.column("length").to_pylist()]))
        unfinished = sequences.unfinished()
        for batch, places in held:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in places], pa.int64()),
                 pa.array([at for _, at in places], pa.int64()),
                 pa.array([s in unfinished for s, _ in places], pa.bool_())], names=schema.names)

    # A task that runs again must see its pieces in the same, mixed order.
    return (pieces.repartition(tasks).sortWithinPartitions(F.xxhash64(*pieces.columns), *pieces.columns)
            .mapInArrow(run, schema))


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, most: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` (any columns and a ``length`` of 1 to ``size``) with ``sequence_id`` and ``offset``.

    The pieces of a sequence lie side by side from offset 0. Each step is a
    table in the shared folder, so lost executors cannot mix two packings.
    """
    spark = pieces.sparkSession
    folder = work_dir(spark, "packing")
    pieces.write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    most_pieces = TASK_PIECES_WITH_IDS if "ids" in pieces.columns else TASK_PIECES
    done = []
    for turn in range(2):
        tasks = -(-pieces.count() // most_pieces) or 1
        _packed(pieces, tasks, turn, size, most).write.parquet(f"{folder}/packed-{turn}")
        packed = spark.read.parquet(f"{folder}/packed-{turn}")
        if turn or tasks == 1:
            done.append(packed)
            break
        done.append(packed.where(~F.col("open")))
        pieces = packed.where("open").drop("sequence_id", "offset", "open")
    return reduce(DataFrame.unionByName, done).drop("open")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE_TOKENS,
                   doc_id: str = "doc_id", text: str = "text", keep_ids: bool = False,
                   remembered: int = REMEMBERED) -> DataFrame:
    """Where each piece of each document stands: see :func:`cut_documents` and :func:`pack_pieces`."""
    return pack_pieces(cut_documents(docs, tokenizer, end_id, size, doc_id, text, keep_ids, remembered), size)


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids, length`` of packed pieces that kept their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"])).alias("ids"),
        F.sum("length").alias("length"))
