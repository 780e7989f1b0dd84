"""Words of whole Arrow columns at once, and columns computed from texts.

The texts of a batch are lower-cased (A to Z only), split and numbered by
Arrow's own kernels, so Python handles each distinct word of a batch once
instead of every word of every text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Texts handled together, in bytes; one longer text is handled alone.
SLICE_BYTES = 8 << 20
#: Texts sent to Python together by a job of many kinds of work, whose workers live on from one to the next.
BATCH_BYTES = 4 << 20
_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_BYTE = np.arange(256, dtype=np.uint8)
#: Byte tables applied before splitting at white space. AS_WRITTEN changes nothing, TOKENS only lowers A to Z;
#: TERMS also turns every ASCII character that is no letter or digit into a space.
AS_WRITTEN = _BYTE
TOKENS = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
TERMS = np.where((TOKENS >= 128) | ((TOKENS >= 97) & (TOKENS <= 122))
                 | ((TOKENS >= 48) & (TOKENS <= 57)), TOKENS, 32).astype(np.uint8)


class Words(NamedTuple):
    """The words of several texts: text ``i`` has ``ids[starts[i]:starts[i + 1]]``."""

    ids: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array


def binary_column(column: pa.Array) -> pa.Array:
    """A text column as binary, nulls as empty texts."""
    return pc.fill_null(column.cast(pa.large_binary()), b"")


def split_words(texts: pa.Array, table: np.ndarray = TOKENS) -> Words:
    """Number the words of ``texts`` (null: no words) by their place in the vocabulary."""
    data = binary_column(texts)
    offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
    raw = data.buffers()[2]
    body = table[np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]]] if raw else _BYTE[:0]
    lowered = pa.Array.from_buffers(pa.large_string(), len(data), [
        None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(body)])
    lists = pc.ascii_split_whitespace(lowered)
    flat = lists.flatten()
    filled = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    starts = np.concatenate(([0], np.cumsum(filled)))[np.asarray(lists.offsets) - lists.offsets[0].as_py()]
    coded = flat.filter(pa.array(filled)).dictionary_encode()
    return Words(coded.indices.to_numpy(), starts, coded.dictionary)


def text_batches(spark: SparkSession) -> None:
    """Let Spark send texts to Python in batches of about ``BATCH_BYTES``, unless the session has its own size.

    A batch is held by the executor and by its worker at once, so Spark's
    default of 64 MB takes several times that for every core.
    """
    if _BATCH_KEY not in spark.conf.getAll:
        spark.conf.set(_BATCH_KEY, str(BATCH_BYTES))


def give_back_memory() -> None:
    """Return what this worker has freed to the system, where its C library can do that."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have about ``most`` bytes together."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
        zero_copy_only=False).astype(np.int64) + 1)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop
    if start and ends[-1] >= most // 8:  # many small batches would spend their time on it
        give_back_memory()  # a worker may wait long for its next task


def with_text_columns(docs: DataFrame, text: str, added: str,
                      compute: Callable[[pa.RecordBatch], list], keep_text: bool = True) -> DataFrame:
    """``docs`` with columns computed from batches of rows.

    ``added`` is the DDL of the new columns and ``compute`` returns their
    values for a batch. A new column replaces one of ``docs`` with the same
    name in any case. ``keep_text=False`` leaves the text out of the result.
    """
    new = StructType.fromDDL(added)
    taken = {name.lower() for name in new.names} | (set() if keep_text else {text.lower()})
    kept = [field for field in docs.schema if field.name.lower() not in taken]
    names = [field.name for field in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        types = to_arrow_schema(new).types
        for batch in batches:
            for part in slices(batch, text):
                values = [v if isinstance(v, pa.Array) else pa.array(v, type=t)
                          for v, t in zip(compute(part), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(n) for n in names] + values,
                                                 names=names + new.names)

    return docs.mapInArrow(run, StructType(kept + new.fields))
