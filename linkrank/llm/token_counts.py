"""Count the tokens of whole texts without shipping the tokens."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linkrank.llm.tokenizers import lengths
from linkrank.llm.words import binary_column, with_text_columns


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each text under a tokenizer file.

    No begin, end or other tokens are added; a special token's string inside a
    text counts as the library treats it by default. Batches hold about equal
    numbers of bytes, and texts are cut at places that no token spans. A null
    text is an empty one: 0 bytes and 0 tokens. Repeated rows are each counted;
    columns of ``docs`` with the new names are replaced.
    """
    def compute(batch: pa.RecordBatch) -> list:
        texts = batch.column(text)
        return [pc.binary_length(binary_column(texts)).cast(pa.int64()),
                lengths(tokenizer).encode(texts)]

    return with_text_columns(docs, text, "n_bytes long, n_tokens long", compute, keep_text)
