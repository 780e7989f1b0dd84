"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stage before has kept. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import decontaminate, language, near_duplicates, packing, secrets
from linkrank.llm.queries import END_ID, PACKING_TOKENIZER
from linkrank.llm.tokenizers import tokenizer_path
from linkrank.llm.words import text_batches
from linkrank.session import read_table, work_dir

#: Encoded pieces of text that a packing worker keeps; it has little memory left after the other stages.
REMEMBERED_PIECES = 150_000


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if they have it, of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without a letter; others without a stated language get the one found, if any could be learnt."""
    text_batches(spark)
    # Not learnt, so that it is only found for texts without a letter.
    prototypes = language.learn_prototypes(docs.where(F.col("lang") != language.UNKNOWN))
    if not prototypes.languages:
        prototypes = language.NOTHING_LEARNT
    found = language.identify_language(docs, prototypes, names=("_language", "_score"))
    return found.where(~F.col("_language").eqNullSafe(language.UNKNOWN)) \
        .withColumn("lang", F.coalesce("lang", "_language")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    text_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    text_batches(spark)
    return _counted(decontaminate.remove_leaks(docs, read_table(spark, tables_dir, "benchmark")))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets by their kind."""
    return _counted(secrets.redact_secrets(docs))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all texts in training sequences."""
    text_batches(spark)
    return packing.pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), END_ID, remembered=REMEMBERED_PIECES)


STAGES = [
    ("known_language", known_language),
    ("without_near_duplicates", without_near_duplicates),
    ("without_benchmarks", without_benchmarks),
    ("without_secrets", without_secrets),
    ("packed", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is a table in the shared folder."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
