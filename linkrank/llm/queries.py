"""One report for each operator over the ``documents`` table of a folder of tables.

Each function takes ``(spark, tables_dir)`` and covers the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import (byte_pairs, decontaminate, fill_in_middle, language, language_model, licenses, near_duplicates,
                          packing, periodic_runs, quality, secrets, sharding, token_counts)
from linkrank.llm.tokenizers import tokenizer_path
from linkrank.session import ensure_checkpoint_dir, read_table

PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 1
COUNTING_TOKENIZER, TOKEN_LIMIT = "byte_bpe_50k.json", 512
RANKS = "byte_bpe_multi_50k.tiktoken"
SHARDS = 16


def _documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return read_table(spark, tables_dir, "documents").select(*columns)


def _sha256(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def held_out(folds: int) -> Column:
    """Whether a document is kept from training: fold 2 of its id's checksum. Null ids are as empty ones."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds)) == 2


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words?"""
    found = decontaminate.find_leaks(_documents(spark, tables_dir, "doc_id", "text"),
                                     read_table(spark, tables_dir, "benchmark"), keep_text=False)
    n_hit = F.aggregate("leaks", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("leaked_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("leaked_items"), ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("leaks") > 0).alias("contaminated"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document under a language model of the others?"""
    docs = _documents(spark, tables_dir, "doc_id", "text")
    scores, model = language_model.train_and_score(docs, ~held_out(7))
    return scores.select("doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where does each piece of each document stand in training sequences of 4096 tokens?"""
    return packing.pack_documents(_documents(spark, tables_dir, "doc_id", "text"), tokenizer_path(PACKING_TOKENIZER), END_ID)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are too short, repetitive or unlike their language?"""
    docs = _documents(spark, tables_dir, "doc_id", "text", "lang")
    measured = quality.measure_quality(docs, quality.build_references(docs), keep_text=False)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), (~failed & F.col("typical")).alias("kept"),
                           "character_distance", "word_distance")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which passwords, keys and tokens stand in each document, and where?"""
    found = secrets.find_secrets(_documents(spark, tables_dir, "doc_id", "text"))
    base = ["assign", "access", "hex"]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    known = F.filter("secrets", lambda s: s["kind"].isin(base))
    return found.select("doc_id", *counts, F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which language is each document in?"""
    docs = _documents(spark, tables_dir, "doc_id", "text", "lang")
    prototypes = language.learn_prototypes(docs.where(~held_out(4)))
    return language.identify_language(docs.select("doc_id", "text"), prototypes, keep_text=False) \
        .select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of 16 shards gets each document, and which if there is one more?"""
    text = F.coalesce("text", F.lit(""))
    docs = _documents(spark, tables_dir, "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"))
    return sharding.assign_shards(docs, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences does each document name?"""
    docs = _documents(spark, tables_dir, "doc_id", "text")
    found = licenses.find_licenses(docs, licenses.order_notices(docs), keep_text=False)
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join("license_labels", ",").alias("labels"), F.col("license_score").alias("score"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, by runs of four words?"""
    docs = _documents(spark, tables_dir, "doc_id", "text")
    return near_duplicates.group_near_duplicates(docs, size=4, least=0.8).select(
        "doc_id", "n_shingles", "component_id", "kept")


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens has each document, and is that over 512?"""
    return token_counts.count_tokens(_documents(spark, tables_dir, "doc_id", "text"), tokenizer_path(COUNTING_TOKENIZER),
                                     keep_text=False).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def run_report(docs: DataFrame) -> DataFrame:
    """Which runs of repeated words has each document, which repeats most often, and what is left without repeats?

    Digests stand for the list of runs and for the text that is left.
    """
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"), keep_text=False)

    def more(best: Column, run: Column) -> Column:  # of equal ones the first stays
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    nothing = F.lit(None).cast("struct<start: long, length: long, period: long>")
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (found.withColumn("best", F.aggregate("runs", nothing, more))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
                    _sha256(F.array_join(listed, "")).alias("runs_sha256"), _sha256(F.col("collapsed")).alias("collapsed_sha256")))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How is each document rearranged for filling in its middle, and does that give the text back?"""
    found = fill_in_middle.fill_in_middle(_documents(spark, tables_dir, "doc_id", "text"), keep_text=False)
    form, text = F.col("form"), F.col("rearranged")
    return found.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        _sha256(text).alias("output_sha256"),
                        _sha256(fill_in_middle.restored(form, text)).alias("restored_sha256"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which tokens has each document by merge ranks, and do they give the text back?"""
    ranks = tokenizer_path(RANKS)
    encoded = byte_pairs.encode_texts(_documents(spark, tables_dir, "doc_id", "text"), ranks, keep_text=False)
    return byte_pairs.decode_texts(encoded, ranks).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), _sha256(F.col("ids")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"))
