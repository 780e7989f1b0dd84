"""Helpers for hot keys and size-checked broadcasts.

Link graphs are heavily skewed: a few hub pages receive a large share of all
links, and one page may in principle hold a third of all rows on either side
of an edge. The helpers here find hot keys with a partially aggregated count
(absorbed map-side, so the hub itself never lands in one task), bound the
number of hot keys by construction, and spread a hot key's rows over several
buckets. Broadcasts happen only after the broadcast side has been measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when measured to be below this many bytes.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Keys with at least this share of all rows are spread over several buckets.
# At most 1 / HOT_SHARE keys can qualify, so the hot-key table is bounded.
HOT_SHARE = 1.0 / 4096
# Rows a bucket of a hot key should hold at most, as a share of all rows.
BUCKET_SHARE = 1.0 / 65536


def measured_bytes(df: DataFrame, string_cols: list[str]) -> tuple[int, int]:
    """(row count, approximate in-memory bytes) of ``df``, in one pass."""
    size = F.lit(16)
    for c in string_cols:
        size = size + F.coalesce(F.octet_length(F.col(c)), F.lit(0)) + F.lit(8)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def maybe_broadcast(df: DataFrame, size_bytes: int,
                    limit: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast of ``df`` only when its measured size is below ``limit``."""
    return F.broadcast(df) if size_bytes <= limit else df


def hot_keys(df: DataFrame, key: str, total_rows: int,
             hot_share: float = HOT_SHARE, bucket_share: float = BUCKET_SHARE) -> DataFrame:
    """Keys holding at least ``hot_share`` of ``total_rows`` rows.

    Columns: ``key``, ``buckets`` (how many buckets the key's rows should be
    spread over). The count is partially aggregated before its shuffle, so a
    hot key costs one row per map task. At most ``1 / hot_share`` keys
    qualify, so the result is safe to broadcast.
    """
    threshold = max(2, int(total_rows * hot_share))
    per_bucket = max(1, int(total_rows * bucket_share))
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") >= threshold)
            .select(key, F.ceil(F.col("_rows") / F.lit(per_bucket)).cast("int").alias("buckets")))


def frequent_keys(df: DataFrame, key: str, hot_share: float = HOT_SHARE,
                  bucket_share: float = BUCKET_SHARE) -> DataFrame:
    """Like :func:`hot_keys`, but from counts that are estimated in one pass.

    Every row is counted, in summaries of a fixed size, so no table of keys
    is shuffled. An estimate only decides how rows are spread over tasks.
    """
    most = df.agg(F.count(F.lit(1)).alias("_total"),
                  F.expr(f"approx_top_k(`{key}`, {int(1 / hot_share)}, 20000)").alias("_top"))
    return (most.select("_total", F.explode("_top").alias("_found"))
            .where(F.col("_found.count") >= F.greatest(F.lit(2), F.col("_total") * F.lit(hot_share)))
            .select(F.col("_found.item").alias(key), F.ceil(
                F.col("_found.count") / F.greatest(F.lit(1), F.col("_total") * F.lit(bucket_share))).cast("int").alias("buckets")))


def bucket_of(buckets: Column, spread: Column) -> Column:
    """Bucket number in ``[0, buckets)`` chosen by hashing ``spread`` (0 if not hot)."""
    return F.when(buckets.isNull() | (buckets <= 1), F.lit(0)) \
        .otherwise(F.pmod(F.xxhash64(spread), buckets.cast("long")).cast("int"))


def with_buckets(df: DataFrame, key: str, hot: DataFrame, spread: Column,
                 name: str = "bucket") -> DataFrame:
    """Add column ``name``: a hash bucket for rows of hot keys, 0 otherwise.

    ``hot`` is the bounded output of :func:`hot_keys`, joined by broadcast.
    """
    h = F.broadcast(hot.select(F.col(key).alias("_hot_key"), F.col("buckets").alias("_buckets")))
    return (df.join(h, df[key] == h["_hot_key"], "left")
            .withColumn(name, bucket_of(F.col("_buckets"), spread))
            .drop("_hot_key", "_buckets"))


def replicate_over_buckets(df: DataFrame, key: str, hot: DataFrame,
                           name: str = "bucket") -> DataFrame:
    """One copy of each row per bucket of its key (one copy for cold keys).

    Used on the small side of a join whose large side was spread with
    :func:`with_buckets`; only hot keys are copied, so the growth is bounded
    by the number of hot keys times their buckets.
    """
    h = F.broadcast(hot.select(F.col(key).alias("_hot_key"), F.col("buckets").alias("_buckets")))
    n = F.coalesce(F.col("_buckets"), F.lit(1))
    return (df.join(h, df[key] == h["_hot_key"], "left")
            .withColumn(name, F.explode(F.sequence(F.lit(0), F.greatest(n, F.lit(1)) - F.lit(1))))
            .drop("_hot_key", "_buckets"))
