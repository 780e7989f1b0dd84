"""Session helpers: a sensible local session and the shared work folder.

Jobs that cut lineage or keep intermediate state write into the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder must be
shared storage (HDFS, S3, ...); the library never falls back to a
machine-local temporary folder there. Only a ``local[...]`` session without
the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "linkrank") -> SparkSession:
    """A ``local[cores]`` session tuned for small inputs (tests, benchmarks)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating one only for local sessions.

    The folder named in ``spark.checkpoint.dir`` (or already set on the
    SparkContext) wins. A cluster session without it is an error, because a
    temporary folder on one machine would not survive the loss of that
    machine and is invisible to the other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current is not None:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder on shared storage before running linkrank jobs")
    folder = tempfile.mkdtemp(prefix="linkrank-ckpt-")
    spark.conf.set(CHECKPOINT_KEY, folder)
    sc.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    """Join path pieces of a Hadoop URI or a local path."""
    out = base.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out


def table_path(tables_dir: str, name: str) -> str:
    """Location of the parquet table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet") if "://" not in tables_dir \
        else join_path(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))
