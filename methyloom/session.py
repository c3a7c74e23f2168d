"""Session helpers shared by the jobs."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app: str = "methyloom", cores: int | str = "*", partitions: int = 8) -> SparkSession:
    """A local session tuned for small runs and tests (AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    When a local session has none, a fresh folder under the system temporary
    directory is created and registered for it.  On a cluster that folder would
    not be shared, so the setting is required there.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = tempfile.mkdtemp(prefix="methyloom-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one written table."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """The same rows, read from a Parquet table in the shared scratch folder: it
    survives the loss of executors, and takes a fraction of a checkpoint's space."""
    path = scratch_path(df.sparkSession, "cut")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def files_state(spark: SparkSession, path: str) -> str:
    """A text that changes whenever a file in ``path`` does."""
    files = spark.read.format("binaryFile").load(path).select("path", "modificationTime", "length")
    return str(sorted(map(tuple, files.collect())))


def reuse_written(spark: SparkSession, key: str, inputs: list[str], build) -> str:
    """Path of a table derived once per session: the first call runs
    ``build(path)`` to write it below the checkpoint root and records the
    path in the session's settings; later calls with the same key and
    unchanged ``inputs`` (paths) read that table instead of deriving it again."""
    state = "|".join([key, *(files_state(spark, path) for path in inputs)])
    setting = "methyloom.derived." + hashlib.sha1(state.encode()).hexdigest()[:16]
    path = spark.conf.get(setting, None)
    if path:
        return path
    path = scratch_path(spark, "derived")
    build(path)
    spark.conf.set(setting, path)
    return path
