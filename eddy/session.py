"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC times, adaptive execution with skew
# handling, and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "eddy") -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder that every executor sees; it
    is used as is, and a cluster session without it is refused, since each
    machine would write to its own disk. Only a local session (one machine)
    gets a fresh temporary folder when the setting is missing.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = local_checkpoint_dir(spark.sparkContext.master)
        spark.conf.set("spark.checkpoint.dir", current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def local_checkpoint_dir(master: str) -> str:
    """A new temporary folder for a session on one machine; refuses any other master."""
    if not re.match(r"local(\[|$)", master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share: "
                         f"master {master!r} spans machines, and a local folder would be read incompletely")
    return tempfile.mkdtemp(prefix="eddy-ckpt-")


def work_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder of the shared checkpoint folder for a job's tables."""
    return os.path.join(ensure_checkpoint_dir(spark), name)


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder now and continue from the written copy.

    Used where one intermediate result feeds several branches of a job: it is
    computed once, in one pass, and its lineage is cut, so a lost executor
    re-reads it instead of recomputing it from the raw input. Each call
    writes a new folder, which is removed when the application ends.
    """
    spark = df.sparkSession
    path = os.path.join(work_dir(spark, "materialized"), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)
