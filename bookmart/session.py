"""Session settings and the shared working folder.

Lineage is cut with reliable checkpoints or written tables, both placed in
the folder the cluster names in ``spark.checkpoint.dir``. Only when no such
folder is configured (local runs and tests) does this module pick one.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for; applied with ``tune``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume (adaptive execution, UTC)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; a fresh local one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="bookmart-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def kept_rows(df: DataFrame, name: str) -> DataFrame:
    """The rows of df, worked out once and read back from compressed files in a new folder.

    It cuts the lineage as a checkpoint does, with far fewer bytes for rows that hold text.
    """
    folder = new_workspace(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def side_by_side(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps that do not need each other at the same time and return their results in order.

    Each step is a few small Spark jobs; one after the other they would leave most of the cluster idle.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(s)) for s in steps]]
