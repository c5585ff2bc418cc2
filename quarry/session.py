"""Session helpers: where jobs keep their intermediate and output data.

Jobs never pick machine-local temporary folders. Every folder a job writes
lives below the session's ``spark.checkpoint.dir``, which on a cluster names
shared storage. Each call gets a fresh, uniquely named sub-folder, so reruns
never collide and nothing is deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a single-machine session (``local`` master)
    gets a fresh folder of its own, set as the context's checkpoint folder; any other
    session raises, since a machine-local folder would break on a cluster.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="quarry-")
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one job output."""
    return f"{checkpoint_root(spark)}/quarry/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier such as ``members_3f2a9c``."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def materialize(df, label: str):
    """Write ``df`` as Parquet to a new folder below the checkpoint root and read it back.

    Cuts the lineage like ``checkpoint()`` and survives lost executors, and
    the re-read plan carries no constraints from the plan that produced it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Run a block with one session setting changed, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def shuffle_partitions(spark: SparkSession, n: int):
    """Run a block with ``spark.sql.shuffle.partitions`` set to ``n``, then restore it.

    A streaming query fixes its number of state partitions from this setting
    when its checkpoint is first created; sizing it to the expected state
    (rather than the session default) keeps every micro-batch from running
    one task per empty state partition.
    """
    return session_setting(spark, "spark.sql.shuffle.partitions", str(n))
