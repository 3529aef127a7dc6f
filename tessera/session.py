"""Where jobs keep the tables they write.

Jobs that must store a result (replaced tables, quarantines, cell stores,
streaming progress) write under the shared folder that the cluster names in
``spark.checkpoint.dir``.  Each run takes a fresh sub-folder, so a job never
overwrites a location that a plan is still reading.  Only a local-mode session
without that setting gets a fresh folder on the local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder of this session, creating one for local sessions."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="tessera-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name``."""
    return f"{shared_dir(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write into the shared folder."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def materialized(df):
    """``df`` checkpointed into the shared checkpoint folder (reliable, not
    executor-local), for small results that several plan branches read."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
