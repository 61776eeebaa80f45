"""Where jobs keep the tables they write when the caller names no location.

Jobs that persist state (bronze, silver, gold, star tables, stream checkpoints) need
a folder every executor can reach. The cluster names such a shared folder in
``spark.checkpoint.dir``; a run takes a fresh sub-folder of it, so separate runs
never see each other's files. Only a local session without that setting gets a
folder made on this machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: a cluster job needs a shared folder "
                "for its checkpoints and tables")
        configured = tempfile.mkdtemp(prefix="strata-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_workspace(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the shared root for one run of ``purpose``."""
    return f"{shared_root(spark)}/strata/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, persist: bool = False):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy,
    which survives the loss of executors, unlike a cached one.

    Writing the checkpoint recomputes the frame's last stage (earlier shuffle
    output is reused). With ``persist`` the frame is kept while it is written so
    that stage runs once: worth it when the last stage is expensive, such as
    decoding JSON, and not for small frames.
    """
    if not persist:
        return df.checkpoint(eager=True)
    from pyspark import StorageLevel
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
