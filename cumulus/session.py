"""The shared folder that jobs use for checkpoints and their own tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint directory (``spark.checkpoint.dir``).

    On a cluster it must name shared storage and is required. A local
    session without one (a single machine, as in development) gets a new
    folder in the machine's temporary directory.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="cumulus-"))
        else:
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their tables")
        found = sc.getCheckpointDir()
    return found.rstrip("/")
