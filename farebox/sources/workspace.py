"""Where jobs keep the tables they write.

Jobs write their tables, stream checkpoints and lineage checkpoints under the
shared folder the cluster names in ``spark.checkpoint.dir``, so that the data
outlives any single executor.  Only in local mode, when that setting is unset,
does a job fall back to a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for a job's output, under the shared folder.

    The folder itself is not created; Spark creates it on write.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a folder every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="farebox-")
        spark.sparkContext.setCheckpointDir(base)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/farebox/{name}-{uuid.uuid4().hex[:12]}"
