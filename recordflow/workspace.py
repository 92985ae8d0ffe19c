"""Where jobs put the tables they write.

Jobs that must materialise output (keyed tables, audit tables, CSV exports,
stream checkpoints) write under the cluster's shared checkpoint folder, the
one named by ``spark.checkpoint.dir``.  Every run takes a fresh sub-folder, so
a job never overwrites or deletes anything it did not create itself.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    On a cluster this must be configured (``spark.checkpoint.dir``), because a
    folder local to one machine is invisible to executors and lost with it.
    In local mode, where every task runs in one process, a private temporary
    folder is created and registered when the setting is absent.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not conf.get("spark.master", "").startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder "
            "(for example on HDFS or object storage) for job output."
        )
    folder = tempfile.mkdtemp(prefix="recordflow-")
    spark.sparkContext.setCheckpointDir(folder)
    return os.path.dirname(spark.sparkContext.getCheckpointDir().rstrip("/"))


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/recordflow/{job}/{uuid.uuid4().hex}"
