"""Where jobs put the folders they write: under the shared checkpoint folder of the session.

The cluster names a shared folder in ``spark.checkpoint.dir``; every run takes a fresh
subfolder there. Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_named: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a temporary folder."""
    sc = spark.sparkContext
    folder = sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
    # A core setting cannot change in a running session; the checkpoint folder can still be set.
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="prodlens-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of a job (not created; writers create it)."""
    folder = os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    _named.add(folder)
    return folder


def remove_run_dir(spark: SparkSession, folder: str) -> None:
    """Deletes a folder that ``run_dir`` named in this process, on whatever store it lies."""
    _named.remove(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def drops_shuffles(operator: Callable) -> Callable:
    """Lets Spark delete the shuffle files of each step of ``operator`` when the step ends.

    Else they stay until the driver happens to collect its garbage, and an operator with many
    checkpoints fills the disks with files that nothing reads again. The operator's first argument
    is a DataFrame; afterwards the session's setting is as before.
    """
    @wraps(operator)
    def run(df: DataFrame, *args, **kwargs):
        conf = df.sparkSession.conf
        before = conf.get(CLEANUP_KEY, "false")
        conf.set(CLEANUP_KEY, "true")
        try:
            return operator(df, *args, **kwargs)
        finally:
            conf.set(CLEANUP_KEY, before)

    return run
