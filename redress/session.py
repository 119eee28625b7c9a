"""Session helpers: shared work folders and reliable checkpoints.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so written tables survive the loss of any executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only when none is configured.

    A cluster names its shared folder in ``spark.checkpoint.dir``. When the
    setting is absent in a local session, a fresh folder is made for this
    session and recorded in the setting, so later calls agree. A cluster
    session without the setting is an error: a machine-local folder would not
    survive the loss of the machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="redress-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, fresh: bool = True) -> str:
    """A folder for one job's written tables, below the shared checkpoint folder.

    With ``fresh`` each call gets its own folder, so reruns never see
    files of an earlier run.
    """
    root = checkpoint_root(spark)
    path = f"{root}/redress/{job}"
    if fresh:
        path = f"{path}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared folder.

    The rows are cached while the checkpoint is written: otherwise Spark
    computes them once to count and again to write the checkpoint files.
    Later reads come from the checkpoint files, so losing an executor
    does not force a recomputation.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
