"""Session helpers: shared work folders for job outputs, checkpoints and models."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    The folder comes from the session (``spark.checkpoint.dir`` or the
    context's checkpoint directory).  Only a local session without one gets a
    fresh private folder, which is then registered as its checkpoint
    directory; a cluster session without the setting is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="tripflow-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
