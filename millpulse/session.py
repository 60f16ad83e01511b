"""Session settings and the shared folder that jobs write intermediate state to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library is designed around; callers pass them to their builder.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def shared_folder(spark: SparkSession) -> str:
    """The cluster-shared folder for intermediate state.

    It is the one that ``spark.checkpoint.dir`` names; without that setting, a folder
    in the warehouse, which every executor can reach as well.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make RDD/DataFrame ``checkpoint()`` use the shared folder."""
    path = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_folder(spark)}/millpulse/{job}/{uuid.uuid4().hex}"
