"""Where jobs write: a run folder under the cluster's shared checkpoint folder.

The shared folder is the one the session names in ``spark.checkpoint.dir``
(or the one set on the SparkContext).  Each run takes a new, uniquely named
sub-folder, so concurrent or repeated runs never write over each other.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When a local session names none, a private folder is created and set as
    the checkpoint folder, so later calls and ``DataFrame.checkpoint`` agree on
    it.  On a cluster executors do not share local folders, so one must be named.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="tierline-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/tierline/{label}/{uuid.uuid4().hex}"
