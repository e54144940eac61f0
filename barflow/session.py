"""The shared work folder the jobs write into."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder that the driver and all executors share for intermediate tables.

    It is the session's checkpoint folder, named by ``spark.checkpoint.dir`` or
    set with ``setCheckpointDir``. Only a local session without one gets a
    fresh folder on this machine; a cluster must name its own, because files
    on one machine's disk are invisible to the others.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="barflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/barflow/{name}-{uuid.uuid4().hex[:12]}"
