"""Where jobs keep intermediate and output tables when no path is given.

Work folders live under the cluster's shared checkpoint folder, read from
the session (``spark.checkpoint.dir``). Only a local session with none set
gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises on a cluster that names none, rather than falling back to a
    machine-local folder that other executors cannot see.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="silverline-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run."""
    return os.path.join(shared_dir(spark), "silverline", f"{name}-{uuid.uuid4().hex[:12]}")
