"""Where jobs keep the files and catalog objects they create.

Every job that writes (snapshots, staged feeds, suite tables) needs a folder that all executors
can reach.  On a cluster that is the shared folder named by ``spark.checkpoint.dir``; the same
folder is used for ``DataFrame.checkpoint()`` when a job cuts lineage.  In local mode, where the
setting is often unset, a fresh temporary folder is created and registered once per session.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job output, read from the session.

    Falls back to a fresh local folder only when the master is local and nothing is configured;
    a cluster without ``spark.checkpoint.dir`` is an error rather than a silent local path.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    root = tempfile.mkdtemp(prefix="loadsmith-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def unique_suffix() -> str:
    """A suffix that sorts by creation time and never repeats."""
    return f"{int(time.time() * 1000):013d}_{uuid.uuid4().hex[:10]}"


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder path under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{purpose}/{unique_suffix()}"


def fresh_database(spark: SparkSession, prefix: str = "ls") -> str:
    """Create a database with a unique name whose managed tables live under the checkpoint root."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = f"{checkpoint_root(spark)}/databases/{name}.db"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name
