"""Session helpers: a tuned local session for tests and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    On a cluster, build the session from the cluster's own settings instead;
    nothing in the library depends on local mode.
    """
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tillsift")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster's setting always wins.  Only a local session without the
    setting gets a fresh private folder, as tests need; a cluster session
    without it is an error, since a machine-local folder would not survive
    the loss of an executor.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        try:
            found = spark.sparkContext.getCheckpointDir()
        except Exception:
            found = None
    if found:
        return found.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tillsift jobs")
    made = tempfile.mkdtemp(prefix="tillsift-checkpoints-")
    spark.sparkContext.setCheckpointDir(made)
    return made


def work_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables a job writes for one input folder.

    Jobs over different input folders never share tables: the folder name
    carries a short hash of the input path.
    """
    base = checkpoint_dir(spark)
    tag = os.path.basename(os.path.normpath(data_dir)) or "data"
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{base}/tillsift/{tag}-{digest}"
