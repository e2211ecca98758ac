"""Session helpers: a local session for tests and tools, and the shared state folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "roamrank") -> SparkSession:
    """A local session with AQE on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def state_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and stream progress.

    This is the folder the cluster names in ``spark.checkpoint.dir`` (or the one
    set with ``SparkContext.setCheckpointDir``).  Only a local session may leave
    both unset; it uses a folder in its warehouse.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_roamrank_state"
        spark.sparkContext.setCheckpointDir(root + "/_checkpoints")
    return root.rstrip("/")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it names it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def store_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A stable folder for table ``name`` derived from the input folder ``data_dir``.

    Jobs that must be idempotent or resumable write here, so a rerun on the same
    input finds what an earlier run stored.
    """
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{state_root(spark)}/roamrank/{digest}/{name}"


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of a job, removed when the application ends."""
    path = f"{state_root(spark)}/_runs/{name}-{uuid.uuid4().hex}"
    files, folder = file_system(spark, path)
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path
