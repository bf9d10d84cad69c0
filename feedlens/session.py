"""Session settings and the shared folder the jobs write to."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.feedlens.workspace"


def build_session(master: str = "local[*]", app_name: str = "feedlens", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces partitions at run time and splits skewed
    join partitions; timestamps are rendered in UTC. Scan splits and the
    target shuffle partition size are set for large inputs: on a cluster,
    also pass ``spark__sql__shuffle__partitions`` of about two to three times
    the total cores, and AQE merges the partitions small stages do not need.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.files.maxPartitionBytes", "256m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master.startswith("local") and "spark__driver__memory" not in conf:
        # In local mode the driver JVM runs every task; give it room for shuffles.
        builder = builder.config("spark.driver.memory", "8g")
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from the session. Only a local session without one gets a fresh
    folder of its own; a cluster session must name ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="feedlens-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def workspace(spark: SparkSession, dataset: str | None = None) -> str:
    """Folder for the tables a job writes, one per application and dataset.

    ``spark.feedlens.workspace`` overrides the default, which is a folder
    beside the session's checkpoints.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "-tables"
    app = spark.sparkContext.applicationId
    folder = f"{root.rstrip('/')}/{app}"
    if dataset:
        tag = hashlib.sha1(dataset.encode()).hexdigest()[:12]
        folder = f"{folder}/{tag}"
    return folder


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise
    return True


def materialize(df, name: str):
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, but computes the rows only once (an
    RDD checkpoint recomputes its input to save it) and stores them
    compressed. The folder is unique to this call.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system the session can read."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def complete_parts(spark: SparkSession, path: str) -> list[int]:
    """Sorted numbers of the folders ``name=number`` at ``path`` whose write was completed."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    parts = fs.globStatus(jvm.org.apache.hadoop.fs.Path(folder, "*=*/_SUCCESS")) or []
    return sorted(int(part.getPath().getParent().getName().split("=")[1]) for part in parts)
