"""Session helpers: a tuned local session and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[8]", app_name: str = "epochlens", **conf: str) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", "8")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, as named by the session's spark.checkpoint.dir.

    Jobs write their tables below it, so on a cluster it must be shared
    storage. A local-mode session without one gets a fresh folder under the
    system's temporary directory (one machine holds every task there); on a
    cluster a missing setting is an error.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="epochlens-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder for their tables")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set."""
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/epochlens/{name}/{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists, on any file system Spark can read.

    Resolving a Parquet source checks its path before anything is read, and
    with a schema given no file is opened.
    """
    from pyspark.errors import AnalysisException

    try:
        spark.read.schema("probe int").parquet(path)
    except AnalysisException:
        return False
    return True
