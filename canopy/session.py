"""Session helpers: where jobs keep their outputs, and a session for local use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def workspace_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write tables (snapshots, quarantines, stream sinks) put them under
    this folder, so that every executor can read them back and lineage can be cut
    with reliable checkpoints.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: canopy jobs need a shared folder "
            "for their outputs; set spark.checkpoint.dir on the session"
        )
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` under the workspace root."""
    return f"{workspace_root(spark)}/canopy/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``SparkContext.checkpoint`` use the workspace root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{workspace_root(spark)}/canopy/rdd-checkpoints")


def local_session(app: str = "canopy", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured like the jobs expect: UTC, AQE, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
