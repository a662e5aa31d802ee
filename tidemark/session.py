"""Session settings and the shared folder that jobs write their outputs to.

Jobs that persist results (rankings, quarantines, side outputs, stream
checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so a lost
executor never takes a written result with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC event times, adaptive execution (runtime
#: coalescing, skew splitting and size-checked broadcast of small join sides).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  **conf: str) -> SparkSession:
    """Build (or reuse) a local session with the library's defaults.

    On a cluster, create the session with the cluster's own launcher and call
    :func:`apply_defaults` instead.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName("tidemark")
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL options the operators assume (UTC, AQE)."""
    for key, value in SESSION_DEFAULTS.items():
        if key != "spark.sql.execution.arrow.pyspark.enabled":
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, else the context's checkpoint folder.

    Without either there is no folder that all executors are known to share.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when the context has no checkpoint folder yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def output_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under ``root`` or the shared folder."""
    base = (root or shared_dir(spark)).rstrip("/")
    return f"{base}/tidemark/{job}/{uuid.uuid4().hex}"
