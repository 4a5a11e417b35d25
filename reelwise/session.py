"""Session helpers and the shared storage root for written tables."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import SparkSession

SHARED_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "reelwise",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session for local runs; on a cluster, the cluster's own configuration wins."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables and lineage cuts live there, never on an executor's local disk.
    """
    root = spark.conf.get(SHARED_DIR_CONF, None)
    if not root:
        raise RuntimeError(
            f"{SHARED_DIR_CONF} is not set; point it at a shared folder or pass out_dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/reelwise-checkpoints")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/reelwise-output/{job}/{uuid.uuid4().hex}"


def free_shuffle_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and cached blocks of results that nothing refers to any more.

    Spark does so when its driver collects garbage. A driver with little to do seldom
    does that by itself, so the files of a long job pile up.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
