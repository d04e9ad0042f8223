"""Session helpers: a tuned local session for tests and tools, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "tabforge") -> SparkSession:
    """Return a session configured the way the library expects to run.

    AQE stays on so shuffle partitions are coalesced and skewed join partitions are split at
    run time; the UI is off; the session time zone is UTC so receipt days are UTC days.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage every executor can
    reach.  When the session has none, a local session gets a fresh private folder and any other
    one a folder in the warehouse, which its executors share.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="tabforge-ckpt-")
    else:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_tabforge_scratch"
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-path under the checkpoint root, unique to this call."""
    root = checkpoint_root(spark)
    suffix = os.urandom(6).hex()
    return f"{root}/{name}-{suffix}"
