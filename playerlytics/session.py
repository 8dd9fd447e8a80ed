"""Session helpers: where jobs keep the tables, models and checkpoints they write."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.playerlytics.warehouse"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no checkpoint folder configured (a laptop or a test)
    a fresh folder is created once per session and registered as the checkpoint
    folder. On a cluster the setting is required, because a machine-local
    folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster; "
            "jobs write checkpoints, tables and models under it"
        )
    path = tempfile.mkdtemp(prefix="playerlytics-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for written tables and models (defaults under the checkpoint folder)."""
    path = spark.conf.get(WAREHOUSE_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_root(spark) + "/warehouse"


def dataset_key(sf_dir: str) -> str:
    """A short stable name for a folder of input tables, used to keep job outputs apart."""
    import hashlib

    norm = os.path.normpath(sf_dir)
    return os.path.basename(norm).replace(".", "_") + "-" + hashlib.md5(norm.encode()).hexdigest()[:8]


def dataset_root(spark: SparkSession, sf_dir: str) -> str:
    """Warehouse folder holding everything jobs write for one input folder."""
    return f"{warehouse_root(spark)}/{dataset_key(sf_dir)}"
