"""Spark session settings and the shared working folder for checkpoints and written tables."""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution with skew handling and
# partition coalescing, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ledgerstar",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, set ``spark.checkpoint.dir`` to a shared, reliable folder. Reading the sales lines raises
    ``spark.sql.shuffle.partitions`` to their number (:func:`size_shuffles`).
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


LINES_PER_TASK = 500_000
LEAST_PARTS = "spark.sql.adaptive.coalescePartitions.minPartitionNum"


def size_shuffles(spark: SparkSession, lines: int) -> None:
    """Let the session shuffle a table of ``lines`` rows in parts of ``LINES_PER_TASK`` at most, on average.

    A fixed number of partitions has each task sort or group more rows the larger the table is. Adaptive execution puts
    small parts together again, up to a size in bytes that holds millions of short rows, so it has to leave as many parts
    unless they are tiny. The session's numbers are only ever raised.
    """
    needed = math.ceil(lines / LINES_PER_TASK)
    if needed > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", str(needed))
    if needed > int(spark.conf.get(LEAST_PARTS, None) or spark.sparkContext.defaultParallelism):
        spark.conf.set(LEAST_PARTS, str(needed))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, laptops), a fresh folder is
    created and registered. On a cluster the setting is required: a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="ledgerstar-ckpt-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
