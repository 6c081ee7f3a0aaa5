"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of the library benefits from.  Adaptive execution
# re-plans joins at runtime (broadcasting sides that turn out small, splitting
# skewed shuffle partitions) and coalesces tiny shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app_name: str = "changeledger", cores: int | str = "*",
                  shuffle_partitions: int = 8, memory: str = "8g") -> SparkSession:
    """Build (or reuse) a local session with the recommended settings."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", memory))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this folder must be set by the deployment (it is where
    checkpoints and intermediate tables live, visible to every executor).
    Only a local session without one gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if configured.startswith("file:"):
            configured = configured[len("file:"):]
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="changeledger-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run's tables."""
    path = os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
