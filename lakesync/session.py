"""Sessions and the shared work folder that jobs write into.

Every job that writes (lake tables, staging copies, stream checkpoints, state)
writes below one shared folder.  On a cluster that folder is the one named by
``spark.checkpoint.dir``, which all executors can reach.  Only a local session
without that setting gets a fresh folder of its own, so tests run anywhere.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def local_session(app_name: str = "lakesync", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="lakesync-warehouse-"))
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, taken from ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder, which is
    also registered as its checkpoint directory.  A cluster session without it
    is an error: a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="lakesync-")
    sc.setCheckpointDir(root)
    return root


@dataclass(frozen=True)
class Workspace:
    """One job run's folder and catalog database.

    Each run gets its own database so tables published by one run never
    replace what another run's DataFrames still read.
    """

    root: str
    database: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table_name(self, table: str) -> str:
        return f"{self.database}.{table}"


def new_workspace(spark: SparkSession, label: str = "run") -> Workspace:
    run_id = uuid.uuid4().hex[:12]
    root = f"{shared_root(spark)}/lakesync-{label}-{run_id}"
    database = f"lakesync_{run_id}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/catalog'")
    return Workspace(root=root, database=database)
