"""Session helpers: a configured session for command-line use and the shared work folder.

Jobs that materialise intermediate results or keep stored tables need a folder
every executor can reach. On a cluster that is ``spark.checkpoint.dir``; the
helpers read it from the session and only fall back to the SQL warehouse folder
(and register it as checkpoint folder) where the session leaves it unset.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fillmark", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**_DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job tables.

    Uses ``spark.checkpoint.dir`` when the session names one; otherwise a
    folder under the SQL warehouse, which is then also set as checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    folder = os.path.join(warehouse, "fillmark_shared")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def table_name(prefix: str) -> str:
    """A session-unique catalog name for a table registered by a job."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
