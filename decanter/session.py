"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "decanter", **conf) -> SparkSession:
    """A session with the settings the scoring jobs assume (UTC, AQE, Arrow)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, registry snapshots and staged tables live below it,
    so they survive the loss of any executor.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return path.rstrip("/")


def model_topic(spark: SparkSession) -> str:
    """The topic folder to which jobs publish models if their caller names no other."""
    return f"{work_dir(spark)}/topics/wine-models"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
