"""Session helpers: sensible defaults for a batch run and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job in this package expects. AQE re-plans joins and coalesces or
# splits shuffle partitions at run time, which covers skewed keys.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fuelstar", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the package defaults; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    This is the cluster's ``spark.checkpoint.dir`` (or a directory set with
    ``SparkContext.setCheckpointDir``): a location every executor can reach.
    A session without one falls back to a folder inside the session's
    warehouse directory, the place Spark itself keeps managed tables.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/fuelstar-work"
    return path.rstrip("/")
