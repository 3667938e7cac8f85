"""Session helpers: where jobs write tables and checkpoints.

Jobs never pick a machine-local temporary folder.  Output tables go below the
session's warehouse directory (``spark.sql.warehouse.dir``, the shared table
location of a cluster) unless ``loanlens.output.dir`` names another root.
Checkpoints go below the session's ``spark.checkpoint.dir``; only when that is
unset (local runs, tests) is a folder under the output root used.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "loanlens.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "loanlens") -> SparkSession:
    """A session configured the way the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/loanlens"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder; set from the output root only when the session has none."""
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    path = f"{output_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path
