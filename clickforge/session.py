"""Session settings the jobs rely on, and the shared working folder.

Jobs never assume the caller's session is configured for them: they read the
settings they need and only fill in defaults that are unset.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Runtime SQL settings that make the plans in this package scale: adaptive
# execution re-plans joins at runtime (broadcast when the measured side is
# small, split skewed partitions otherwise) and coalesces small partitions.
ADAPTIVE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def ensure_adaptive(spark: SparkSession) -> None:
    """Turn on adaptive execution and skew-join splitting unless the caller
    has set these keys explicitly."""
    for key, value in ADAPTIVE_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    All durable outputs of the jobs (feature store, ledgers, stream
    checkpoints, written tables) live below it, so they survive the loss of
    any executor. Where the setting is missing, the warehouse folder is used.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path and not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        # The warehouse folder is where the session keeps its managed tables,
        # so on a cluster it is shared storage as well.
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        path = warehouse.rstrip("/") + "/clickforge-checkpoints"
        sc.setCheckpointDir(path)
    return path.rstrip("/")
