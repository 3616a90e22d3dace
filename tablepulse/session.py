"""SparkSession creation and configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_FORCE_SKEW_SPLIT = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving unspecified settings to ``spark-submit`` and the cluster."""
    builder = SparkSession.builder.appName("tablepulse").config(map=dict(conf or {}))
    if master:
        builder = builder.master(master)
    return force_skew_join_optimization(builder.getOrCreate())


def build_local_session(
    cores: int | str = "*",
    driver_memory: str = "4g",
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for local mode."""
    return build_session(
        f"local[{cores}]",
        {
            "spark.driver.memory": driver_memory,
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Recording the call site of every column expression doubles plan-building time.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Listing a year of date partitions on local disk is faster than launching a listing job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(conf or {}),
        },
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions.

    Passing it explicitly to ``repartition`` prevents AQE from coalescing partitions that are small
    but expensive to process.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def force_skew_join_optimization(spark: SparkSession) -> SparkSession:
    """Force AQE skew join optimization, even if the next aggregation needs an extra shuffle.

    The jobs join the two logs on query ID and aggregate on the same partitioning. By default Spark
    does not split skewed partitions in such a join. An explicitly configured value is preserved.
    """
    if spark.conf.get(_FORCE_SKEW_SPLIT, None) is None:
        spark.conf.set(_FORCE_SKEW_SPLIT, "true")
    return spark
