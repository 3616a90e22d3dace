"""Cluster logins into workload segments."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, log1p

from tablepulse.learning.regression import MAX_ITERATIONS, warn_if_not_converged
from tablepulse.models.log import QueryLog
from tablepulse.sources.scratch import materialize

_SIZE_FEATURES = ["query_count", "table_count", "bytes_per_query"]


def build_workload_profiles(log: QueryLog) -> DataFrame:
    """Compute each login's query count, table count, bytes per query and share of write queries."""
    query_count = F.sum("queries")
    return (
        log.login_footprints()
        .groupBy("user_email")
        .agg(
            query_count.alias("query_count"),
            count("table_name").alias("table_count"),
            (F.sum("bytes") / query_count).alias("bytes_per_query"),
            (F.sum("writing_queries") / query_count).alias("write_share"),
        )
    )


def segment_logins(log: QueryLog, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return :func:`build_workload_profiles` with a k-means ``segment``, 1 being the least busy."""
    # Sort rows so that the seeded k-means initialization is reproducible across runs.
    profiles = materialize(
        build_workload_profiles(log).sortWithinPartitions("user_email")
    )
    # MLlib fails if k exceeds the number of distinct points.
    num_segments = min(num_segments, profiles.drop("user_email").distinct().count())
    if num_segments < 2:
        return profiles.withColumn("segment", lit(1))

    log_features = {f"log_{name}": log1p(name) for name in _SIZE_FEATURES}
    features = profiles.withColumns(log_features)
    stages = [
        VectorAssembler(inputCols=[*log_features, "write_share"], outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=0.01),
    ]
    model = Pipeline(stages=stages).fit(features)
    warn_if_not_converged(model.stages[-1], model.stages[-1].summary.numIter)
    centers = [tuple(center) for center in model.stages[-1].clusterCenters()]
    segment_ids = lit([sorted(centers).index(center) + 1 for center in centers])
    segment = get(segment_ids, col("prediction")).alias("segment")
    return model.transform(features).select(*profiles.columns, segment)
