"""K-means clustering of devices by their distribution of warnings across monitors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyflow.functions.json_values import json_object
from tallyflow.operators.frames import empty_dataframe
from tallyflow.operators.joins import lookup_join
from tallyflow.operators.ordering import with_row_number
from tallyflow.plans.events.messages import KEY_COLUMNS
from tallyflow.plans.monitoring.records import (
    DEVICE_KEY_COLUMNS,
    read_warning_records,
    explode_warnings,
)
from tallyflow.scratch import materialize

_RESULT_SCHEMA = (
    "tid string, did string, n_warnings bigint, cluster_no int, distance double"
)
_SPARSE_VECTOR_TYPE = 0


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse ML vector by parsing JSON, since Spark has no column function to create one."""
    fields = {
        "type": F.lit(_SPARSE_VECTOR_TYPE),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_json = F.concat(F.lit("["), json_object(fields), F.lit("]"))
    return F.from_json(vector_json, ArrayType(VectorUDT()))[0]


def _build_device_features(
    counts: DataFrame, monitors: DataFrame, n_monitors: int
) -> DataFrame:
    """Compute each device's ``n_warnings`` and a ``features`` vector of per-monitor shares."""
    feature_indices = materialize(
        with_row_number(monitors, [], ["mid"], "coordinate", n_monitors)
    )
    device_counts = (
        lookup_join(counts, feature_indices, ["mid"])
        .groupBy(*DEVICE_KEY_COLUMNS)
        .agg(
            F.sum("n").alias("n_warnings"),
            F.sort_array(F.collect_list(F.struct("coordinate", "n"))).alias("counts"),
        )
    )
    shares = F.transform("counts.n", lambda n: n / F.col("n_warnings"))
    features = _sparse_vector(n_monitors, F.col("counts.coordinate"), shares)
    return device_counts.select(
        *DEVICE_KEY_COLUMNS, "n_warnings", features.alias("features")
    )


def _assign_clusters(
    device_features: DataFrame, clusters: int, n_init: int
) -> DataFrame:
    """Fit k-means with ``n_init`` seeds and assign clusters using the lowest-cost model."""
    models = (
        KMeans(
            k=clusters, seed=seed, tol=1e-3, maxIter=50, predictionCol="cluster_no"
        ).fit(device_features)
        for seed in range(n_init)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(device_features).select(
        *DEVICE_KEY_COLUMNS, "n_warnings", "cluster_no"
    )


def _with_distances(assignments: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each device's exact squared distance to its cluster centroid, across all monitors.

    Both broadcast tables have only one row per cluster.
    """
    shares = counts.join(assignments, DEVICE_KEY_COLUMNS).withColumn(
        "share", F.col("n") / F.col("n_warnings")
    )
    cluster_sizes = assignments.groupBy("cluster_no").agg(F.count("*").alias("size"))
    share_sums = shares.groupBy("cluster_no", "mid").agg(F.sum("share").alias("sum"))
    mean = F.col("mean")
    centroids = materialize(
        share_sums.join(F.broadcast(cluster_sizes), "cluster_no").select(
            "cluster_no", "mid", (F.col("sum") / F.col("size")).alias("mean")
        )
    )
    # Start from the centroid's squared norm, then correct for the device's non-zero features.
    squared_norms = centroids.groupBy("cluster_no").agg(F.sum(mean**2).alias("norm"))
    corrections = (
        shares.join(centroids, ["cluster_no", "mid"])
        .groupBy(*assignments.columns)
        .agg(F.sum((F.col("share") - mean) ** 2 - mean**2).alias("correction"))
    )
    squared_distance = F.greatest(F.col("norm") + F.col("correction"), F.lit(0.0))
    with_norms = corrections.join(F.broadcast(squared_norms), "cluster_no")
    return with_norms.select(*assignments.columns, squared_distance.alias("distance"))


def cluster_devices(records: DataFrame, clusters: int, n_init: int = 2) -> DataFrame:
    """Cluster devices by each monitor's share of their warnings, ignoring keys containing nulls."""
    valid_warnings = explode_warnings(records).dropna(subset=KEY_COLUMNS)
    counts = materialize(
        valid_warnings.groupBy(*KEY_COLUMNS).agg(F.count("*").alias("n"))
    )
    monitors = materialize(counts.select("mid").distinct())
    if not (n_monitors := monitors.count()):
        return empty_dataframe(records.sparkSession, _RESULT_SCHEMA)
    device_features = materialize(_build_device_features(counts, monitors, n_monitors))
    return _with_distances(
        materialize(_assign_clusters(device_features, clusters, n_init)), counts
    )


def device_behaviour_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Group the warning topic's devices into six clusters by their warning distribution."""
    return cluster_devices(read_warning_records(spark, tables), clusters=6)
