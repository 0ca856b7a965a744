"""Customer segmentation by service usage mix."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
)

from dialstar.functions.amounts import safe_divide
from dialstar.functions.telecom import SERVICE_CATEGORIES, classify_service
from dialstar.operators.skew import broadcast_if_small
from dialstar.plans.staging.cleanse import Staging
from dialstar.session import run_concurrently
from dialstar.sources.scratch import materialize
from dialstar.sources.store import Store

SHARE_COLUMNS = tuple(f"{category}_share" for category in SERVICE_CATEGORIES)
_RESTARTS = 3
_GRID_PARTITIONS = 4


def usage_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 4
) -> DataFrame:
    """Cluster customers by their shares of voice, data, roaming and other records (k-means).

    Each segment's size and mean shares are written to ``segment_profiles``.
    """
    staging = Staging(spark, data_dir)
    segmented_df = assign_segments(
        materialize(service_mix(staging.usage, staging.services)), segments
    )
    profiles = segmented_df.groupBy("segment").agg(
        count("*").alias("customers"),
        *(avg(share).alias(share) for share in SHARE_COLUMNS),
    )
    Store(spark, output_dir).publish("segment_profiles", profiles)
    return segmented_df


def service_mix(usage: DataFrame, services: DataFrame) -> DataFrame:
    """Return each customer's share of records per service category, ignoring unknown services."""
    categories = broadcast_if_small(
        services.select("service_id", classify_service().alias("kind"))
    )
    shares = [
        safe_divide(count_if(col("kind") == category), count("*")).alias(share)
        for category, share in zip(SERVICE_CATEGORIES, SHARE_COLUMNS)
    ]
    return usage.join(categories, "service_id").groupBy("customer_id").agg(*shares)


def assign_segments(shares_df: DataFrame, num_segments: int) -> DataFrame:
    """Add each customer's nearest ``segment``, numbered by descending centroid voice share."""
    distances = [
        sum(
            (col(share) - coordinate) ** 2
            for share, coordinate in zip(SHARE_COLUMNS, centroid, strict=True)
        )
        for centroid in sorted(_fit_centroids(shares_df, num_segments), reverse=True)
    ]
    distance_array = array(*distances).cast("array<double>")
    nearest_index = array_position(distance_array, array_min(distance_array)) - 1
    return shares_df.withColumn("segment", nearest_index.cast("int"))


def _fit_centroids(shares_df: DataFrame, num_segments: int) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means run on a 1% grid weighted by customer count.

    The grid size is bounded regardless of the number of customers. Its partitioning and sort order
    are the same on any cluster, which k-means requires for reproducible results from a given seed.
    """
    cells = (
        shares_df.groupBy(
            array(*(F.round(share, 2) for share in SHARE_COLUMNS)).alias("cell")
        )
        .count()
        .repartition(_GRID_PARTITIONS, "cell")
        .sortWithinPartitions("cell")
        .withColumn("features", array_to_vector("cell"))
        .persist()
    )
    try:
        if cells.count() <= num_segments:
            return [row.cell for row in cells.collect()]
        estimators = [
            KMeans(k=num_segments, weightCol="count", seed=seed)
            for seed in range(_RESTARTS)
        ]
        models = run_concurrently(
            shares_df.sparkSession,
            [partial(estimator.fit, cells) for estimator in estimators],
        )
    finally:
        cells.unpersist()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]
