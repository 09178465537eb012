"""Playing styles: k-means clustering of regular players' profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    zip_with,
)

from touchline.plans.profiles import STYLE_MEASURES

NUM_STYLES = 8


def assign_styles(profiles: DataFrame, k: int = NUM_STYLES) -> DataFrame:
    """Add a ``cluster`` column with each profile's cluster ID, from 0 to k - 1."""
    # K-means needs at least two distinct points. If all profiles are identical, their vectors are all zero.
    if k == 1 or profiles.filter("exists(vector, score -> score <> 0)").isEmpty():
        return profiles.withColumn("cluster", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(col("vector")))
    return (
        KMeans(k=k, predictionCol="cluster", seed=1, maxIter=100, tol=0.02)
        .fit(features_df)
        .transform(features_df)
    )


def describe_styles(assignments: DataFrame) -> DataFrame:
    """Return each cluster's player count, mean per-90 rates and centroid (``centre``)."""
    centroid = array(*(avg(col("vector")[i]) for i in range(len(STYLE_MEASURES))))
    mean_rates = (avg(measure).alias(measure) for measure in STYLE_MEASURES)
    return assignments.groupBy("cluster").agg(
        count("*").alias("players"), *mean_rates, centroid.alias("centre")
    )


def distances_to_centre(assignments: DataFrame, styles: DataFrame) -> DataFrame:
    """Return each player's Euclidean distance to their cluster centroid, a measure of how atypical they are.

    ``styles`` has only k rows, so it is broadcast.
    """
    sq_distance = aggregate(
        zip_with("vector", "centre", lambda a, b: (a - b) ** 2),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    joined_df = assignments.join(
        broadcast(styles.select("cluster", "centre")), "cluster"
    )
    return joined_df.select(
        "member_id", "minutes", "cluster", sqrt(sq_distance).alias("distance")
    )
