"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    unix_date,
)

from siltflow.runtime.scratch import checkpoint_to_parquet
from siltflow.shop.orders import get_reportable_orders
from siltflow.storage.tables import Table

FEATURES = ("recency", "frequency", "value")

Point = list[float]


def customer_features(orders: DataFrame) -> DataFrame:
    """Compute recency_days, total_orders, total_amount and the standardised ``FEATURES`` for each customer."""
    totals = (
        get_reportable_orders(orders)
        .filter(col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max(unix_date("order_date")).alias("last_day"),
            count("*").alias("total_orders"),
            F.sum("amount").alias("total_amount"),
        )
    )
    raw_features = dict(
        zip(FEATURES, (-col("last_day"), log("total_orders"), log("total_amount")))
    )
    observation = Observation()
    moments = [
        array(avg(feature), stddev_pop(feature)).alias(name)
        for name, feature in raw_features.items()
    ]
    totals = checkpoint_to_parquet(
        totals.observe(observation, F.max("last_day").alias("today"), *moments)
    )

    def standardise(name: str) -> Column:
        mean, stddev = observation.get[name]
        return ((raw_features[name] - mean) / stddev if stddev else lit(0.0)).alias(
            name
        )

    recency = (lit(observation.get["today"]).cast("int") - col("last_day")).alias(
        "recency_days"
    )
    return totals.select(
        "customer_id",
        recency,
        "total_orders",
        "total_amount",
        *map(standardise, FEATURES),
    )


def fit_segments(
    customers: DataFrame, centroids_table: Table, num_segments: int = 4
) -> None:
    """Fit k-means and store each ``segment``'s centroid. Fewer are stored only if there are too few distinct points."""
    centroids: list[Point] = []
    if not customers.isEmpty():
        points = customers.select(array_to_vector(array(*FEATURES)).alias("features"))
        model = KMeans(k=num_segments, seed=0, maxIter=100, tol=1e-3).fit(points)
        centroids = _add_farthest_centres(
            customers,
            [centroid.tolist() for centroid in model.clusterCenters()],
            num_segments,
        )
    rows = [
        {"segment": segment_id, **dict(zip(FEATURES, centroid))}
        for segment_id, centroid in enumerate(sorted(centroids))
    ]
    schema = pa.schema({"segment": pa.int32(), **dict.fromkeys(FEATURES, pa.float64())})
    centroids_table.replace(
        customers.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))
    )


def _add_farthest_centres(
    customers: DataFrame, centroids: list[Point], num_segments: int
) -> list[Point]:
    """Add the farthest points as centroids, since random initialisation can find too few when few points are distinct."""
    while len(centroids) < num_segments:
        squared_distance, *point = customers.agg(
            F.max(array(array_min(_squared_distances(centroids)), *FEATURES))
        ).first()[0]
        if squared_distance < 1e-18:
            break
        centroids = [*centroids, point]
    return centroids


def _squared_distances(centroids: list[Point]) -> Column:
    distances = [
        sum((col(name) - mean) ** 2 for name, mean in zip(FEATURES, centroid))
        for centroid in centroids
    ]
    return array(*distances).cast("array<double>")


def with_segment(customers: DataFrame, centroids_table: Table) -> DataFrame:
    """Assign each customer the ``segment`` of the nearest stored centroid."""
    centroids = [centroid for _, *centroid in sorted(centroids_table.read().collect())]
    nearest_segment = (
        array_position("_distances", array_min("_distances")).cast("int") - 1
    )
    return (
        customers.withColumn("_distances", _squared_distances(centroids))
        .withColumn("segment", nearest_segment)
        .drop("_distances")
    )
