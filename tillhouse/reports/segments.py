"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.functions.columns import any_null, sum_or_zero
from tillhouse.functions.temporal import month_index
from tillhouse.plans.gold import SALES_KEY
from tillhouse.plans.tasks import Task, run_tasks
from tillhouse.sources.scratch import materialize

# Side length of a grid cell, in standard deviations.
_GRID_CELL_SIZE = 0.05
# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def segment_customers(sales_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each customer's RFM metrics and ``segment``. Segment 1 has the lowest mean revenue."""
    customers_df = materialize(
        sales_df.filter(~any_null(SALES_KEY))
        .groupBy("customer_id")
        .agg(
            F.max(month_index(col("transaction_month"))).alias("last_month"),
            sum_or_zero("total_orders").alias("total_orders"),
            sum_or_zero("total_amount").alias("total_revenue"),
        )
    )
    features = [
        -col("last_month"),
        log1p("total_orders"),
        log1p(greatest("total_revenue", lit(0))),
    ]
    stat_exprs = (struct(avg(feature), stddev_pop(feature)) for feature in features)
    latest_month, *feature_stats = customers_df.agg(
        F.max("last_month"), *stat_exprs
    ).first()
    z_scores = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, feature_stats)
        if stddev and stddev > 1e-9
    ]
    segment = lit(1)
    if z_scores:
        cluster = _nearest_centroid(
            z_scores, _fit_centroids(customers_df, z_scores, num_segments)
        )
        segment = _rank_clusters_by_revenue(customers_df, cluster)
    return customers_df.select(
        "customer_id",
        (lit(latest_month) - col("last_month")).cast("int").alias("recency_months"),
        "total_orders",
        "total_revenue",
        segment.alias("segment"),
    )


def _fit_centroids(
    customers_df: DataFrame, features: Sequence[Column], k: int
) -> list[list[float]]:
    """Fit k-means on weighted grid-cell means, so training size does not scale with customers."""
    cells_df = materialize(
        customers_df.groupBy(
            *(floor(feature / _GRID_CELL_SIZE) for feature in features)
        )
        .agg(array(*map(avg, features)).alias("mean"), count("*").alias("customers"))
        .select("mean", "customers")
    ).select(array_to_vector(col("mean")).alias("features"), "customers")
    kmeans = partial(KMeans, k=k, weightCol="customers", maxIter=50, tol=0.01)
    tasks = [
        Task(f"k-means {seed}", partial(kmeans(seed=seed).fit, cells_df))
        for seed in _SEEDS
    ]
    models = run_tasks(customers_df.sparkSession, tasks).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return the 1-based index of the centroid nearest to the feature vector."""
    distances = array(
        *(
            sum((x - c) * (x - c) for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    return array_position(distances, array_min(distances))


def _rank_clusters_by_revenue(customers_df: DataFrame, cluster: Column) -> Column:
    means_df = customers_df.groupBy(cluster.alias("cluster")).agg(
        avg("total_revenue").alias("mean")
    )
    ranked = sorted(means_df.collect(), key=lambda row: (row["mean"], row["cluster"]))
    return array_position(lit([row["cluster"] for row in ranked]), cluster).cast("int")
