"""Segment buyers by order frequency and average order value."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.fields import order_amount
from orderlake.functions.measures import WEIGHT
from orderlake.operators.joins import count_duplicates
from orderlake.operators.sizes import coalesce_small_input
from orderlake.session import run_concurrently
from orderlake.storage.scratch import materialize

# A standard deviation this small is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12


def _with_scaled_point(buyers: DataFrame) -> DataFrame:
    """Add `point`: the log-transformed `order_rows` and `mean_amount`, standardised across buyers."""
    measures = [F.log("order_rows"), F.log("mean_amount")]
    moments = buyers.agg(
        *[F.struct(F.avg(m), F.stddev_pop(m)) for m in measures]
    ).first()
    z_scores = [
        (measure - mean) / stddev if stddev and stddev > _MIN_STDDEV else F.lit(0.0)
        for measure, (mean, stddev) in zip(measures, moments)
    ]
    return buyers.withColumn("point", F.array(*z_scores))


def _with_features(points: DataFrame) -> DataFrame:
    return points.withColumn("features", array_to_vector(F.col("point")))


def _fit_kmeans(points: DataFrame, segments: int, seed: int) -> KMeansModel:
    return KMeans(
        k=segments,
        seed=seed,
        maxIter=50,
        tol=0.01,
        weightCol=WEIGHT,
        predictionCol="segment",
    ).fit(_with_features(coalesce_small_input(points)))


def segment_buyers(
    orders: DataFrame, segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return one row per buyer with `order_rows`, `mean_amount` and a zero-based k-means `segment`.

    Only orders with a positive quantity and price are included. K-means can converge to a poor local
    optimum, so it is fitted `num_runs` times with different seeds and the lowest-cost model is used.
    """
    valid_orders = orders.filter(
        F.col("customer_id").isNotNull()
        & (F.col("quantity") > 0)
        & (F.col("price") > 0)
    )
    buyers = materialize(
        valid_orders.groupBy("customer_id").agg(
            F.count("*").alias("order_rows"), F.avg(order_amount()).alias("mean_amount")
        )
    )
    scaled_buyers = _with_scaled_point(buyers)
    points = materialize(count_duplicates(scaled_buyers.select("point"), WEIGHT))
    sample_points = [row.point for row in points.take(segments + 1)]
    if len(sample_points) <= segments:
        position = F.array_position(
            F.lit(sample_points).cast("array<array<double>>"), F.col("point")
        )
        return scaled_buyers.select(
            *buyers.columns, (position - 1).cast("int").alias("segment")
        )
    models = run_concurrently(
        orders.sparkSession,
        [partial(_fit_kmeans, points, segments, seed) for seed in range(num_runs)],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(_with_features(scaled_buyers)).select(
        *buyers.columns, "segment"
    )
