"""Payer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from recohort.functions.times import days_between, run_time
from recohort.models.training import assemble_features
from recohort.operators.joins import known
from recohort.sources.schemas import PLAYER_KEYS

RFM_FEATURES = ("recency_days", "purchase_rows", "revenue")


def compute_rfm_features(payments: DataFrame, run_date: date) -> DataFrame:
    """Compute each player's recency, payment count and revenue as of the run date."""
    past_payments = payments.filter(
        known(*PLAYER_KEYS) & (F.col("created") < run_time(run_date))
    )
    return past_payments.groupBy("app_short", "player_id").agg(
        days_between(F.max("created"), F.lit(run_date)).alias("recency_days"),
        F.count("*").alias("purchase_rows"),
        F.sum("revenue_usd").alias("revenue"),
    )


def _scaled_features(scaling: Row) -> list[Column]:
    """Log-transform and standardize the RFM features. Zero-variance features are set to 0."""
    return [
        (F.log1p(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(
            RFM_FEATURES, scaling.means, scaling.spreads, strict=True
        )
    ]


def fit_segments(payers: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Fit k-means and return each segment's ``centre`` and scaling, numbered by ascending spend."""
    log_features = [F.log1p(feature) for feature in RFM_FEATURES]
    scaling = payers.agg(
        F.count("*").alias("payers"),
        F.array(*map(F.avg, log_features)).alias("means"),
        F.array(*map(F.stddev_pop, log_features)).alias("spreads"),
    ).first()
    centroids = []
    if scaling.payers:
        train_df = payers.select(
            assemble_features(_scaled_features(scaling)).alias("features")
        )
        model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=5e-3).fit(train_df)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        centroids.sort(key=lambda centroid: centroid[RFM_FEATURES.index("revenue")])
    return payers.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(centroids).cast("array<array<double>>")).alias(
            "segment", "centre"
        ),
        F.lit(scaling.means).cast("array<double>").alias("means"),
        F.lit(scaling.spreads).cast("array<double>").alias("spreads"),
    )


def assign_segments(payers: DataFrame, segments: DataFrame) -> DataFrame:
    """Assign each payer to the ``segment`` with the nearest centroid."""
    candidates = []
    for row in segments.collect():
        diffs = (
            value - coord
            for value, coord in zip(_scaled_features(row), row.centre, strict=True)
        )
        squared_distance = sum(diff * diff for diff in diffs)
        candidates.append(
            F.struct(squared_distance, F.lit(row.segment).alias("segment"))
        )
    nearest = (
        F.array_min(F.array(*candidates))["segment"] if candidates else F.lit(None)
    )
    return payers.withColumn("segment", nearest.cast("long"))
