"""Customer segmentation using k-means on recency, frequency and monetary value instead of fixed score thresholds."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from ordermill.sources.scratch import materialise


def _rfm_features() -> list[Column]:
    """Return RFM features, log-transforming frequency and spend so a few resellers do not form their own clusters."""
    return [
        col("recency_days").cast("double"),
        log1p("frequency"),
        log1p(greatest("monetary", lit(0))),
    ]


def _standardise_features(stats: Row) -> list[Column]:
    feature_stats = zip(_rfm_features(), stats.means, stats.deviations)
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in feature_stats
    ]


def fit_clusters(rfm_df: DataFrame, num_clusters: int = 5, seed: int = 42) -> DataFrame:
    """Fit k-means and return the model as one storable row: feature `means` and `deviations`, and scaled `centres`.

    `rfm_df` has the schema of `rfm_base`. Centres are sorted by spend, descending. If all customers have identical
    features, there is a single centre.
    """
    features = _rfm_features()
    summary = rfm_df.agg(
        count("*").alias("customers"),
        array(*map(avg, features)).alias("means"),
        array(
            *(
                when(F.min(value) < F.max(value), stddev_pop(value))
                for value in features
            )
        ).alias("deviations"),
    )
    summary = materialise(summary, "scaling")
    stats = summary.first()
    centres = [[0.0] * len(features)]
    if any(stats.deviations):
        vectors = rfm_df.select(
            array_to_vector(array(*_standardise_features(stats))).alias("features")
        )
        fitted_centres = (
            KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.01)
            .fit(vectors)
            .clusterCenters()
        )
        centres = sorted(
            (centre.tolist() for centre in fitted_centres),
            key=lambda centre: centre[::-1],
            reverse=True,
        )
    return summary.withColumn("centres", lit(centres))


def assign_clusters(rfm_df: DataFrame, model: DataFrame) -> DataFrame:
    """Add `cluster_id`, the 1-based index of the nearest centre. A saved model can be used to score new customers."""
    model_row = model.first()
    features = _standardise_features(model_row)
    distances = array(
        *(
            sum((value - coord) ** 2 for value, coord in zip(features, centre))
            for centre in model_row.centres
        )
    )
    return rfm_df.withColumn(
        "cluster_id", array_position(distances, array_min(distances))
    )
