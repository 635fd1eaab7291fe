"""Mood clusters of tracks by their audio features, with Spark ML k-means.

Features are standardised so tempo (tens to hundreds of BPM) and loudness (dB)
do not outweigh the 0-1 descriptors.  k-means runs distributed (k-means||
initialisation, then Lloyd iterations as aggregations), with a fixed seed so
a rerun on the same dimension gives the same clusters.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOOD_FEATURES = [
    "danceability", "energy", "valence", "acousticness", "instrumentalness",
    "speechiness", "liveness", "tempo", "loudness",
]


def track_mood_clusters(dim_track: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Every track with its mood cluster; tracks lacking a feature get NULL."""
    complete = None
    for c in MOOD_FEATURES:
        cond = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        complete = cond if complete is None else complete & cond
    usable = dim_track.where(complete).select("track_id", *MOOD_FEATURES)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=MOOD_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed, maxIter=40),
    ])
    model = pipeline.fit(usable)
    labelled = model.transform(usable).select("track_id", F.col("_cluster").cast("int").alias("mood_cluster"))
    return dim_track.select("track_id", *MOOD_FEATURES).join(labelled, "track_id", "left").select(
        "track_id", "mood_cluster", *MOOD_FEATURES
    )
