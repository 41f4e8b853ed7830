"""Nearest-neighbor search and archetype clustering on players' per-minute stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, sqrt, stddev_pop, when
from pyspark.sql.types import ArrayType

from courtline.functions.ratios import to_hundredths
from courtline.operators.clustering import with_cluster
from courtline.operators.neighbors import find_nearest_neighbors
from courtline.sources.schemas import DOUBLE, INT, schema
from courtline.sources.scratch import materialize_with_metrics
from courtline.sources.tables import read_appearances, create_small_dataframe

PROFILE_STATS = ("points", "rebounds", "assists", "steals", "blocks")
MIN_PROFILE_MINUTES = 100


def build_player_profiles(
    appearances: DataFrame, min_minutes: int = MIN_PROFILE_MINUTES
) -> DataFrame:
    """Return each qualifying player's ``total_minutes`` and ``profile``, the z-scores of five per-minute rates.

    Only appearances with positive minutes and all five stats present are used. A rate with zero
    variance gets a z-score of 0.
    """
    minute_hundredths = to_hundredths(F.sum("minutes_played"))
    rates, metrics = materialize_with_metrics(
        appearances.filter(col("minutes_played") > 0)
        .dropna(subset=list(PROFILE_STATS))
        .groupBy("player_id")
        .agg(
            (minute_hundredths / 100).alias("total_minutes"),
            *[
                (F.sum(stat) * 100 / minute_hundredths).alias(stat)
                for stat in PROFILE_STATS
            ],
        )
        .filter(col("total_minutes") >= min_minutes),
        **{f"{stat}_mean": avg(stat) for stat in PROFILE_STATS},
        **{
            f"{stat}_sd": when(F.min(stat) < F.max(stat), stddev_pop(stat))
            for stat in PROFILE_STATS
        },
    )
    z_scores = [
        (
            (col(stat) - metrics[f"{stat}_mean"]) / metrics[f"{stat}_sd"]
            if metrics[f"{stat}_sd"]
            else lit(0.0)
        )
        for stat in PROFILE_STATS
    ]
    return rates.select("player_id", "total_minutes", array(*z_scores).alias("profile"))


def find_nearest_profiles(profiles: DataFrame, num_neighbors: int = 5) -> DataFrame:
    """Find the exact nearest neighbors of each player's profile."""
    vectors = profiles.select(
        col("player_id").alias("id"), col("profile").alias("point")
    )
    return find_nearest_neighbors(vectors, num_neighbors).select(
        col("id").alias("player_id"), "place", "neighbor_id", "distance"
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster profiles and compute each one's distance to its centroid. Clusters are numbered by lowest player id."""
    clustered = with_cluster(profiles, "profile", num_clusters)
    axes = range(len(PROFILE_STATS))
    clusters = clustered.groupBy("cluster").agg(
        F.min("player_id").alias("founder"),
        array(*[avg(col("profile")[axis]) for axis in axes]).alias("center"),
    )
    sorted_clusters = sorted(clusters.collect(), key=lambda cluster: cluster.founder)
    archetypes = create_small_dataframe(
        profiles.sparkSession,
        [
            (cluster.cluster, archetype_id, cluster.center)
            for archetype_id, cluster in enumerate(sorted_clusters, start=1)
        ],
        schema(cluster=INT, archetype=INT, center=ArrayType(DOUBLE)),
    )
    distance = sqrt(
        sum((col("profile")[axis] - col("center")[axis]) ** 2 for axis in axes)
    )
    return clustered.join(archetypes, "cluster").select(
        "player_id", "total_minutes", "archetype", distance.alias("distance")
    )


def similar_players(
    spark: SparkSession, data_dir: str, *, season: str | None = None, count: int = 5
) -> DataFrame:
    """For each qualifying player, return the players with the most similar per-minute stats."""
    return find_nearest_profiles(
        build_player_profiles(read_appearances(spark, data_dir, season)), count
    )


def player_archetypes(
    spark: SparkSession, data_dir: str, *, season: str | None = None, count: int = 5
) -> DataFrame:
    """Cluster qualifying players into archetypes and return each player's distance to the centroid."""
    return cluster_profiles(
        build_player_profiles(read_appearances(spark, data_dir, season)), count
    )
