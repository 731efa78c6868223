"""Queries that train and apply models on an 80/20 train/holdout split of the parsed map or its requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.models import hops, roads
from waymark.models.zones import cluster_origins
from waymark.plans.workspace import materialize, new_scratch_path
from waymark.routing.fewest_hops import Router
from waymark.sources.dataset import Dataset


def road_class_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the actual and predicted class of each road in the holdout set."""
    features_df = _load_road_features(spark, sf_dir).dropna(subset="highway")
    model_path = new_scratch_path(spark, "class-model")
    holdout_df = features_df.filter(_is_holdout("way_id"))
    if roads.train_class_model(features_df.filter(~_is_holdout("way_id")), model_path):
        predictions_df = roads.predict_classes(holdout_df, model_path)
    else:
        predictions_df = holdout_df.withColumn("predicted", F.lit(None).cast("string"))
    return predictions_df.select("way_id", F.col("highway").alias("label"), "predicted")


def speed_limit_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict speed limits for unlabelled and holdout roads, alongside the tagged limit where there is one."""
    features_df = _load_road_features(spark, sf_dir)
    model_path = new_scratch_path(spark, "speed-model")
    is_training_row = F.col("limit_kmh").isNotNull() & ~_is_holdout("way_id")
    if roads.train_speed_model(features_df.filter(is_training_row), model_path):
        predictions_df = roads.predict_speeds(
            features_df.filter(~is_training_row), model_path
        )
    else:
        predictions_df = features_df.withColumn(
            "predicted_kmh", F.lit(None).cast("double")
        )
    return predictions_df.select(
        "way_id", F.col("limit_kmh").alias("tagged_kmh"), "predicted_kmh"
    )


def hop_count_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the actual and predicted hop count of each routable origin-destination pair in the holdout set."""
    dataset = Dataset(spark, sf_dir)
    model_path = new_scratch_path(spark, "hop-model")
    router = Router(dataset.map.graph)
    labelled_df = materialize(router.distances(dataset.requests))
    features_df = hops.add_pair_features(
        labelled_df, router.edges, dataset.map.positions
    )
    if hops.train_hop_model(features_df.filter(~_is_holdout("dst")), model_path):
        predictions_df = hops.predict_hops(
            features_df.filter(_is_holdout("dst")), model_path
        )
    else:
        predictions_df = features_df.withColumn(
            "predicted_hops", F.lit(None).cast("double")
        )
    return predictions_df.select("src", "dst", "hops", "predicted_hops")


def demand_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster request origins into eight zones, weighted by demand. The centroids are candidate depot sites."""
    dataset = Dataset(spark, sf_dir)
    return cluster_origins(
        dataset.requests, dataset.map.positions, new_scratch_path(spark, "zones")
    )


def _is_holdout(key: str) -> Column:
    """Return the predicate that assigns each row to either the holdout set (true) or the training set (false)."""
    return F.col(key) % 5 == 0


def _load_road_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    road_map = Dataset(spark, sf_dir).map
    return roads.build_road_features(road_map.roads, road_map.positions)
