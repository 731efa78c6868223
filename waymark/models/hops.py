"""Regression model that estimates a route's hop count from its endpoints, without running a graph search."""

from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.geo import distance_between, haversine_m
from waymark.models.training import SEED, fit_and_save, load_model
from waymark.operators.graph import symmetrize_links, explode_endpoints
from waymark.operators.nodes import attach_coordinates
from waymark.plans.joins import semi_join
from waymark.plans.workspace import materialize
from waymark.routing.fewest_hops import PAIR_KEYS


def add_pair_features(
    pairs: DataFrame, edges: DataFrame, positions: DataFrame
) -> DataFrame:
    """Add a ``features`` vector: distances between the endpoints, plus each one's degree and mean edge length."""
    incident_edges = materialize(
        semi_join(
            symmetrize_links(edges.select(*PAIR_KEYS)),
            explode_endpoints(pairs).toDF("src"),
            "src",
        )
    )
    positions = materialize(
        semi_join(
            positions,
            explode_endpoints(pairs).union(incident_edges.select("dst")),
            "id",
        )
    )
    endpoint_stats = (
        attach_coordinates(incident_edges, positions, how="left")
        .groupBy("src")
        .agg(
            F.count("*").alias("degree"),
            F.avg(F.round(distance_between()).cast("long")).alias("stride_m"),
        )
    )
    enriched_pairs = attach_coordinates(pairs, positions, how="left")
    for endpoint in PAIR_KEYS:
        enriched_pairs = enriched_pairs.join(
            endpoint_stats.toDF(endpoint, f"{endpoint}_degree", f"{endpoint}_stride_m"),
            endpoint,
            "left",
        )

    direct_m = distance_between()
    north_south_m = haversine_m(
        F.col("src_lat"), F.lit(0.0), F.col("dst_lat"), F.lit(0.0)
    )
    east_west_m = haversine_m(
        F.col("src_lat"), F.col("src_lon"), F.col("src_lat"), F.col("dst_lon")
    )
    feature_cols = [
        F.col("src") == F.col("dst"),
        direct_m,
        north_south_m + east_west_m,
        F.try_divide(direct_m, F.col("src_stride_m") + F.col("dst_stride_m")),
        *[
            F.col(f"{endpoint}_{name}")
            for endpoint in PAIR_KEYS
            for name in ("degree", "stride_m")
        ],
    ]
    vector = array_to_vector(
        F.array(
            *[F.coalesce(column.cast("double"), F.lit(-1.0)) for column in feature_cols]
        )
    )
    return materialize(enriched_pairs.select(*pairs.columns, vector.alias("features")))


def train_hop_model(features: DataFrame, path: str) -> bool:
    """Train and save a regressor for ``hops``. Return False if the input is empty."""
    regressor = RandomForestRegressor(
        labelCol="hops",
        numTrees=20,
        maxDepth=6,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.6",
        seed=SEED,
    )
    return fit_and_save(Pipeline(stages=[regressor]), features, PAIR_KEYS, path)


def predict_hops(features: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_hops`` to each pair using the model saved at ``path``."""
    predictions = load_model(features.sparkSession, path).transform(features)
    return predictions.withColumnRenamed("prediction", "predicted_hops")
