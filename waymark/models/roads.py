"""Models that impute a road's class and speed limit from its geometry, connectivity and other tags."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.geo import haversine_m
from waymark.functions.tags import first_tag, has_tag
from waymark.models.training import SEED, fit_and_save, load_model
from waymark.operators.ways import ROAD_KEY, explode_way_refs
from waymark.plans.layout import add_global_row_numbers
from waymark.plans.workspace import materialize
from waymark.sources.store import Table
from waymark.spatial.geometry import build_road_points

KMH_PER_MPH = 1.609344

# Number of one-hot buckets per text feature. Feature hashing avoids collecting a vocabulary.
_HASH_BUCKETS = 24

_RANDOM_FOREST_PARAMS = {
    "numTrees": 12,
    "maxDepth": 9,
    "minInstancesPerNode": 5,
    "seed": SEED,
}
_DEEPEST_TREE, _MOST_THRESHOLDS = 30, 256


def speed_limit_kmh() -> Column:
    """Parse the first ``maxspeed`` tag into km/h. Null unless it is a plain number with an optional `` mph`` suffix."""
    maxspeed = first_tag("maxspeed")
    speed = F.regexp_extract(maxspeed, r"\A([1-9][0-9]{0,2})( mph)?\z", 1).try_cast(
        "double"
    )
    return speed * F.when(maxspeed.endswith(" mph"), KMH_PER_MPH).otherwise(1.0)


def build_road_features(roads: DataFrame, positions: DataFrame) -> DataFrame:
    """Return ``(way_id, highway, limit_kmh, traits)``; the ``traits`` feature array excludes both target columns."""
    roads = materialize(roads)
    node_ref_counts = (
        explode_way_refs(roads).groupBy("id").agg(F.count("*").alias("uses"))
    )
    points = build_road_points(
        roads.select("way_id", "refs"), node_ref_counts.join(positions, "id", "left")
    )
    first, last = (
        {name: agg_fn(name, "seq") for name in ("lat", "lon", "uses")}
        for agg_fn in (F.min_by, F.max_by)
    )
    direct_m = haversine_m(first["lat"], first["lon"], last["lat"], last["lon"])
    shape_aggs = [
        F.count("seq"),
        F.round(F.sum("step_m"), 1),
        F.round(F.avg("step_m"), 1),
        F.round(F.try_divide(direct_m, F.sum("step_m")), 4),
        F.count_if(F.col("uses") > 1),
        F.least(first["uses"], last["uses"]),
        F.greatest(first["uses"], last["uses"]),
    ]
    shape_features = points.groupBy("way_id").agg(
        _to_feature_array(*shape_aggs).alias("shape")
    )

    lanes = F.regexp_extract(first_tag("lanes"), r"\A[0-9]{1,2}\z", 0).try_cast("int")
    tag_flags = [
        has_tag(key) for key in ("name", "access", "bridge", "tunnel", "junction")
    ]
    tag_features = _to_feature_array(
        F.col("oneway"), lanes, first_tag("lit") == "yes", *tag_flags
    )
    text_features = [
        _hashed_one_hot(first_tag("surface")),
        _hashed_one_hot(F.substring_index(first_tag("name"), " ", -1)),
    ]
    return materialize(
        roads.join(shape_features, "way_id").select(
            "way_id",
            first_tag(ROAD_KEY).alias("highway"),
            speed_limit_kmh().alias("limit_kmh"),
            F.concat("shape", tag_features, *text_features).alias("traits"),
        )
    )


def train_class_model(features: DataFrame, path: str) -> bool:
    """Train and save a classifier on all ``highway`` values, including rare ones. Return False if there are none."""
    indexed_classes = add_global_row_numbers(
        features.select("highway").dropna().distinct(), ["highway"], "label"
    )
    classes = (
        Table(features.sparkSession, f"{path}/classes")
        .replace(indexed_classes.select("label", "highway"))
        .read()
    )
    n_classes = classes.count()
    # A split may isolate only one class, so more classes need deeper trees and more bins.
    classifier = RandomForestClassifier(
        featureSubsetStrategy="0.5", **_RANDOM_FOREST_PARAMS
    )
    classifier.setMaxDepth(
        min(max(classifier.getMaxDepth(), n_classes // 2), _DEEPEST_TREE)
    )
    classifier.setMaxBins(
        min(max(classifier.getMaxBins(), n_classes + 1), _MOST_THRESHOLDS)
    )
    # Spark ML rejects more than 100 classes unless the class count is set in the label metadata.
    label = F.col("label").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    )
    training_data = (
        _with_class_features(features)
        .join(classes, "highway")
        .select("way_id", "features", label)
    )
    return fit_and_save(
        Pipeline(stages=[classifier]), training_data, ["way_id"], f"{path}/model"
    )


def predict_classes(features: DataFrame, path: str) -> DataFrame:
    """Add the ``predicted`` class to each road using the model saved at ``path``."""
    spark = features.sparkSession
    classes = Table(spark, f"{path}/classes").read().toDF("prediction", "predicted")
    predictions = load_model(spark, f"{path}/model").transform(
        _with_class_features(features)
    )
    return predictions.join(classes, "prediction", "left").select(
        *features.columns, "predicted"
    )


def train_speed_model(features: DataFrame, path: str) -> bool:
    """Train and save a regressor for ``limit_kmh``. Return False if no road has a speed limit."""
    # Multiples of 1/16 sum exactly in floating point, so summation order cannot change a split.
    label = (F.round(F.col("limit_kmh") * 16) / 16).alias("label")
    regressor = RandomForestRegressor(
        featureSubsetStrategy="0.8", **_RANDOM_FOREST_PARAMS
    )
    training_data = _with_speed_features(features.dropna(subset="limit_kmh")).select(
        "way_id", "features", label
    )
    return fit_and_save(Pipeline(stages=[regressor]), training_data, ["way_id"], path)


def predict_speeds(features: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_kmh`` to each road using the model saved at ``path``."""
    predictions = load_model(features.sparkSession, path).transform(
        _with_speed_features(features)
    )
    return predictions.select(
        *features.columns, F.col("prediction").alias("predicted_kmh")
    )


def _with_class_features(features: DataFrame) -> DataFrame:
    return features.withColumn(
        "features",
        array_to_vector(F.concat("traits", _to_feature_array(F.col("limit_kmh")))),
    )


def _with_speed_features(features: DataFrame) -> DataFrame:
    # Hash with two salts to distinguish classes that collide under one of them.
    class_encodings = [_hashed_one_hot(F.col("highway"), salt) for salt in (0, 1)]
    return features.withColumn(
        "features", array_to_vector(F.concat("traits", *class_encodings))
    )


def _to_feature_array(*columns: Column) -> Column:
    """Combine the columns into an array of doubles, replacing nulls with -1."""
    return F.array(
        *[F.coalesce(column.cast("double"), F.lit(-1.0)) for column in columns]
    )


def _hashed_one_hot(text: Column, salt: int = 0) -> Column:
    bucket = F.pmod(F.hash(text, F.lit(salt)), F.lit(_HASH_BUCKETS))
    return F.array_insert(
        F.array_repeat(F.lit(0.0), _HASH_BUCKETS - 1), bucket + 1, F.lit(1.0)
    )
