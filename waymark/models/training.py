"""Helpers to fit, save and load models with reproducible predictions."""

from math import ceil

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from waymark.sources.store import get_published_path, publishing

SEED = 42

_ROWS_PER_TASK = 200_000
_MIN_TASKS = 8


def fit_and_save(
    pipeline: Pipeline, training_data: DataFrame, key_cols: list[str], path: str
) -> bool:
    """Fit the pipeline and publish it at ``path``. Return False without saving if the training data is empty.

    Tree learners sample per partition. For reproducibility, the data is partitioned and sorted by its unique
    key, and the partition count depends only on the row count, not on the cluster.
    """
    n_rows = training_data.count()
    if not n_rows:
        return False
    partitioned = training_data.repartition(
        max(_MIN_TASKS, ceil(n_rows / _ROWS_PER_TASK)), *key_cols
    ).sortWithinPartitions(*key_cols)
    partitioned.persist()
    try:
        model = pipeline.fit(partitioned)
    finally:
        partitioned.unpersist()
    with publishing(training_data.sparkSession, path) as output_dir:
        model.save(output_dir)
    return True


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model published at ``path``."""
    return PipelineModel.load(get_published_path(spark, path))
