"""Broadcast models and vocabularies to Python workers along with their code, and limit Arrow batch sizes for text."""

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 2 << 20


class _PickledValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as the original value."""

    def __init__(self, value: Any):
        self._content = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._content,)


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size. Unlike with a plain broadcast, executors need not import its class."""
    return spark.sparkContext.broadcast(_PickledValue(value))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about :data:`TEXT_BATCH_BYTES`, unless the session already configures a size.

    By default a batch of documents takes tens of megabytes. The executor and its Python worker each hold several
    off-heap copies, and their allocators retain that memory for later stages. A text over the limit is not split.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, TEXT_BATCH_BYTES)
