import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_rows
from waymark.llm.sharing import (
    BATCH_BYTES_SETTING,
    TEXT_BATCH_BYTES,
    configure_arrow_batch_size,
)


@pytest.fixture
def session(spark):
    return spark.newSession()


def measure_batch_sizes(session, n_texts: int, text_bytes: int) -> list[int]:
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"n_bytes": [sum(map(len, batch["text"].to_pylist()))]}
            )

    texts = session.range(n_texts, numPartitions=1).select(
        F.lpad(F.col("id").cast("string"), text_bytes, "x")
    )
    return [
        size
        for size, in collect_rows(
            texts.toDF("text").mapInArrow(measure_batches, "n_bytes long")
        )
    ]


@pytest.mark.parametrize(
    "n_texts, text_bytes", [(2000, 5000), (2, 3 * TEXT_BATCH_BYTES)]
)
def test_limits_arrow_batch_size_without_truncating_text(session, n_texts, text_bytes):
    configure_arrow_batch_size(session)
    sizes = measure_batch_sizes(session, n_texts, text_bytes)
    assert (
        sum(sizes) == n_texts * text_bytes
        and max(sizes) <= TEXT_BATCH_BYTES + text_bytes
    )


def test_preserves_explicitly_configured_batch_size(session):
    session.conf.set(BATCH_BYTES_SETTING, "16m")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "16m"
