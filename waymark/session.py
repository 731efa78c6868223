"""Recommended Spark session settings for the library's jobs. Any other session works too."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Iterative jobs execute many query plans, often repeatedly.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.ui.retainedExecutions": "20",
    # Recording a call site for every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A search stage runs several sorts per task, and each sort reserves a full memory page.
    "spark.buffer.pageSize": "2m",
}


def session_builder(app_name: str = "waymark") -> SparkSession.Builder:
    """A builder with :data:`SETTINGS`. Master, memory and ``spark.checkpoint.dir`` are left to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
