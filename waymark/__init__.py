"""Road-network analytics on Apache Spark: map ingestion, graph building, routing and maintenance."""

__version__ = "0.1.0"
