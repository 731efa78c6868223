"""Convert map nodes to vertices and positions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.geo import is_valid_coordinate
from waymark.operators.elements import flatten_element
from waymark.plans.sequences import get_latest_per_key


def flatten_nodes(raw_nodes: DataFrame) -> DataFrame:
    """Convert ``(_id, _lat, _lon)`` to ``(id, lat, lon)``, keeping tags and other columns."""
    return flatten_element(raw_nodes, "id")


def nodes_to_vertices(nodes: DataFrame, coords: bool = False) -> DataFrame:
    """Select the vertex columns: ``id``, plus ``lat`` and ``lon`` if ``coords`` is set."""
    return nodes.select("id", "lat", "lon") if coords else nodes.select("id")


def deduplicate_nodes(
    nodes: DataFrame, order_by: Column | str = "read_no"
) -> DataFrame:
    """Return the latest row per node id, with the row count before deduplication in ``n_rows``."""
    return get_latest_per_key(nodes, ["id"], order_by, F.count("*").alias("n_rows"))


def get_node_positions(
    nodes: DataFrame, order_by: Column | str = "read_no"
) -> DataFrame:
    """Return ``(id, lat, lon)`` for the nodes whose latest row has valid coordinates."""
    return nodes_to_vertices(deduplicate_nodes(nodes, order_by), coords=True).filter(
        is_valid_coordinate()
    )


def attach_coordinates(
    df: DataFrame,
    nodes: DataFrame,
    id_cols: Sequence[str] = ("src", "dst"),
    how: str = "inner",
) -> DataFrame:
    """Add ``<id_col>_lat`` and ``<id_col>_lon`` for each of ``id_cols``. ``nodes`` must have one row per id."""
    for id_col in id_cols:
        df = df.join(
            nodes_to_vertices(nodes, coords=True).toDF(
                id_col, f"{id_col}_lat", f"{id_col}_lon"
            ),
            id_col,
            how,
        )
    return df
