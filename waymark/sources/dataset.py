"""Read a dataset folder of named Parquet tables containing a map, its requests and its change feeds."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from waymark.operators.elements import flatten_element
from waymark.operators.nodes import flatten_nodes
from waymark.operators.requests import parse_route_requests
from waymark.operators.roadmap import RoadMap
from waymark.operators.ways import flatten_ways

_TAGS_DDL = "tag array<struct<_k:string,_v:string>>"
_NODE_DDL = f"_id long, _lat double, _lon double, {_TAGS_DDL}, _version int, _timestamp timestamp"
_WAY_DDL = f"_id long, nd array<struct<_ref:long>>, {_TAGS_DDL}, _version int, _timestamp timestamp"

SCHEMAS = {
    "map_nodes": f"read_no long, {_NODE_DDL}, _uid long",
    "map_ways": f"read_no long, {_WAY_DDL}, _uid long",
    "map_relations": f"_id long, members array<struct<_type:string,_ref:long,_role:string>>, {_TAGS_DDL}",
    "node_changes": f"change_no long, op string, {_NODE_DDL}",
    "way_changes": f"change_no long, op string, {_WAY_DDL}",
    "route_requests": "request_no long, line string, sent_at timestamp",
    "map_files": "file_id long, file_name string, xml_text string",
    "file_requests": "line_no long, line string",
    "road_speeds": "highway string, car_kmh int",
    "documents": "doc_id long, text string",
    "orders": "o_orderkey long",
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables at ``<folder>/<name>.parquet``, either raw or flattened for use by the operators."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @cached_property
    def nodes(self) -> DataFrame:
        return flatten_nodes(self.table("map_nodes"))

    @cached_property
    def ways(self) -> DataFrame:
        return flatten_ways(self.table("map_ways"))

    @cached_property
    def relations(self) -> DataFrame:
        return flatten_element(self.table("map_relations"), "relation_id")

    @cached_property
    def node_changes(self) -> DataFrame:
        return flatten_nodes(self.table("node_changes"))

    @cached_property
    def way_changes(self) -> DataFrame:
        return flatten_ways(self.table("way_changes"))

    @cached_property
    def map(self) -> RoadMap:
        return RoadMap(self.nodes, self.ways)

    @cached_property
    def request_lines(self) -> DataFrame:
        """``(request_no, line)`` for each request, deduplicated across redeliveries."""
        return self.table("route_requests").select("request_no", "line").distinct()

    @cached_property
    def requests(self) -> DataFrame:
        """``(request_no, sent_at, src, dst)`` for each distinct valid request. Redeliveries are exact duplicates."""
        return parse_route_requests(self.table("route_requests")).distinct()
