"""Queries for route request validation and demand analysis."""

from pyspark.sql import DataFrame, SparkSession

from waymark.operators import demand, requests
from waymark.plans.workspace import new_scratch_path
from waymark.queries.views import MAP_VIEWS_SQL, distance_sql
from waymark.sources.dataset import Dataset
from waymark.sources.store import Table


def request_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write valid requests and malformed lines to separate tables, and return their union."""
    validated_df = requests.validate_requests(Dataset(spark, sf_dir).request_lines)
    output_dir = new_scratch_path(spark, "requests")
    validated_df = validated_df.select("request_no", "valid", "src", "dst", "message")
    valid_table = Table(spark, f"{output_dir}/valid").replace(
        validated_df.filter("valid")
    )
    invalid_table = Table(spark, f"{output_dir}/invalid").replace(
        validated_df.filter("NOT valid")
    )
    return valid_table.read().union(invalid_table.read())


REQUEST_VALIDATION_SQL = f"""{MAP_VIEWS_SQL}
SELECT request_no, valid, src, dst, if(valid, NULL, concat('invalid input detected: ', line)) AS message
FROM request_lines"""


def resolve_endpoints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether the origin and destination of each valid request exist as nodes in the map."""
    dataset = Dataset(spark, sf_dir)
    return requests.resolve_endpoints(
        dataset.requests.drop("sent_at"), dataset.map.vertices
    )


RESOLVE_ENDPOINTS_SQL = f"""{MAP_VIEWS_SQL}
SELECT request_no, src, dst, src IN (SELECT id FROM nodes) AS src_known, dst IN (SELECT id FROM nodes) AS dst_known
FROM requests"""


def demand_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the origin-destination matrix between 0.01-degree grid cells."""
    dataset = Dataset(spark, sf_dir)
    return demand.origin_destination_matrix(dataset.requests, dataset.map.positions)


DEMAND_MATRIX_SQL = f"""{MAP_VIEWS_SQL}
SELECT floor(a.lat * 100)::INT AS src_row, floor(a.lon * 100)::INT AS src_col,
       floor(b.lat * 100)::INT AS dst_row, floor(b.lon * 100)::INT AS dst_col,
       count(*) AS n_requests, count(DISTINCT (src, dst)) AS n_pairs, avg({distance_sql('a', 'b')}) AS mean_direct_m
FROM requests JOIN positions a ON a.id = src JOIN positions b ON b.id = dst GROUP BY ALL"""


def approx_daily_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and overall distinct counts of origins and origin-destination pairs, for sizing a route cache."""
    return demand.daily_demand(Dataset(spark, sf_dir).requests)


def approx_hot_endpoints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find origins and destinations that appear in at least 0.2% of requests, whose routes are worth precomputing."""
    return demand.find_frequent_endpoints(Dataset(spark, sf_dir).requests)


APPROX_HOT_ENDPOINTS_SQL = f"""{MAP_VIEWS_SQL}
SELECT endpoint, id, count(*) AS n_requests
FROM (SELECT unnest(['src', 'dst']) AS endpoint, unnest([src, dst]) AS id FROM requests)
GROUP BY ALL HAVING count(*) * 500 >= (SELECT count(*) FROM requests)"""
