"""Parse and validate route requests: text lines of the form ``<src> <dst>``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.text import INTEGER_PATTERN
from waymark.plans.workspace import materialize

# A request is two integers separated by one space. Trailing spaces are the only extra whitespace allowed.
REQUEST_PATTERN = rf"\A({INTEGER_PATTERN}) ({INTEGER_PATTERN}) *\z"
# Prefix for each malformed line in the report of skipped requests.
INVALID_PREFIX = "invalid input detected: "


def validate_requests(lines: DataFrame) -> DataFrame:
    """Add a ``valid`` flag to each ``line``, plus ``src`` and ``dst`` if valid or an error ``message`` if not."""
    src, dst = (
        F.regexp_extract("line", REQUEST_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    is_valid = F.col("src").isNotNull() & F.col("dst").isNotNull()
    return lines.withColumns({"src": src, "dst": dst}).withColumns(
        {
            "valid": is_valid,
            "src": F.when(is_valid, F.col("src")),
            "dst": F.when(is_valid, F.col("dst")),
            "message": F.when(
                ~is_valid, F.concat_ws("", F.lit(INVALID_PREFIX), "line")
            ),
        }
    )


def parse_route_requests(lines: DataFrame) -> DataFrame:
    """Return the valid requests, with ``src`` and ``dst`` in place of ``line``."""
    return validate_requests(lines).filter("valid").drop("line", "valid", "message")


def invalid_route_requests(lines: DataFrame) -> DataFrame:
    """Return the malformed lines, each with its error ``message``."""
    return validate_requests(lines).filter(~F.col("valid")).drop("valid", "src", "dst")


def resolve_endpoints(requests: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add ``src_known`` and ``dst_known`` flags for whether each endpoint exists in ``vertices``."""
    requested_ids = requests.selectExpr("explode(array(src, dst)) AS id").distinct()
    known_ids = materialize(
        vertices.join(requested_ids, "id", "left_semi").selectExpr(
            "id", "true AS known"
        )
    )
    resolved = requests
    for endpoint in ("src", "dst"):
        resolved = resolved.join(
            known_ids.toDF(endpoint, f"{endpoint}_known"), endpoint, "left"
        )
    flag_cols = ["src_known", "dst_known"]
    return resolved.select(*requests.columns, *flag_cols).fillna(False, flag_cols)
