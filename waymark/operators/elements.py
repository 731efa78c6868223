"""Fields shared by nodes, ways and relations: id, tags and last-edit metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ATTRIBUTE_RENAMES = {
    "_lat": "lat",
    "_lon": "lon",
    "_version": "version",
    "_timestamp": "edited_at",
    "_uid": "uid",
}


def flatten_element(raw: DataFrame, id_col: str) -> DataFrame:
    """Rename the XML attribute columns and split ``tag`` into parallel ``tag_keys`` and ``tag_vals`` arrays."""
    renamed = raw.withColumnsRenamed({"_id": id_col} | _ATTRIBUTE_RENAMES)
    if "tag" not in raw.columns:
        return renamed
    return renamed.withColumns(
        {"tag_keys": F.col("tag._k"), "tag_vals": F.col("tag._v")}
    ).drop("tag")
