"""Unpack map files stored as table rows into a folder of XML files."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.plans.layout import get_shuffle_partitions

# Offset ids by 2^63 and zero-pad them so that paths sort in id order, including for negative ids.
_ID_OFFSET = Decimal(2**63)
_KEY_DIGITS = 20

# Files are bucketed into one folder per id range. Above 32 folders, Spark lists them in parallel with one task
# per folder, which without bucketing would mean one task per file.
_MIN_BUCKETS = 40


def unpack_map_files(files: DataFrame, output_dir: str) -> str:
    """Write each ``(file_id, xml_text)`` row as a separate XML file under a new ``output_dir`` and return that path."""
    partitioned = files.repartitionByRange(
        max(_MIN_BUCKETS, get_shuffle_partitions(files.sparkSession)), "file_id"
    )
    bucket = _zero_pad(F.spark_partition_id())
    key = _zero_pad(F.col("file_id") + F.lit(_ID_OFFSET))
    bucketed = partitioned.select(bucket.alias("shelf"), key.alias("file"), "xml_text")
    bucketed.write.partitionBy("shelf", "file").text(output_dir)
    return output_dir


def unpacked_file_id(path_col: str = "source_file") -> Column:
    """Extract the original ``file_id`` from an unpacked file's path."""
    key = F.regexp_extract(path_col, r"/file=(\d+)/[^/]+$", 1).cast(
        f"decimal({_KEY_DIGITS})"
    )
    return (key - F.lit(_ID_OFFSET)).cast("long").alias("file_id")


def _zero_pad(number: Column) -> Column:
    return F.lpad(number.cast("string"), _KEY_DIGITS, "0")
