"""Line counts and ordered text exports for the ``documents`` table."""

from pyspark.sql import DataFrame, SparkSession

from waymark.jobs.text import line_count_job
from waymark.operators.lines import filter_lines_containing, split_lines
from waymark.plans.workspace import new_scratch_path
from waymark.sources.dataset import Dataset
from waymark.sources.text import read_text_lines, write_single_text

DOCUMENT_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, (generate_subscripts(pieces, 1) - 1)::INT AS pos, unnest(pieces) AS line
  FROM (SELECT doc_id, regexp_split_to_array(text, '\r\n|\r|\n') AS pieces FROM documents))
"""


def line_match_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the documents as text files, then count the lines containing ``a`` and those containing ``b``."""
    output_dir = new_scratch_path(spark, "text")
    _load_document_lines(spark, sf_dir).select("value").write.text(output_dir)
    return line_count_job(spark, output_dir)


LINE_MATCH_COUNTS_SQL = f"""{DOCUMENT_LINES_SQL}
SELECT needle, (SELECT count(*) FROM lines WHERE contains(line, needle)) AS n_lines
FROM (SELECT unnest(['a', 'b']) AS needle)"""


def ordered_text_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all lines to a single named file in document order, and read them back with line numbers."""
    path = f"{new_scratch_path(spark, 'export')}/documents.txt"
    write_single_text(_load_document_lines(spark, sf_dir), path, ["doc_id", "pos"])
    return read_text_lines(spark, path).toDF("line_no", "line")


ORDERED_TEXT_EXPORT_SQL = f"""{DOCUMENT_LINES_SQL}
SELECT row_number() OVER (ORDER BY doc_id, pos) - 1 AS line_no, line FROM lines"""


def lines_containing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lines that contain ``b``, with their document id and line position."""
    return filter_lines_containing(
        _load_document_lines(spark, sf_dir), "b"
    ).withColumnRenamed("value", "line")


LINES_CONTAINING_SQL = (
    f"{DOCUMENT_LINES_SQL} SELECT * FROM lines WHERE contains(line, 'b')"
)


def _load_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return split_lines(Dataset(spark, sf_dir).table("documents"))
