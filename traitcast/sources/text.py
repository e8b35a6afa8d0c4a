"""Line-numbered text files: the shape every raw-text table of the project has.

``spark.read.text`` splits large files across tasks and loses line numbers.
The file order is recovered from the scan itself: within a file, rows are
ordered by the byte offset of their split and by ``monotonically_increasing_id``
(which increases along each task's input). ``ordinal`` then turns that order
into dense 1-based line numbers without sorting a whole file in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitcast.operators.ordinal import ordinal


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files as ``(line_id, file_name, line_no, line)``, one row per line.

    ``line_no`` counts from 1 within each file; ``line_id`` is unique across the read."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"),
    )
    numbered = ordinal(raw, ["file_name"], ["_split", "line_id"], block=F.col("_split"), name="line_no")
    return numbered.select("line_id", "file_name", F.col("line_no").cast("int").alias("line_no"), "line")
