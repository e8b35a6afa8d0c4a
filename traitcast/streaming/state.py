"""Micro-batch state as Parquet tables versioned by batch id.

Structured Streaming re-runs a micro-batch after a failure with the same
batch id and the same input. Each ``foreachBatch`` step here reads the newest
committed version older than its batch id and writes its own version under
that id (overwriting a half-written attempt), so a re-run never counts rows
twice and a restarted query resumes from its last committed version.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


class VersionedTable:
    """A table whose versions live in ``{root}/v=<batch id>``."""

    def __init__(self, root: str, schema: str):
        self.root = root.rstrip("/")
        self.schema = schema

    def versions(self, spark: SparkSession) -> list[int]:
        fs, p, jvm = _fs(spark, self.root)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            m = re.fullmatch(r"v=(\d+)", st.getPath().getName())
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def read_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The newest committed version older than ``batch_id`` (empty when there is none)."""
        older = [v for v in self.versions(spark) if v < batch_id]
        if not older:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.root}/v={older[-1]}")

    def read_latest(self, spark: SparkSession) -> DataFrame:
        return self.read_before(spark, 1 << 62)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        path = f"{self.root}/v={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.schema(self.schema).parquet(path)


def table_stream(spark: SparkSession, base_dir: str, table: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` as they land in ``base_dir``: a folder ``table.parquet``
    of part files, or part files named ``table*.parquet`` directly in ``base_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    fs, p, jvm = _fs(spark, f"{base_dir.rstrip('/')}/{table}.parquet")
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(base_dir)


def run_available(stream: DataFrame, step, checkpoint: str) -> None:
    """Process everything available now through ``step(batch_df, batch_id)`` and stop."""
    q = (stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
