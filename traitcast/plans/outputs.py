"""A clean, keyed table of logged model outputs.

Deliveries of logged outputs may overlap and may be re-sent after a restart.
``merge_outputs`` appends only the rows whose ``output_id`` is not yet in the
table. The table is partitioned by ``run_name`` (an output belongs to one run),
so the anti-join reads only the key column of the runs present in the
delivery: dynamic partition pruning skips every other run. Spark's file commit protocol makes an append visible only once it
has fully committed, so a merge interrupted part-way leaves the table as it
was, and running the same merge again adds nothing: the merge is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from traitcast.session import output_root, work_path

OUTPUT_COLUMNS = ["output_id", "run_name", "trait", "epoch", "phase", "batch_no", "acid", "label", "scores",
                  "logged_at"]
OUTPUTS_SCHEMA = ("output_id bigint, run_name string, trait string, epoch int, phase string, batch_no int, "
                  "acid string, label double, scores array<float>, logged_at timestamp")


def read_outputs(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean outputs table with its declared schema (the run partition column stays text)."""
    return spark.read.schema(OUTPUTS_SCHEMA).parquet(table_path).select(*OUTPUT_COLUMNS)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")) or (
        fs.exists(p) and len(fs.listStatus(p)) > 0)


def merge_outputs(spark: SparkSession, batch: DataFrame, table_path: str) -> int:
    """Merge one delivery into the outputs table at ``table_path``; returns the rows added."""
    new = batch.select(*OUTPUT_COLUMNS).dropDuplicates(["output_id"])
    if _exists(spark, table_path):
        have = read_outputs(spark, table_path).select("run_name", "output_id")
        new = new.join(have, ["run_name", "output_id"], "left_anti")
    new = new.cache()
    try:
        n = new.count()
        if n:
            # few files per run, and several for a large one
            new.hint("rebalance", "run_name").write.mode("append").partitionBy("run_name").parquet(table_path)
    finally:
        new.unpersist()
    return n


def merge_outputs_job(spark: SparkSession, outputs: DataFrame, table_path: str | None = None) -> DataFrame:
    """Merge ``outputs`` (one delivery) into the outputs table at ``table_path`` and return the table.

    By default it is a new table under the shared folder; without one, the deduplicated rows are returned."""
    if table_path is None:
        if output_root(spark) is None:
            return outputs.select(*OUTPUT_COLUMNS).dropDuplicates(["output_id"])
        table_path = work_path(spark, "outputs")
    merge_outputs(spark, outputs, table_path)
    return read_outputs(spark, table_path)
