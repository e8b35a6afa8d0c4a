"""Parse training logs as they are written, so history tables follow running jobs.

Epochs are ranks of kept lines and the last two lines of a file are dropped,
so a file's rows are final only once the whole file has arrived. Each
micro-batch adds its lines to the lines table (repeats by ``line_id`` are
dropped), re-parses the files it touched from all their lines, and replaces
those files' rows in the history table: earlier rows are replaced, never
duplicated. The tables are versioned by batch id for restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from traitcast.sources.logs import log_history
from traitcast.streaming.state import VersionedTable, run_available, table_stream

LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line string"
HISTORY_SCHEMA = ("file_name string, trait string, epoch int, train_loss double, test_loss double, r double, "
                  "acc double, recall double, f1 double, precision double")


class LogHistory:
    def __init__(self, root: str, kinds: DataFrame):
        self.root = root.rstrip("/")
        self.kinds = kinds
        self.lines = VersionedTable(f"{self.root}/lines", LINES_SCHEMA)
        self.history = VersionedTable(f"{self.root}/history", HISTORY_SCHEMA)

    def step(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.select("line_id", "file_name", "line_no", "line")
        lines = self.lines.read_before(spark, batch_id).unionByName(new).dropDuplicates(["line_id"])
        lines = self.lines.write(lines, batch_id)
        touched = new.select("file_name").distinct()
        fresh = log_history(lines.join(touched, "file_name"), self.kinds)
        kept = self.history.read_before(spark, batch_id).join(touched, "file_name", "left_anti")
        self.history.write(kept.unionByName(fresh), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.history.read_latest(spark)


def follow_training_logs(spark: SparkSession, source_dir: str, kinds: DataFrame, state_root: str,
                         max_files: int | None = None) -> LogHistory:
    """Process every log file available in ``source_dir`` and stop; calling again resumes."""
    job = LogHistory(state_root, kinds)
    stream = table_stream(spark, source_dir, "training_logs", LINES_SCHEMA, max_files)
    run_available(stream, job.step, f"{state_root}/_checkpoint")
    return job
