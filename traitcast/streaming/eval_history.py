"""Keep the per-epoch training history current while runs are still logging outputs.

Each micro-batch merges its rows into the clean outputs table (an anti-join on
``output_id`` within the runs of the batch: a row logged twice counts once,
even across micro-batches). Epoch metrics depend only on the rows of their
epoch, so only the (run, trait, epoch) keys the batch touched are recomputed,
reading just those runs' partitions of the clean table; late rows update their
epoch instead of being dropped. The per-epoch metrics table is small (one row
per epoch), so save marks and best epochs are re-derived from it every batch.
Tables are versioned by batch id, so a re-run batch or a restart never double
counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from traitcast.operators import metrics as M
from traitcast.plans.evaluate import epoch_history, mark_history
from traitcast.plans.outputs import OUTPUT_COLUMNS, OUTPUTS_SCHEMA, _exists, merge_outputs, read_outputs
from traitcast.streaming.state import VersionedTable, run_available, table_stream

EPOCHS_SCHEMA = ("run_name string, trait string, kind string, epoch int, train_loss double, test_loss double, "
                 "mse double, r double, acc double, precision double, recall double, f1 double")
HISTORY_SCHEMA = ("run_name string, trait string, epoch int, train_loss double, test_loss double, mse double, "
                  "r double, acc double, precision double, recall double, f1 double, saved boolean, is_best boolean")


class EvalHistory:
    def __init__(self, root: str, kinds: DataFrame):
        self.root = root.rstrip("/")
        self.kinds = kinds
        self.outputs_path = f"{self.root}/outputs"
        self.epochs = VersionedTable(f"{self.root}/epochs", EPOCHS_SCHEMA)
        self.history = VersionedTable(f"{self.root}/history", HISTORY_SCHEMA)

    def step(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select(*OUTPUT_COLUMNS).persist()
        merge_outputs(spark, batch, self.outputs_path)
        prev = self.epochs.read_before(spark, batch_id)
        if _exists(spark, self.outputs_path):
            touched = batch.select("run_name", "trait", "epoch").distinct()
            rows = read_outputs(spark, self.outputs_path).join(touched, ["run_name", "trait", "epoch"])
            fresh = epoch_history(M.summarise_outputs(rows, self.kinds))
            epochs = prev.join(touched, ["run_name", "trait", "epoch"], "left_anti").unionByName(fresh)
        else:
            epochs = prev
        epochs = self.epochs.write(epochs, batch_id)
        self.history.write(mark_history(epochs)[0], batch_id)
        batch.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        return self.history.read_latest(spark)


def follow_eval_outputs(spark: SparkSession, source_dir: str, kinds: DataFrame, state_root: str,
                        max_files: int | None = None) -> EvalHistory:
    """Process every outputs file available in ``source_dir`` and stop; calling again resumes."""
    job = EvalHistory(state_root, kinds)
    stream = table_stream(spark, source_dir, "eval_outputs", OUTPUTS_SCHEMA, max_files)
    run_available(stream, job.step, f"{state_root}/_checkpoint")
    return job
