"""Ingest VCF text lines as they land, appending coded calls.

Lines of a file may arrive in any order and in any number of micro-batches.
A variant row's ``variant_ord`` counts the valid rows before it, so a row is
final only once every earlier line of its file has arrived. Each micro-batch
therefore adds its lines to the pending-lines table, finds per file the run of
consecutive line numbers that follows what was already emitted, and emits the
calls (and quarantined rows) of that run when the file's header is in it or
was seen before. Emitted calls are appended under their batch id, so the calls
table holds every call exactly once, and a restart resumes from the last
committed batch. Ranks use the blocked ``ordinal``, never one task per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitcast.functions.genotype import genotype_code
from traitcast.operators.ordinal import ordinal
from traitcast.sources.vcf import FIXED_FIELDS, LINE_BLOCK_BITS
from traitcast.streaming.state import VersionedTable, run_available, table_stream

LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line string"
PROGRESS_SCHEMA = ("file_name string, emitted_through int, n_valid int, header_no int, expected int, "
                   "samples array<string>")
CALLS_SCHEMA = "file_name string, sample_id string, variant_ord int, variant_id string, gt string, code tinyint"
QUARANTINE_SCHEMA = "file_name string, line_no int, n_fields int, expected int, chrom string"


def _block(c="line_no"):
    return F.shiftright(F.col(c), LINE_BLOCK_BITS)


class VcfIngest:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.pending = VersionedTable(f"{self.root}/pending", LINES_SCHEMA)
        self.progress = VersionedTable(f"{self.root}/progress", PROGRESS_SCHEMA)
        self.calls_path = f"{self.root}/calls"
        self.quarantine_path = f"{self.root}/quarantine"

    def step(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prog = self.progress.read_before(spark, batch_id)
        pend = self.pending.read_before(spark, batch_id).unionByName(batch.select(*[c.split(" ")[0] for c in
                                                                                    LINES_SCHEMA.split(", ")]))
        pend = pend.dropDuplicates(["file_name", "line_no"])
        p = pend.join(prog.select("file_name", "emitted_through"), "file_name", "left").withColumn(
            "emitted_through", F.coalesce("emitted_through", F.lit(0)))
        p = p.filter(F.col("line_no") > F.col("emitted_through"))
        p = ordinal(p, ["file_name"], ["line_no"], block=_block(), name="_r")
        ready = p.filter(F.col("line_no") == F.col("emitted_through") + F.col("_r")).drop("_r").persist()
        # Headers seen for the first time in this run of lines.
        new_hdr = (ready.join(prog.select("file_name", "header_no"), "file_name", "left")
                   .filter(F.col("header_no").isNull() & ~F.col("line").startswith("##"))
                   .groupBy("file_name").agg(F.min(F.struct("line_no", "line")).alias("h")))
        hf = F.split(F.col("h.line"), "\t")
        new_hdr = new_hdr.select("file_name", F.col("h.line_no").alias("new_header_no"),
                                 F.size(hf).alias("new_expected"), F.slice(hf, FIXED_FIELDS + 1, 1 << 30).alias("new_samples"))
        hdr = prog.select("file_name", "header_no", "expected", "samples", "n_valid").join(
            new_hdr, "file_name", "full")
        hdr = hdr.select("file_name", F.coalesce("header_no", "new_header_no").alias("header_no"),
                         F.coalesce("expected", "new_expected").alias("expected"),
                         F.coalesce("samples", "new_samples").alias("samples"),
                         F.coalesce("n_valid", F.lit(0)).alias("n_valid"))
        # Only files with a header emit; lines up to the header are consumed as meta lines.
        rows = ready.join(hdr.filter(F.col("header_no").isNotNull()), "file_name")
        body = rows.filter(F.col("line_no") > F.col("header_no"))
        fields = F.split(F.col("line"), "\t")
        body = body.select("file_name", "line_no", fields.alias("fields"), "expected", "samples", "n_valid")
        valid = body.filter(F.size("fields") == F.col("expected"))
        valid = ordinal(valid, ["file_name"], ["line_no"], block=_block(), name="_v")
        valid = valid.withColumn("variant_ord", (F.col("n_valid") + F.col("_v")).cast("int"))
        calls = valid.select(
            "file_name", "variant_ord", F.concat_ws("_", F.get(F.col("fields"), 0), F.get(F.col("fields"), 1)).alias("variant_id"),
            F.explode(F.arrays_zip(F.col("samples").alias("sample_id"),
                                   F.slice("fields", FIXED_FIELDS + 1, 1 << 30).alias("gt"))).alias("c"))
        calls = calls.select("file_name", F.col("c.sample_id").alias("sample_id"), "variant_ord", "variant_id",
                             F.col("c.gt").alias("gt"), genotype_code(F.col("c.gt")).alias("code"))
        calls.write.mode("overwrite").parquet(f"{self.calls_path}/batch={batch_id}")
        bad = body.filter(F.size("fields") != F.col("expected")).select(
            "file_name", F.col("line_no").cast("int"), F.size("fields").cast("int").alias("n_fields"),
            F.col("expected").cast("int"), F.get(F.col("fields"), 0).alias("chrom"))
        bad.write.mode("overwrite").parquet(f"{self.quarantine_path}/batch={batch_id}")
        # Progress: emitted_through moves to the end of the ready run only for files with a header.
        moved = rows.groupBy("file_name").agg(F.max("line_no").alias("through"))
        nv = valid.groupBy("file_name").agg(F.count(F.lit(1)).alias("added"))
        new_prog = hdr.join(moved, "file_name", "left").join(nv, "file_name", "left").join(
            prog.select("file_name", "emitted_through"), "file_name", "left")
        new_prog = new_prog.select(
            "file_name", F.coalesce("through", "emitted_through", F.lit(0)).cast("int").alias("emitted_through"),
            (F.col("n_valid") + F.coalesce("added", F.lit(0))).cast("int").alias("n_valid"),
            F.col("header_no").cast("int"), F.col("expected").cast("int"), "samples")
        new_prog = self.progress.write(new_prog, batch_id)
        left = pend.join(new_prog.select("file_name", "emitted_through"), "file_name", "left").filter(
            F.col("emitted_through").isNull() | (F.col("line_no") > F.col("emitted_through"))).select(
            "line_id", "file_name", "line_no", "line")
        self.pending.write(left, batch_id)
        ready.unpersist()

    def calls(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(CALLS_SCHEMA).parquet(self.calls_path).select(
            *[c.split(" ")[0] for c in CALLS_SCHEMA.split(", ")])

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(QUARANTINE_SCHEMA).parquet(self.quarantine_path).select(
            *[c.split(" ")[0] for c in QUARANTINE_SCHEMA.split(", ")])


def ingest_vcf_stream(spark: SparkSession, source_dir: str, state_root: str, max_files: int | None = None) -> VcfIngest:
    """Run the ingest over every file available in ``source_dir`` and stop; state and outputs
    live under ``state_root`` (a shared folder), so calling again resumes where it stopped."""
    job = VcfIngest(state_root)
    stream = table_stream(spark, source_dir, "vcf_lines", LINES_SCHEMA, max_files)
    run_available(stream, job.step, f"{state_root}/_checkpoint")
    return job
