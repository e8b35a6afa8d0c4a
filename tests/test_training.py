"""Panel order, training batches, stored runs and prediction from them."""

import pickle
import uuid

import numpy as np
import pyarrow as pa
import pytest
from traitcast.session import delete_made
from traitcast.sources.phenotypes import Trait

# Made up for these tests: 60 samples whose trait values follow their calls at the first variant.
CALLS = {"0/0": (1.0, "white"), "0/1": (2.0, "white"), "1/1": (3.0, "purple")}
TRAITS = [Trait("height", "n", 0.5, 2), Trait("color", "p", 0.5, 2)]


def cohort(spark, orphan=False):
    texts = [list(CALLS)[i % 3] for i in range(60)]
    ids = [f"S{i}" for i in range(60)]
    fixed = "C1\t{}\t.\tA\tG\t.\tPASS\t.\tGT\t"
    lines = ["##fileformat=VCF", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\t" + "\t".join(ids),
             fixed.format(10) + "\t".join(texts), fixed.format(20) + "\t".join(["0/0"] * 60)]
    vcf = spark.createDataFrame([("a.vcf", i + 1, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")
    rows = [(i, s, str(CALLS[t][0]), CALLS[t][1]) for i, (s, t) in enumerate(zip(ids, texts))]
    rows += [(60, "nobody", "2.0", "white")] if orphan else []
    return vcf, spark.createDataFrame(rows, "row_id long, acid string, height string, color string")


def jobs_of(spark, work):
    """Number of Spark jobs that ``work`` starts."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "")
    try:
        work()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def collected(spark, monkeypatch):
    """The size of every result that reaches the driver from now on."""
    sizes, kind = [], type(spark.range(1))
    collect = kind.collect

    def measured(df):
        rows = collect(df)
        sizes.append(len(pickle.dumps([tuple(r) for r in rows])))
        return rows
    monkeypatch.setattr(kind, "collect", measured)
    return sizes


def test_only_folders_made_here_are_deleted(spark, tmp_path):
    with pytest.raises(ValueError, match="not made here"):
        delete_made(spark, str(tmp_path), "table")
