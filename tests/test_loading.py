"""Jobs that start from files, and training sets assembled from the tables they give."""

import math
import os
import tempfile

import pytest

from tests.conftest import data_dir
from traitcast import jobs


def test_files_become_tables_and_a_report(spark):
    # made-up files: one row of the wrong width, a sheet with a Chinese level, a quoted field and an empty id
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fixed = "\t".join(["Chr01", "{}", ".", "A", "G", ".", "PASS", ".", "GT"])
    vcf = ["##meta", fixed.replace("Chr01", "#CHROM") + "\tS1\tS2\t S3", fixed.format(5) + "\t1|1\t0|1\t.", fixed.format(7) + "\t1|1", fixed.format(9) + "\t\t0|0\t1/1"]
    sheet = ['acid,seed_protein,flower_color', 'S1,"43,12",紫色', 'S2,,"a ""b"""', 'S3,40.5,', ',39,W', 'S1,41,W']
    with open(f"{folder}/a.vcf", "w") as f:
        f.write("\n".join(vcf) + "\n")
    os.mkdir(f"{folder}/sheets")
    with open(f"{folder}/sheets/b.csv", "w", encoding="gbk") as f:
        f.write("\n".join(sheet) + "\n")
    report = jobs.load_files(spark, f"{folder}/a.vcf", f"{folder}/sheets", f"{folder}/tables", "GBK")
    assert sorted(map(tuple, report.collect())) == [("a.vcf", "vcf", 2, 1, 3, 2), ("b.csv", "sheet", 5, 0, 3, 2)]
    lines = spark.read.parquet(f"{folder}/tables/vcf_lines.parquet").orderBy("line_no").collect()
    assert [r.line for r in lines] == vcf
    rows = spark.read.parquet(f"{folder}/tables/phenotype_rows.parquet").orderBy("line_no").collect()
    assert [(r.line_no, r.acid, r.seed_protein, r.flower_color) for r in rows] == [
        (2, "S1", "43,12", "紫色"), (3, "S2", None, 'a "b"'), (4, "S3", "40.5", None), (5, None, "39", "W"), (6, "S1", "41", "W")]
    assert jobs.vcf_calls(spark, f"{folder}/tables").count() == 6


def test_merging_one_delivery_twice_changes_nothing(spark):
    base, path = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/outputs"
    once = jobs.upsert_eval_outputs(spark, base, path).count()
    again = jobs.upsert_eval_outputs(spark, base, path)
    assert again.count() == again.select("output_id").distinct().count() == once
