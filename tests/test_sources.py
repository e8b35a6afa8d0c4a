"""Line order of multi-split text reads and the trait-sheet CSV reader."""

import os
import tempfile

from traitcast.sources.phenotypes import read_trait_sheets
from traitcast.sources.text import read_text_lines


def test_text_lines_keep_file_order_across_splits(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(d, "a.vcf"), "w") as f:
        for i in range(20000):
            f.write(f"line {i:05d} " + "x" * (i % 37) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_text_lines(spark, d)
        rows = df.select("line_no", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20000
    assert all(r["line"].startswith(f"line {r['line_no'] - 1:05d}") for r in rows)


def test_trait_sheet_reader(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(d, "traits.csv"), "w") as f:
        f.write("acid,seed_protein,flower_color\nSD1, 41.5,W\nSD2,NA,P\n")
    df = read_trait_sheets(spark, d).orderBy("line_no").collect()
    assert [r["line_no"] for r in df] == [2, 3]
    assert df[0]["seed_protein"] == " 41.5" and df[1]["flower_color"] == "P"
