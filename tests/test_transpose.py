"""The packed transpose against the recode rule applied call by call."""

import random

import pyspark.sql.functions as F

from traitcast.functions.genotype import genotype_code, is_missing_call
from traitcast.operators import transpose
from traitcast.sources.vcf import search_headers

CALLS = ["0|0", "1|1", "1/1", "0|1", "0/1", "1|0", "./.", ".|.", ".", "", "1", "1/10", "0/1:7", "1|", ":", "é|1"]


def test_call_states_follow_the_recode_rule(spark):
    line = "\t".join([*"123456789", *CALLS])
    calls = spark.createDataFrame([(c,) for c in CALLS], "gt string")
    want = [r[0] for r in calls.select(F.when(is_missing_call(F.col("gt")), 0).otherwise(genotype_code(F.col("gt")))).collect()]
    assert transpose.call_states(line.encode()).tolist() == want
    assert transpose.call_states(b"1\t2").tolist() == [] and transpose.call_states("\t".join("123456789").encode()).tolist() == []


def test_samples_get_their_calls_in_line_order(spark):
    rng = random.Random(2)
    rows, want = [], {}
    for file, n_samples, n_rows, n_meta in [("a", 5, 11, 1), ("b", 1, 3, 9), ("none", 2, 0, 2), ("bare", 0, 2, 0)]:
        samples = [f"{file}{i}" for i in range(n_samples)]
        text = ["##meta"] * n_meta + ["\t".join([*"#23456789", *samples])]
        want |= {(file, s): [] for s in samples}
        for k in range(n_rows):
            calls = [rng.choice(CALLS[:6]) for _ in samples]
            text.append("\t".join([*"123456789", *calls]))
            for s, c in zip(samples, calls):
                want[file, s].append({"1|1": 1, "1/1": 1, "0|1": 2, "0/1": 2}.get(c, 3))
            text.append("\t".join("too short"))
        # line numbers with gaps
        rows += [(file, 3 * i + 1, t) for i, t in enumerate(text)]
    rng.shuffle(rows)
    lines = spark.createDataFrame([*rows, ("no header", 1, "##meta")], "file_name string, line_no int, line string").repartition(4)
    for headers, block_lines in ((None, 512), (search_headers(lines, reach=4), 7)):
        genotypes = transpose.to_genotypes(lines, headers, block_lines=block_lines)
        got = {(r.file_name, r.sample_id): r.codes for r in genotypes.collect()}
        assert got == want
