"""The corpus pipeline on made-up documents, with odd rows and without any."""

import os
import tempfile

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_pipeline_keeps_clean_documents_and_survives_odd_ones(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"

    def prose(k):
        return " ".join(letters[(k * 7 + i * i) % 26] * (1 + (i + k) % 5) + letters[(i * 3 + k) % 26] + str(k) for i in range(60))
    exam = " ".join(f"question{i}" for i in range(12))
    docs = [(k, prose(k)) for k in range(12)] + [(20, prose(3)), (21, prose(4) + " " + exam), (22, None), (23, ""), (5, prose(5)), (None, prose(9))]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {"documents": spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, kept string"),
              "labels": spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int"),
              "benchmark": spark.createDataFrame([("q", exam), (None, None)], "item_id string, text string")}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    got = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert got == set(range(12))
    tables["documents"].limit(0).write.parquet(f"{folder}/none/documents.parquet")
    for name in ("labels", "benchmark"):
        tables[name].limit(0).write.parquet(f"{folder}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{folder}/none").count() == 0
