"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, base_dir) and returns what the next one gets. All but the last return documents
with the columns they came with; tables may be empty, and other columns may have any name.

Null and empty texts fail the quality checks, so they leave at the first stage. Rows that share an id go together
when a stage rejects one of them. Documents without an id pass all stages but the last, which leaves them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitcast.llm.components import stored
from traitcast.llm.decontaminate import find_benchmark_text
from traitcast.llm.line_templates import drop_template_lines
from traitcast.llm.packing import default_tokenizer, pack_documents
from traitcast.llm.quality import judge_documents
from traitcast.llm.simhash import simhash_classes


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id isn't in `ids`; rows without an id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the base checks and the learned rules keep."""
    judged = judge_documents(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return _without(docs, judged.where(~F.col("kept")))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the lines of templates that recur across them."""
    return drop_template_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    return _without(docs, simhash_classes(docs, shingle=3, max_bits=2).where("doc_id != component_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no ten words of a benchmark text in a row."""
    return _without(docs, find_benchmark_text(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet")).where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences of 4,096 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result is stored and read again."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs
