"""Remove lines that follow a template many documents share.

Lines are parsed by a tree of fixed depth: number of tokens, then the first tokens, with tokens that hold
digits as `<*>`. In a leaf that enough documents reach, a token stays in the template if enough of them have
it at its place; all others are variable fields. The first line of every recurring template stays where it
is, all others go.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitcast.llm.components import stored
from traitcast.session import ship_package

DEPTH = 3
#: Bits of the filter that tasks get to hold back lines of rare leaves, whatever the size of the corpus.
FILTER_BITS = 1 << 27
_PART_BITS = 1 << 16
_FIELD = re.compile(rb"\S*[0-9]\S*")


def parsed_lines(text: bytes, least_tokens: int) -> dict[bytes, tuple[int, list[int]]]:
    """Distinct masked lines of a text with their leaf and line numbers."""
    from xxhash import xxh64_intdigest
    out: dict[bytes, tuple[int, list[int]]] = {}
    for k, line in enumerate(text.split(b"\n")):
        tokens = _FIELD.sub(b"<*>", line).split()
        if len(tokens) < least_tokens:
            continue
        masked = b" ".join(tokens)
        if masked in out:
            out[masked][1].append(k)
        else:
            leaf = xxh64_intdigest(b"%d %s" % (len(tokens), b" ".join(tokens[:DEPTH])))
            out[masked] = (leaf - (1 << 64) if leaf >> 63 else leaf, [k])
    return out


def repeated_places(lines: dict[bytes, tuple[int, list[int]]]) -> dict[bytes, list[int]]:
    """Places of a document's lines where an earlier line of the same leaf has the same token."""
    shared = Counter(leaf for leaf, _ in lines.values())
    seen: dict[int, set[tuple[int, bytes]]] = {}
    out = {}
    for masked, (leaf, _) in lines.items():
        if shared[leaf] > 1:
            tokens = set(enumerate(masked.split(b" ")))
            earlier = seen.setdefault(leaf, set())
            out[masked] = [k for k, _ in tokens & earlier]
            earlier |= tokens
    return out


def _text(value) -> bytes:
    return value.as_buffer().to_pybytes() if value.is_valid and len(value.as_buffer()) else b""


def _leaves(least_tokens: int):
    def run(batches):
        for batch in batches:
            count: dict[int, int] = {}
            for text in batch.column(0):
                for leaf in {leaf for leaf, _ in parsed_lines(_text(text), least_tokens).values()}:
                    count[leaf] = count.get(leaf, 0) + 1
            yield pa.RecordBatch.from_arrays([pa.array(count.keys(), pa.int64()), pa.array(count.values(), pa.int64())], ["leaf", "documents"])
    return run


def leaf_filter(leaves: DataFrame) -> list[tuple[int, bytes]]:
    """Parts of a bitmap with a bit set for every leaf. At most FILTER_BITS reach the driver."""
    def run(table: pa.Table) -> pa.Table:
        bits = np.zeros(_PART_BITS, bool)
        bits[table.column("leaf").to_numpy() % _PART_BITS] = True
        return pa.table({"part": table.column("part")[:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})
    places = leaves.select(F.pmod("leaf", F.lit(FILTER_BITS)).alias("leaf")).distinct()
    parts = places.withColumn("part", F.expr(f"leaf div {_PART_BITS}")).groupBy("part").applyInArrow(run, "part long, bits binary")
    return [(r.part, bytes(r.bits)) for r in parts.collect()]


def _lines(least_tokens: int, leaves):
    def run(batches):
        common = np.zeros(FILTER_BITS // 8, np.uint8)
        for part, bits in leaves.value:
            common[part * (_PART_BITS // 8):(part + 1) * (_PART_BITS // 8)] = np.frombuffer(bits, np.uint8)
        common = memoryview(common)
        for batch in batches:
            rows = []
            for i, key, row, text in zip(*(batch.column(k).to_pylist() for k in range(3)), batch.column(3)):
                lines = {masked: (leaf, at) for masked, (leaf, at) in parsed_lines(_text(text), least_tokens).items()
                         if common[leaf % FILTER_BITS >> 3] >> (7 - leaf % 8) & 1}
                again = repeated_places(lines)
                rows += [(leaf, masked.decode("utf-8", "replace"), i, key, row, at, again.get(masked, [])) for masked, (leaf, at) in lines.items()]
            for a in range(0, len(rows), 20_000):
                columns = zip(*rows[a:a + 20_000])
                types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["leaf", "line", "doc_id", "document", "row", "at", "again"])
    return run


def recurring_lines(lines: DataFrame, least_documents: int) -> DataFrame:
    """(leaf, line, template) for the distinct masked lines whose template has enough lines; templates are hashes.

    `lines` has every document once. Several lines of a template may be of one document. Lines and their tokens take far
    more memory than the stored files that Spark judges them by, so the joins are merge joins: no side is broadcast."""
    distinct = stored(lines.groupBy("leaf", "line").agg(F.count("*").alias("n")).withColumn("number", F.monotonically_increasing_id()), "lines")
    # tokens carry their line's number, as the line itself would cross the network once for each of its tokens
    tokens = distinct.select("number", "leaf", "n", F.posexplode(F.split("line", " ")).alias("place", "token"))
    # a document counts once for a token, however many of its lines have it there
    again = (lines.where(F.size("again") > 0).select("leaf", F.split("line", " ").alias("tokens"), F.explode("again").alias("place"))
             .select("leaf", "place", F.get("tokens", F.col("place")).alias("token"), F.lit(-1).cast("long").alias("n")))
    common = (tokens.select("leaf", "place", "token", "n").union(again).groupBy("leaf", "place", "token").agg(F.sum("n").alias("support"))
              .where((F.col("support") >= least_documents) & (F.col("token") != "<*>")).drop("support"))
    # the numbers of a line's constant places; the tokens there follow from the line
    constant = tokens.join(common.hint("merge"), ["leaf", "place", "token"]).groupBy("number").agg(F.collect_set("place").alias("constant"))
    split = F.split("line", " ")
    template = F.array_join(F.transform(split, lambda t, k: F.when(F.array_contains("constant", k), t).otherwise("<*>")), " ")
    # Fields with digits are meant to vary. Where words vary too, a template with few constant tokens says little.
    fields = F.size(F.filter(split, lambda t: t == "<*>"))
    solid = (F.size("constant") + fields == F.size(split)) | ((F.size("constant") >= 4) & (F.size("constant") >= 0.7 * F.size(split)))
    named = distinct.join(constant.hint("merge"), "number").where(solid).select("leaf", "line", "n", F.xxhash64(template).alias("template"))
    kept = named.groupBy("template").agg(F.sum("n").alias("lines")).where(F.col("lines") >= least_documents)
    return named.join(kept.hint("merge"), "template").select("leaf", "line", "template")


def drop_template_lines(docs: DataFrame, least_documents: int = 10, least_tokens: int = 1, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """`docs` with the lines of recurring templates removed from `text_column`, all columns and rows kept.

    A template recurs if at least `least_documents` documents have it; its first line by document id and place
    stays, and so do blank lines and any under `least_tokens` tokens. A template whose fields hold other words than
    numbers needs four constant tokens and 70 % of them, as short sentences share that many by chance. Null and empty texts stay as they are; rows equal in id
    and text lose the same lines."""
    ship_package(docs.sparkSession)
    text = F.col(text_column).cast("string")
    document = F.xxhash64(F.col(id_column), text)
    leaves = (docs.select(text.alias("text")).mapInArrow(_leaves(least_tokens), "leaf long, documents long")
              .groupBy("leaf").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents).select("leaf"))
    leaves = stored(leaves, "leaves")
    # the filter lets some lines of other leaves through, which the join takes out
    common = docs.sparkSession.sparkContext.broadcast(leaf_filter(leaves))
    lines = stored(docs.select(F.col(id_column).cast("long").alias("doc_id"), document.alias("document"),
                               F.monotonically_increasing_id().alias("row"), text.alias("text"))
                   .mapInArrow(_lines(least_tokens, common), "leaf long, line string, doc_id long, document long, row long, at array<int>, again array<int>")
                   .join(leaves, "leaf", "left_semi"), "shared-lines")
    # rows equal in id and text are one document
    repeated = stored(lines.groupBy("document").agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first < last")
                      .select("document", "first"), "repeated-documents")
    once = lines.join(repeated, "document", "left").where("first is null or row = first").drop("first")
    found = stored(once.join(recurring_lines(once, least_documents).hint("merge"), ["leaf", "line"])
                   .select("template", "doc_id", "document", F.explode("at").alias("at")), "template-lines")
    first = (found.groupBy("template", "document").agg(F.min(F.struct("doc_id", "document", "at")).alias("first"))
             .groupBy("template").agg(F.count("*").alias("documents"), F.min("first").alias("first")).where(F.col("documents") >= least_documents))
    gone = (found.join(first.hint("merge"), "template").where((F.col("document") != F.col("first.document")) | (F.col("at") != F.col("first.at")))
            .groupBy("document").agg(F.collect_set("at").alias("gone")))
    # names that no column of `docs` can have taken
    free = "_" * (1 + max(map(len, docs.columns)))
    gone = gone.select(F.col("document").alias(free), F.col("gone").alias(free + "gone"))
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda x, k: ~F.array_contains(free + "gone", k)), "\n")
    return (docs.withColumn(free, document).join(gone, free, "left")
            .withColumn(text_column, F.when(F.col(free + "gone").isNull(), F.col(text_column)).otherwise(kept))
            .select(*docs.columns))


def line_template_report(spark, base_dir: str) -> DataFrame:
    """Every document without the lines of recurring templates."""
    return drop_template_lines(spark.read.parquet(f"{base_dir}/documents.parquet")).select("doc_id", "text")
