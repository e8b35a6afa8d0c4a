"""Find benchmark texts inside documents with Wu-Manber search for many strings.

Benchmark texts are cut into windows of words. A table over blocks of bytes says how far the search may
jump without missing a window; where it may not jump, the block picks the windows that could end there,
and a direct comparison settles it. Windows are searched in groups of bounded size, each broadcast.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitcast.llm.components import stored
from traitcast.session import ship_package

#: Bytes of windows in one broadcast search table.
GROUP_BYTES = 32 << 20
BLOCK = 8
#: Letters A-Z in lower case; bytes outside words become blanks.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Words of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_FOLD).split()


class Search:
    """Wu-Manber tables for strings that each start and end with a blank."""

    def __init__(self, strings):
        by_length = defaultdict(list)
        for s in strings:
            # short strings would shorten every jump, so they are searched apart
            by_length[min(len(s).bit_length(), 6)].append(s)
        self.tables = [self._table(group) for _, group in sorted(by_length.items())]

    @staticmethod
    def _table(strings):
        head = min(map(len, strings))
        block = min(BLOCK, head)
        jump: dict[bytes, int] = {}
        ending: dict[bytes, dict[bytes, list[bytes]]] = defaultdict(lambda: defaultdict(list))
        for s in strings:
            for end in range(block, head + 1):
                part = s[end - block:end]
                jump[part] = min(head - end, jump.get(part, head))
            ending[s[head - block:head]][s[:head]].append(s)
        return head, block, jump, {k: dict(v) for k, v in ending.items()}

    def find(self, text: bytes):
        """All (start, string) found in `text`."""
        for head, block, jump, ending in self.tables:
            end, n, far = head, len(text), head - block + 1
            get = jump.get
            while end <= n:
                part = text[end - block:end]
                step = get(part, far)
                if step:
                    end += step
                    continue
                start = end - head
                for s in ending[part].get(text[start:end], ()):
                    if text.startswith(s, start):
                        yield start, s
                end += 1


def benchmark_windows(benchmark: DataFrame, width: int, id_column: str, text_column: str) -> DataFrame:
    """(window, item) for every window of `width` words; an item with fewer words is one window."""
    def run(batches):
        for batch in batches:
            out = set()
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text.encode())
                out.update((b" %s " % b" ".join(words[k:k + width]), item) for k in range(max(1, len(words) - width + 1)) if words)
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in out], pa.binary()), pa.array([i for _, i in out], pa.string())],
                                             ["window", "item"])
    return (benchmark.select(F.col(id_column).cast("string").alias("item"), F.col(text_column).cast("string").alias("text"))
            .where("text is not null").mapInArrow(run, "window binary, item string").distinct())


def _hits(search):
    """Per document with matches: word numbers hit and items found."""
    def run(batches):
        strings, items = search.value
        tables = Search(strings)
        for batch in batches:
            out = []
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_buffer().to_pybytes() if text.is_valid and len(text.as_buffer()) else b"")
                joined = b" %s " % b" ".join(words)
                hit: set[int] = set()
                found: set[str] = set()
                starts = None
                for at, s in tables.find(joined):
                    if starts is None:
                        starts = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
                    first = bisect_right(starts, at) - 1
                    hit.update(range(first, first + s.count(b" ") - 1))
                    found.update(x for x in items[s] if x is not None)
                out.append((i, len(words), sorted(hit), sorted(found)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string())))]
                if out else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()))],
                ["doc_id", "n_words", "hit", "items"])
    return run


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = 10, id_column: str = "doc_id",
                        text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Words of each document that lie in a window of `width` benchmark words.

    Returns doc_id, n_words, n_hit, n_items, items (ids as sorted strings) and contaminated for every row with
    an id. Null texts have no words; benchmark rows without words match nothing, and those without an id count as
    hits but are not listed. Rows of `docs` that share an id each get a row. Other columns are not read.

    Windows beyond GROUP_BYTES are searched for in groups, one scan of the documents each."""
    spark = docs.sparkSession
    ship_package(spark)
    windows = stored(benchmark_windows(benchmark, width, item_column, item_text_column), "windows")
    size = windows.agg(F.sum(F.length("window") + 64)).first()[0] or 0
    groups = max(1, -(-size // GROUP_BYTES))
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")).where("doc_id is not null")
    if groups > 1:
        # rows are told apart by a stored number, as ids may repeat
        numbered = stored(source.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
        source = numbered.select(F.col("row").alias("doc_id"), "text")
    parts = []
    for g in range(groups):
        items = defaultdict(list)
        for w, item in windows.where(F.pmod(F.hash("window"), F.lit(groups)) == g).toLocalIterator():
            items[bytes(w)].append(item)
        search = spark.sparkContext.broadcast((list(items), dict(items)))
        part = source.mapInArrow(_hits(search), "doc_id long, n_words long, hit array<long>, items array<string>")
        if groups > 1:
            # one group's tables at a time are in memory; after the first, only rows with hits are needed
            part = stored(part.where((F.size("hit") > 0) | F.lit(g == 0)), "benchmark-hits")
            search.destroy()
        parts.append(part)
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    if groups > 1:
        found = found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.array_distinct(F.flatten(F.collect_list("hit"))).alias("hit"),
                                            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        found = found.withColumnRenamed("doc_id", "row").join(numbered.select("row", "doc_id"), "row")
    return found.select("doc_id", "n_words", F.size("hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        "items", (F.size("hit") > 0).alias("contaminated"))


def contamination_report(spark, base_dir: str) -> DataFrame:
    """Benchmark passages of ten words in each document, with a digest of the items found."""
    found = find_benchmark_text(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
