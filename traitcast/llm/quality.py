"""Document quality rules learned as a decision list.

Text statistics of labelled documents teach an ordered list of threshold conjunctions. Sequential covering
grows one rule at a time on two thirds of the sample, prunes it on the rest, and takes the covered rows out
before the next. The list becomes one Spark conditional expression that judges every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitcast.llm.components import hash_sample, stored
from traitcast.session import ship_package

WINDOW = 8
SYMBOLS = "#*$%&|<>"
_BLANKS = " \t\n\x0b\x0c\r"
#: Labelled documents that rules are learned from, at most.
SAMPLE_ROWS = 20_000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
#: What rules may ask about: SQL over the counts of one document.
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "line_length": "n_words / greatest(n_lines, 1)",
}


def repeated_words(words: list[str], width: int = WINDOW) -> int:
    """Words inside windows of `width` words that occur at least twice, the first occurrence included."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    number: dict[str, int] = {}
    rank = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    if len(number) == len(words):
        return 0
    # a cheap sum tells most texts apart from those that may repeat; ranks of doubled windows decide
    spread = (rank + 1) * np.int64(0x9E3779B97F4A7C1 | 1)
    spread ^= spread >> 29
    total = np.zeros(n, np.int64)
    with np.errstate(over="ignore"):
        for k in range(width):
            total = total * 1_000_003 + spread[k:k + n]
    ordered = np.sort(total)
    if not (ordered[1:] == ordered[:-1]).any():
        return 0
    size = 1
    while size < width:
        step = min(size, width - size)
        pairs = rank[:-step] * len(words) + rank[step:]
        rank = np.unique(pairs, return_inverse=True)[1]
        size += step
    again = np.flatnonzero(np.bincount(rank)[rank] > 1)
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + width, -1)
    return int((np.cumsum(edge)[:-1] > 0).sum())


def count_text(text: str) -> tuple[int, ...]:
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [x for x in text.split("\n") if x.strip(_BLANKS)]
    return (len(words), len(text) - sum(map(text.count, _BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines))


def text_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and COUNTS for every row with an id; a null text counts as empty."""
    def run(batches):
        for batch in batches:
            rows = [count_text(t or "") for t in batch.column(1).to_pylist()]
            columns = zip(*rows) if rows else [[]] * len(COUNTS)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", *COUNTS])

    ship_package(docs.sparkSession)
    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
            .where("doc_id is not null").mapInArrow(run, ", ".join(f"{c} long" for c in ["doc_id", *COUNTS])))


@dataclass(frozen=True)
class Rule:
    """Documents that meet every test (feature, above, threshold) are rejected."""

    tests: tuple[tuple[str, bool, float], ...]

    def covers(self, values: dict[str, np.ndarray]) -> np.ndarray:
        out = np.ones(len(next(iter(values.values()))), bool)
        for name, above, limit in self.tests:
            out &= values[name] > limit if above else values[name] <= limit
        return out

    def condition(self) -> Column:
        out = F.lit(True)
        for name, above, limit in self.tests:
            value = F.expr(FEATURES[name])
            out = out & (value > limit if above else value <= limit)
        return out


def _grow(values, bad, thresholds) -> list[tuple[str, bool, float]]:
    """Add the test with the best information gain until only bad rows are covered."""
    inside = np.ones(len(bad), bool)
    tests: list[tuple[str, bool, float]] = []
    while not bad[inside].all() and len(tests) < 6:
        p, n = bad[inside].sum(), inside.sum()
        best = (0.0, None, None)
        for name, limits in thresholds.items():
            column = values[name][inside]
            order = np.sort(column)
            good_bad = np.sort(column[bad[inside]])
            at, at_bad = np.searchsorted(order, limits, "right"), np.searchsorted(good_bad, limits, "right")
            for above in (False, True):
                covered, hit = (n - at, p - at_bad) if above else (at, at_bad)
                gain = hit * (np.log2((hit + 1e-9) / np.maximum(covered, 1)) - np.log2(p / n))
                k = int(np.argmax(gain))
                if gain[k] > best[0] + 1e-9:
                    best = (gain[k], (name, above, float(limits[k])), None)
        if best[1] is None:
            break
        tests.append(best[1])
        inside &= Rule((best[1],)).covers(values)
    return tests


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, least_precision: float = 0.9, most_rules: int = 12) -> list[Rule]:
    """An ordered list of rules that mark bad rows. A rule stays only if it is precise on rows it wasn't grown on."""
    rules: list[Rule] = []
    third = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    while len(rules) < most_rules:
        grow, prune = left & ~third, left & third
        if not bad[grow].any() or not bad[prune].any():
            break
        own = {k: v[grow] for k, v in values.items()}
        limits = {k: np.unique(np.quantile(v, np.linspace(0, 1, 101))) for k, v in own.items()}
        tests = _grow(own, bad[grow], limits)
        held = {k: v[prune] for k, v in values.items()}

        def worth(part):
            covered = Rule(tuple(part)).covers(held)
            hit = bad[prune][covered].sum()
            return (2 * hit - covered.sum()) / max(1, covered.sum()), hit
        while len(tests) > 1 and worth(tests[:-1]) >= worth(tests):
            tests = tests[:-1]
        covered = Rule(tuple(tests)).covers(held) if tests else np.zeros(0, bool)
        if covered.sum() < 5 or bad[prune][covered].mean() < least_precision:
            break
        rules.append(Rule(tuple(tests)))
        left &= ~rules[-1].covers(values)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression over COUNTS: false for rejected documents."""
    out = F
    for rule in rules:
        out = out.when(rule.condition(), F.lit(False))
    return out.otherwise(F.lit(True)) if rules else F.lit(True)


def judge_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    quality_column: str = "quality", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Counts and verdict per document: base_failed (under 20 words, or over 30 % repeated), and kept.

    Rules are learned from at most `sample_rows` labelled documents (quality 0 is bad), picked by a hash of the
    id. Without usable labels only the base checks decide. Null texts have no words and fail; rows that share an
    id are judged one by one; rows without an id are left out."""
    counts = stored(text_counts(docs, id_column, text_column), "counts")
    known = (labels.select(F.col(id_column).cast("long").alias("doc_id"), F.col(quality_column).alias("quality"))
             .where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality")))
    labelled = counts.join(known, "doc_id").select("quality", "doc_id", *(F.expr(f"cast({e} as double)").alias(n) for n, e in FEATURES.items()))
    sample = hash_sample(labelled, "doc_id", sample_rows).toPandas()
    rules = learn_rules({n: sample[n].to_numpy(float) for n in FEATURES}, sample["quality"].to_numpy() == 0) if len(sample) else []
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counts.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"))


def quality_report(spark, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    return judge_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/labels.parquet")).drop("n_lines")
