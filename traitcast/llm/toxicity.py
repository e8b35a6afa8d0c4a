"""Toxicity scores from the nearest labelled documents, by exact TF-IDF cosine.

The terms are beginnings of words whose presence goes with the label in labelled documents, so that endings
don't matter in any language. Every word counts for its strongest term, and all other words together for one
more, which sets a single unlucky word in a long text apart from a text full of them.

Labelled documents are indexed by term. They stand in blocks, and the index knows the largest weight of each
term in each block. A search opens blocks from the highest possible cosine downwards and stops once no other
block can hold a nearer example, so it finds the exact neighbours. They vote, near ones with more weight, and
the votes become probabilities as they came true among the examples themselves.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitcast.llm.components import hash_sample, stored
from traitcast.session import ship_package

#: Labelled documents that terms, examples and probabilities are learned from, at most.
SAMPLE_ROWS = 12_000
#: Terms kept, and the evidence (log-likelihood ratio) that each needs.
MOST_TERMS = 2_000
LEAST_EVIDENCE = 25.0
#: Number of the term that stands for all other words.
OTHER = 0
NEIGHBOURS = 15
BLOCK = 64
#: Cosines that differ by less are equal.
TIE = 1e-9
_WORD = re.compile(r"\w+")


def beginnings(word: str) -> list[str]:
    """What a word can count for: its beginnings of 3 to 12 characters, and itself with a closing blank."""
    return [word[:k] for k in range(3, min(len(word), 12) + 1)] + [word[:64] + " "]


def count_terms(text: str, terms: dict[str, int], known: dict[str, int]) -> dict[int, int]:
    """How many words of the text count for each term number. `terms` lists the strongest first."""
    counts: Counter[int] = Counter()
    for word, n in Counter(_WORD.findall(text.lower())).items():
        term = known.get(word)
        if term is None:
            if len(known) >= 200_000:
                known.clear()
            term = known[word] = min((terms[b] for b in beginnings(word) if b in terms), default=OTHER)
        counts[term] += n
    return counts


def rarity(documents: np.ndarray, total: int) -> np.ndarray:
    """Inverse document frequencies, 1 for a term in every document."""
    return np.log((1 + total) / (1 + documents)) + 1


def weights(ids: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights of one document, of length 1."""
    w = (1 + np.log(counts)) * idf[ids]
    return w / np.sqrt((w * w).sum()) if len(w) else w


class ExampleIndex:
    """Labelled documents by term, in blocks with the largest weight of each term.

    Examples with equal terms and counts are one entry that votes for all of them."""

    def __init__(self, examples: list[tuple[tuple[int, ...], tuple[int, ...], int, int]], idf: np.ndarray):
        """`examples`: term numbers, counts, toxic (0 or 1), document id."""
        groups: dict[tuple, list] = {}
        for ids, counts, toxic, doc in examples:
            g = groups.setdefault((ids, counts), [0, 0, doc])
            g[0] += 1
            g[1] += toxic
            g[2] = min(g[2], doc)
        # similar entries lie together, which keeps the blocks' bounds tight
        keys = sorted(groups, key=lambda k: (k[0][::-1], k[1]))
        self.idf = idf
        self.entry = {k: i for i, k in enumerate(keys)}
        self.size, self.toxic, self.doc = (np.array([groups[k][j] for k in keys], np.int64) for j in range(3))
        blocks = -(-len(keys) // BLOCK)
        self.most = np.zeros((len(idf), blocks))
        rows = [(np.array(k[0], np.int64), weights(np.array(k[0], np.int64), np.array(k[1], float), idf)) for k in keys]
        term = np.concatenate([r[0] for r in rows]) if rows else np.zeros(0, np.int64)
        entry = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
        weight = np.concatenate([r[1] for r in rows]) if rows else np.zeros(0)
        np.maximum.at(self.most, (term, entry // BLOCK), weight)
        order = np.lexsort((entry, term, entry // BLOCK))
        self.entry_of, self.weight = entry[order], weight[order]
        # where the postings of a term begin within a block
        self.start = np.searchsorted((entry // BLOCK * len(idf) + term)[order], np.arange(blocks * len(idf) + 1))

    def nearest(self, ids: tuple[int, ...], counts: tuple[int, ...], k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Entries and cosines of the k nearest examples, nearest first; all that tie with the last one count.

        One example of the entry `without` is left out."""
        own = np.array(ids, np.int64)
        w = weights(own, np.array(counts, float), self.idf)
        bound = w @ self.most[own]
        scores = np.zeros(len(self.size))
        at, limit, opened = np.zeros(0, np.int64), -1.0, 0
        by_bound = np.argsort(-bound, kind="stable")
        while opened < len(by_bound) and bound[by_bound[opened]] >= limit - TIE:
            # a few more blocks each time, as long as they may hold a nearer example
            now = by_bound[opened:opened + max(2, opened)]
            now = now[bound[now] >= limit - TIE]
            opened += len(now)
            for b in now:
                for t, x in zip(ids, w):
                    lo, hi = self.start[b * len(self.idf) + t], self.start[b * len(self.idf) + t + 1]
                    scores[self.entry_of[lo:hi]] += x * self.weight[lo:hi]
            new = (now[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            new = new[new < len(scores)]
            at = np.concatenate([at, new[scores[new] >= limit - TIE]])
            at = at[np.lexsort((at, -scores[at].round(9)))]
            last = np.searchsorted(np.cumsum(self.size[at] - (at == without)), k)
            if last < len(at):
                limit = scores[at[last]]
                at = at[scores[at] >= limit - TIE]
        return at, scores[at]

    def vote(self, ids: tuple[int, ...], counts: tuple[int, ...], k: int, leave_out: int | None = None
             ) -> tuple[float, np.ndarray, np.ndarray]:
        """Toxic share of the neighbours' votes, each weighted by nearness, with the entries and cosines.

        `leave_out` gives the label of one example with just these terms, which doesn't vote."""
        own = -1 if leave_out is None else self.entry[ids, counts]
        at, cos = self.nearest(ids, counts, k, own)
        size, toxic = self.size[at] - (at == own), self.toxic[at] - (at == own) * (leave_out or 0)
        near = 1 / (1.02 - np.minimum(cos, 1))
        total = (near * size).sum()
        return float((near * toxic).sum() / total) if total else 0.0, at, cos


def monotone_fit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of a rising curve through the shares of y = 1 by x (pool adjacent violators), for np.interp."""
    pools: list[list[float]] = []
    for v in np.unique(x):
        hit = x == v
        pools.append([float(v) * hit.sum(), float(y[hit].sum()), float(hit.sum())])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    # half a doubtful example on either side keeps scores off 0 and 1
    return np.array([p[0] / p[2] for p in pools]), np.array([(p[1] + 0.5) / (p[2] + 1) for p in pools])


def _counted_beginnings(batches):
    """(term, clean, toxic): documents with each beginning, summed over many documents before they are sent on."""
    seen: tuple[Counter, Counter] = Counter(), Counter()

    def rows():
        terms = list(seen[0].keys() | seen[1].keys())
        out = pa.RecordBatch.from_pydict({"term": terms, "clean": [seen[0][t] for t in terms], "toxic": [seen[1][t] for t in terms]})
        for c in seen:
            c.clear()
        return out
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            words = set(_WORD.findall((text.as_py() or "").lower()))
            seen[toxic].update({b for w in words for b in beginnings(w)})
            if len(seen[0]) + len(seen[1]) > 500_000:
                yield rows()
    yield rows()


def _evidence(clean: Column, toxic: Column, all_clean: int, all_toxic: int) -> Column:
    """Log-likelihood ratio of a term's share among toxic documents against that among clean ones."""
    def fit(hits, of, share):
        return (F.when(hits > 0, hits * F.log(share)).otherwise(0.0)
                + F.when(hits < of, (of - hits) * F.log(1 - share)).otherwise(0.0))
    both = (clean + toxic) / (all_clean + all_toxic)
    return 2 * (fit(toxic, all_toxic, toxic / all_toxic) + fit(clean, all_clean, clean / all_clean)
                - fit(toxic, all_toxic, both) - fit(clean, all_clean, both))


def _learn_terms(texts: DataFrame, evidence: float, most: int) -> list[str]:
    """The beginnings of words that tell labelled texts apart, the strongest first."""
    n = dict(texts.groupBy("toxic").count().collect())
    if len(n) < 2:
        return []
    found = (texts.select("text", "toxic").mapInArrow(_counted_beginnings, "term string, clean long, toxic long")
             .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .withColumn("evidence", _evidence(F.col("clean"), F.col("toxic"), n[0], n[1])).where(F.col("evidence") >= evidence))
    return [r["term"] for r in found.orderBy(F.desc("evidence"), "term").limit(most).select("term").collect()]


def _term_vectors(docs: DataFrame, terms: list[str]) -> DataFrame:
    """(doc_id, ids, counts) of every row: its term numbers in order, and how many words count for each."""
    numbers = {t: i + 1 for i, t in enumerate(terms)}

    def run(batches):
        known: dict[str, int] = {}
        for batch in batches:
            rows = [sorted(count_terms(t.as_py() or "", numbers, known).items()) for t in batch.column(1)]
            # a single term has the same direction however often it comes
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([[t for t, _ in r] for r in rows], pa.list_(pa.int32())),
                 pa.array([[n if len(r) > 1 else 1 for _, n in r] for r in rows], pa.list_(pa.int32()))], ["doc_id", "ids", "counts"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, counts array<int>")


def _frequencies(n_terms: int):
    """(term, documents) summed over a task's documents."""
    def run(batches):
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("ids").flatten().to_numpy(zero_copy_only=False).astype(np.int64), minlength=n_terms)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["term", "documents"])
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", neighbours: int = NEIGHBOURS, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Probability that each document is toxic, with the labelled documents that speak for it.

    Returns doc_id, score (0 to 1), evidence (up to three nearest labelled documents: doc_id, cosine) for every
    row of `docs` with an id; rows that share an id are scored one by one. Terms, examples and probabilities are
    learned from at most `sample_rows` labelled documents (label 0 or 1; of contrary labels the smaller counts),
    picked by a hash of the id; term frequencies come from all documents. Null texts are empty, and an empty text
    is as near to any example as to any other. Without labels every score is 0."""
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")).where("doc_id is not null")
    known = (labels.select(F.col(id_column).cast("long").alias("doc_id"), F.col(label_column).cast("int").alias("toxic"))
             .where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.min("toxic").alias("toxic")))
    chosen = F.broadcast(hash_sample(known, "doc_id", sample_rows))  # at most sample_rows rows of two numbers
    terms = _learn_terms(stored(docs.join(chosen, "doc_id"), "labelled-texts"), LEAST_EVIDENCE, MOST_TERMS)
    vectors = stored(_term_vectors(docs, terms), "term-vectors")

    total, frequency = vectors.count(), np.zeros(len(terms) + 1)
    for r in vectors.select("ids").mapInArrow(_frequencies(len(terms) + 1), "term int, documents long").groupBy("term").sum("documents").collect():
        frequency[r["term"]] = r["sum(documents)"]
    labelled = stored(vectors.join(chosen, "doc_id"), "examples")
    # rows that share an id could exceed the bound
    examples = [(tuple(r["ids"]), tuple(r["counts"]), r["toxic"], r["doc_id"])
                for r in labelled.orderBy(F.xxhash64("doc_id"), "doc_id", "ids", "counts").limit(sample_rows).collect()]
    if not examples:
        return vectors.select("doc_id", F.lit(0.0).alias("score"), F.array().cast("array<struct<doc_id:long,cosine:double>>").alias("evidence"))
    index = spark.sparkContext.broadcast(ExampleIndex(examples, rarity(frequency, total)))

    def own_votes(batches):
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("ids", "counts", "toxic")))
            votes = [index.value.vote(tuple(i), tuple(n), neighbours, t)[0] if (tuple(i), tuple(n)) in index.value.entry else None
                     for i, n, t in rows]
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.float64()), batch.column("toxic")], ["vote", "toxic"])
    groups = labelled.mapInArrow(own_votes, "vote double, toxic int").where("vote is not null").groupBy("vote", "toxic").count().collect()
    share, chance = monotone_fit(np.repeat([g[0] for g in groups], [g[2] for g in groups]),
                                 np.repeat([g[1] for g in groups], [g[2] for g in groups]))

    def score(batches):
        done: dict = {}
        for batch in batches:
            out = []
            for ids, counts in zip(batch.column("ids").to_pylist(), batch.column("counts").to_pylist()):
                key = tuple(ids), tuple(counts)
                if key not in done:
                    if len(done) >= 50_000:
                        done.clear()
                    vote, at, cos = index.value.vote(*key, neighbours)
                    done[key] = (float(np.interp(vote, share, chance)),
                                 [{"doc_id": int(index.value.doc[a]), "cosine": float(c)} for a, c in zip(at[:3], cos[:3])])
                out.append(done[key])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s for s, _ in out], pa.float64()),
                 pa.array([e for _, e in out], pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64())])))],
                ["doc_id", "score", "evidence"])
    return vectors.mapInArrow(score, "doc_id long, score double, evidence array<struct<doc_id:long,cosine:double>>")


def toxicity_report(spark, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is held out to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out)
    scored = score_toxicity(spark.read.parquet(f"{base_dir}/documents.parquet"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
