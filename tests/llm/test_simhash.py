import random

from pyspark.sql import functions as F

from traitcast.llm import simhash
from traitcast.llm.simhash import near_links, shared_cells, simhash_classes
from traitcast.llm.components import connected_components


def components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {n: root(n) for n in nodes}


def test_links_connect_exactly_the_near_fingerprints(spark, monkeypatch):
    rng = random.Random(3)
    bits = []
    for _ in range(60):
        x = rng.getrandbits(64)
        bits.append(x)
        for _ in range(4):
            for _ in range(rng.randint(1, 3)):
                x ^= 1 << rng.randrange(64)
            bits.append(x)
    bits = list(dict.fromkeys(bits))
    rows = [(k, b - (1 << 64) if b >> 63 else b) for k, b in enumerate(bits)]
    for limit in (0, 1, 2):
        want = components(range(len(bits)), lambda a, b: bin(bits[a] ^ bits[b]).count("1") <= limit)
        for cell in (64, 1):
            monkeypatch.setattr(simhash, "PAIR_CELL", cell)
            links = near_links(spark.createDataFrame(rows, "node long, bits long"), limit)
            got = {r.node: r.component for r in connected_components(links).collect()}
            assert {n: got.get(n, n) for n in want} == want


def test_fingerprint_follows_the_definition(spark):
    from xxhash import xxh64_intdigest
    texts = [None, "", "One", "a B c", "a b C d e f g a b c", "É É É é " * 9]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, bits int")
    got = {r.doc_id: r for r in simhash_classes(docs).collect()}
    for k, t in enumerate(texts):
        w = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "").split()
        shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        h = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))
        assert got[k].fingerprint == f"{want:016x}"
    assert got[1].component_id == 0
    assert simhash_classes(docs.where(F.lit(False))).count() == 0


def test_cells_are_not_broadcast(spark):
    cells = shared_cells(spark.createDataFrame([(1, 0), (2, 1), (3, -1)], "node long, bits long"), 2)
    assert {r.node for r in cells.collect()} == {1, 2}
    assert "Broadcast" not in cells._jdf.queryExecution().executedPlan().toString()
