"""Vector codes against plain k-means in Python's whole numbers."""

import math

import numpy as np

from traitcast.llm.vector_codes import compress_vectors


def plain_codes(vectors, parts, entries, rounds):
    """{id: (code, error)} and the codebooks, by computing every distance."""
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for k in range(rounds + 1):
        code = {i: [min(range(len(books[p])), key=lambda e: (away(v[p], books[p][e]), e)) for p in range(parts)] for i, v in cut.items()}
        if k == rounds:
            break
        for p in range(parts):
            for e in range(len(books[p])):
                mine = [v[p] for i, v in cut.items() if code[i][p] == e]
                if mine:
                    books[p][e] = [sum(c) // len(mine) for c in zip(*mine)]
    return {i: (bytes(code[i]), sum(away(v[p], books[p][code[i][p]]) for p in range(parts))) for i, v in cut.items()}, books


def test_codes_equal_plain_k_means(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 12))
    # coarse values make many ties
    vectors = {i: np.round(centres[i % 9] + rng.normal(scale=.4, size=12), 1 if i % 2 else 4).tolist() for i in range(-20, 700)}
    vectors |= {i: vectors[5] for i in range(700, 1000)}
    odd = [(-99, None), (-98, []), (-97, [None] * 12), (-96, [math.nan] * 12), (-95, [math.inf] + [0.] * 11), (None, [0.] * 12), (2000, [1.] * 8)]
    table = spark.createDataFrame([(i, v, i and i % 3 or None) for i, v in [*vectors.items(), *odd]],
                                  "vec_id long, vector array<double>, code int").repartition(5)
    for parts, entries, rounds in [(3, 16, 6), (4, 40, 3), (12, 1, 1)]:
        got, books = compress_vectors(table, "vec_id", "vector", parts=parts, entries=entries, rounds=rounds)
        want, want_books = plain_codes(vectors, parts, entries, rounds)
        assert books.tolist() == want_books
        assert {r.vec_id: (bytes(r.code), r.error) for r in got.collect()} == want


def test_small_tables(spark):
    table = spark.createDataFrame([(1, [1., 2., 3.], None), (1, [1., 2., 3.], "x")], "vec_id long, vector array<float>, note string")
    got, books = compress_vectors(table, "vec_id", "vector", ["note"])
    assert books.shape == (8, 2, 1) and {(r.note, r.error) for r in got.collect()} == {(None, 0), ("x", 0)}
    empty, books = compress_vectors(table.limit(0), "vec_id", "vector")
    assert empty.count() == 0 and books.size == 0
