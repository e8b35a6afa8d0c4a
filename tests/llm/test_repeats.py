import hashlib
import random

import numpy as np
import pytest

from traitcast.llm.byte_repeats import least_pieces, remove_repeated_bytes
from traitcast.llm.suffix_groups import suffix_array
from traitcast.llm.word_repeats import remove_repeated_words


def brute(rows, width, cut, join):
    """Remove units under windows that a document with a smaller id has too, straight from the definition."""
    first = {}
    texts = [(i, cut(t or "")) for i, t in rows]
    for i, u in texts:
        for k in range(len(u) - width + 1):
            w = tuple(u[k:k + width])
            first[w] = min(i, first.get(w, i))
    out = []
    for i, u in texts:
        gone = [False] * len(u)
        for k in range(len(u) - width + 1):
            if first[tuple(u[k:k + width])] < i:
                gone[k:k + width] = [True] * width
        kept = join([x for x, g in zip(u, gone) if not g])
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(u), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def made_up_rows(seed):
    """Invented texts with copies, shared passages, periodic stretches, odd and empty rows."""
    rng = random.Random(seed)
    words = ["a", "b", "the", "été", "naïve", "x" * 30, "of"] + [f"w{k}" for k in range(60)]
    passage = [" ".join(rng.choices(words, k=rng.randint(10, 40))) for _ in range(6)]
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "a " * 300), (4, "a a b " * 90), (5, "a " * 120 + "b"), (6, "z" * 700), (7, "z" * 49)]
    for i in range(8, 90):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 30))) if rng.random() < .6 else rng.choice(passage)
                 for _ in range(rng.randint(1, 6))]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(parts)))
    for i in range(90, 110):
        t = rng.choice(rows[8:90])[1]
        k = rng.randrange(len(t) + 1)
        rows.append((i, t[:k] + rng.choice(["", "q", "\x00"]) + t[k:]))
    rng.shuffle(rows)
    return rows


def test_suffix_array_orders_like_sorting():
    rng = random.Random(1)
    for _ in range(400):
        s = [rng.randint(1, rng.choice([1, 2, 3, 20])) for _ in range(rng.randint(0, 40))] + [0]
        assert suffix_array(s) == sorted(range(len(s)), key=lambda i: s[i:])


@pytest.mark.parametrize("split", [200, 1])
@pytest.mark.parametrize("seed", [1, 2])
def test_repeats_match_the_definition(spark, seed, split, monkeypatch):
    import traitcast.llm.repeats as repeats
    monkeypatch.setattr(repeats, "_answer_keys", _splitting(repeats._answer_keys, split))
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string").repartition(3)
    got = sorted(tuple(r)[:5] for r in remove_repeated_bytes(docs).collect())
    assert got == brute(rows, 50, lambda t: list(t.encode()), bytes)
    got = sorted(tuple(r)[:4] for r in remove_repeated_words(docs).collect())
    want = brute(rows, 13, lambda t: t.encode().split(), b" ".join)
    assert got == [(a, b, c, e) for a, b, c, _, e in want]


def _splitting(answer, limit):
    def run(table):
        import traitcast.llm.repeats as repeats
        repeats.SPLIT_KEY = limit
        return answer(table)
    return run


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(docs).count() == 0
    assert remove_repeated_words(docs).count() == 0


def test_least_pieces_take_the_first_of_equals():
    hashes = np.random.default_rng(6).integers(0, 9, 300).astype(np.uint64) << np.uint64(48)
    got = least_pieces(hashes, 35)
    assert got.tolist() == [i + int(np.argmin(hashes[i:i + 35])) for i in range(len(hashes) - 34)]
