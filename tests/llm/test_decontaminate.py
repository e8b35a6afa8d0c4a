import random
import re

from traitcast.llm import decontaminate
from traitcast.llm.decontaminate import find_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def cut(t):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))


def test_hits_match_a_word_by_word_search(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = ["a", "The", "of", "naïve", "x1", "été"] + [f"w{k}" for k in range(30)]

    def text(n):
        return "".join(w + rng.choice([" ", ", ", "\n", "-"]) for w in rng.choices(vocabulary, k=n))
    items = [(str(k), text(rng.randint(8, 30))) for k in range(25)] + [("s", "w1 w2"), ("t", "Été"), ("e", ""), ("n", None), (None, text(12)), ("2", "w3 w4 w5")]
    docs = [(0, None), (1, ""), (2, "!!!"), (3, "w1-W2")]
    for i in range(4, 80):
        parts = [text(rng.randint(0, 25)) if rng.random() < .5 else rng.choice(items)[1] or "" for _ in range(rng.randint(1, 5))]
        docs.append((i, " ".join(parts)))
    docs += [(7, docs[9][1]), (7, docs[9][1]), (7, "w1-W2")]  # rows that share an id
    want = []
    for i, t in docs:
        w, hit, found = cut(t), set(), set()
        for item, b in items:
            b = cut(b)
            for k in range(max(1, len(b) - 9) if b else 0):
                window = b[k:k + 10]
                for at in range(len(w) - len(window) + 1):
                    if w[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(item)
        want.append((i, len(w), len(hit), sorted(x for x in found if x), bool(hit)))
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for size in (32 << 20, 20_000):
        monkeypatch.setattr(decontaminate, "GROUP_BYTES", size)
        got = [(r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in find_benchmark_text(frame, benchmark).collect()]
        assert sorted(got) == sorted(want)
    assert find_benchmark_text(frame.limit(0), benchmark.limit(0)).count() == 0
