import random
import re
from collections import Counter

from traitcast.llm.quality import count_text, judge_documents


def by_definition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    times, repeated = Counter(windows), set()
    for k, w in enumerate(windows):
        if times[w] > 1:
            repeated.update(range(k, k + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for w in words for c in w),
            sum(x in lines[:k] for k, x in enumerate(lines)), len(repeated), len(lines))


def test_counts_follow_the_definition():
    rng = random.Random(2)
    for _ in range(300):
        words = rng.choices(["a", "é#", "<b>", " ", "c\x85d", "x" * 9, "\x1cq"][:rng.randint(1, 7)], k=rng.randint(0, 60))
        text = "".join(w + rng.choice([" ", "\n", "\t", "\r\n", "\x0b"]) for w in words)
        assert count_text(text) == by_definition(text)


def test_learned_rules_reject_junk_and_keep_prose(spark):
    rng = random.Random(4)
    rows, labels = [(-1, None), (-2, ""), (-3, "a b c " * 40)], [(-9, 0), (5, None), (None, 1)]
    for i in range(1500):
        bad = i % 4 == 0
        # made-up words; junk carries symbols on most of them
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) + ("#$" if bad and rng.random() < .7 else "") for _ in range(60)]
        rows.append((i, " ".join(words)))
        if i % 3:
            labels.append((i, 0 if bad else 1))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, quality string")
    got = {r.doc_id: r for r in judge_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()}
    assert len(got) == len(rows) and got[-1].base_failed and got[-3].base_failed and not got[-1].kept
    held = [i for i in range(1500) if i % 3 == 0]
    assert sum(got[i].kept == (i % 4 != 0) for i in held) >= 0.98 * len(held)
    unlabelled = judge_documents(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert unlabelled.where("kept = base_failed").count() == 0
