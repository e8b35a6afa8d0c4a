"""The example index against a search of all examples, and learned scores on made-up texts."""

import random

import numpy as np

from traitcast.llm.toxicity import ExampleIndex, monotone_fit, score_toxicity, weights


def test_index_finds_the_same_neighbours_as_a_full_search():
    rng = random.Random(5)
    examples = []
    for doc in range(900):
        ids = tuple(sorted(rng.sample(range(40), rng.choice([0, 1, 2, 3, 6]))))
        examples.append((ids, tuple(rng.randint(1, 4) for _ in ids), rng.randint(0, 1), doc))
    idf = np.array([1 + rng.random() * 5 for _ in range(40)])
    index = ExampleIndex(examples, idf)

    def dense(ids, counts):
        v = np.zeros(40)
        v[list(ids)] = weights(np.array(ids, int), np.array(counts, float), idf)
        return v
    for ids, counts, toxic, doc in examples[:150] + [((3, 7), (9, 1), 0, -1), ((), (), 0, -1)]:
        for leave_out in [None] if doc < 0 else [None, toxic]:
            rest = [e for e in examples if leave_out is None or e[3] != doc]
            cos = np.array([dense(*e[:2]) @ dense(ids, counts) for e in rest])
            near = cos >= np.sort(cos)[-15] - 1e-9
            weight = 1 / (1.02 - np.minimum(cos[near], 1))
            want = (weight * np.array([e[2] for e in rest])[near]).sum() / weight.sum()
            assert abs(index.vote(ids, counts, 15, leave_out)[0] - want) < 1e-6


def test_probabilities_rise_with_the_votes():
    x, p = monotone_fit(np.array([0, 0, .2, .2, .5, .9, .9, .9]), np.array([0, 0, 1, 0, 0, 1, 1, 1]))
    assert (np.diff(x) > 0).all() and (np.diff(p) >= 0).all() and p[0] < .5 < p[-1]


def test_marked_texts_score_high_and_odd_rows_get_a_score(spark):
    rng = random.Random(7)
    plain = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(400)]
    docs, labels = [(-1, None), (-2, ""), (-3, "grobian" * 3), (-3, "x"), (None, "lost")], [(None, 1), (7, None), (7, 3), (8, 0)]
    for i in range(900):
        words = rng.choices(plain, k=rng.choice([20, 60, 400]))
        if i % 5 == 0:  # made-up insults with changing endings
            words += ["grob" + rng.choice(plain) for _ in range(5)]
        docs.append((i, " ".join(rng.sample(words, len(words)))))
        if i % 3:
            labels.append((i, int(i % 5 == 0)))
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, toxic string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = score_toxicity(table, known).collect()
    assert len(got) == len(docs) - 1 and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.doc_id >= 0 and r.doc_id % 3 == 0]
    assert sum((r.score >= .5) == (r.doc_id % 5 == 0) for r in held) >= 0.98 * len(held)
    assert all(r.evidence[0].doc_id % 5 == 0 for r in held if r.score >= .5 and r.doc_id % 5 == 0)
    # a bound on the sample changes what is learned, not which rows are scored
    assert score_toxicity(table, known, sample_rows=100).count() == len(docs) - 1
    assert {r.score for r in score_toxicity(table, known.limit(0)).collect()} == {0.0}
    assert score_toxicity(table.limit(0), known).count() == 0
