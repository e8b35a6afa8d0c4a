import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from traitcast.llm.packing import pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip_and_little_padding(spark):
    rng = random.Random(6)
    odd = ["don't", "é", "é", " ", "<|endoftext|>", "\t", "ΣΑΣ", "x" * 300, "漢字", "ä", "12,5", " b"]
    texts = [None, "", " ", "\n\n"] + ["".join(rng.choice(odd + ["the", "word", "of"]) + rng.choice([" ", "\n", "  "]) for _ in range(rng.randint(1, 900)))
                                       for _ in range(150)] + ["word " * 9000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(2)
    rows = pack_documents(docs, PATH).collect()
    tokenizer = Tokenizer.from_file(PATH)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.doc_tokens == len(tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids) + 1
    for k, t in enumerate(texts):
        joined = []
        for start, ids in sorted(pieces[k]):
            assert start == len(joined)
            joined += ids
        assert joined == tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096
    total = sum(r.length for r in rows)
    assert len(sequences) * 4096 - total < 2 * 4096
    assert pack_documents(docs.limit(0), PATH).count() == 0
