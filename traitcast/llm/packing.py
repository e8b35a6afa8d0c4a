"""Pack tokenised documents into training sequences of even cost.

The cost of a piece is its length plus a share of its squared length, as attention within the piece has it.
Each task packs what it reads in groups of about a million tokens: longest piece first, each to the cheapest
sequence with room for it. A piece that fits nowhere is cut, so that a group wastes less than one sequence.
"""

from __future__ import annotations

import os
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitcast.session import ship_package

GROUP_TOKENS = 1 << 20
#: Squared tokens that cost as much as one token, for a model about 4,096 wide.
SQUARES_PER_TOKEN = 4096
CACHED_WORDS = 800_000
_tokenizers: dict[str, tuple] = {}


def tokenize(texts: list[str], path: str) -> list[bytes]:
    """Token ids of every text as little-endian 32-bit numbers.

    Tokens never span a blank, so each distinct stretch between blanks is tokenised once and remembered."""
    if path not in _tokenizers:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        _tokenizers[path] = (Tokenizer.from_file(path), {})
    tokenizer, known = _tokenizers[path]
    out = []
    for text in texts:
        parts = text.replace("\n", " ").split(" ")
        try:
            out.append(b"".join([known[p] for p in parts]))
            continue
        except KeyError:
            new = list({p for p in parts if p not in known})
        if len(known) > CACHED_WORDS:
            for p in list(islice(known, CACHED_WORDS // 2)):  # the oldest
                del known[p]
            new = list({p for p in parts if p not in known})
        for p, e in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            known[p] = np.array(e.ids, "<u4").tobytes()
        out.append(b"".join([known[p] for p in parts]))
    return out


def assign(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place pieces: (piece, start within it, length, sequence, offset), all within ceil(total / capacity) sequences."""
    n = -(-sum(lengths) // capacity)
    room, cost = np.full(n, capacity), np.zeros(n)
    out = []
    for k in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        start, left = 0, lengths[k]
        while left:
            fits = room >= left
            # cut only a piece that fits nowhere, at the largest room
            s = int(np.argmin(np.where(fits, cost, np.inf))) if fits.any() else int(np.argmax(room))
            size = min(left, int(room[s]))
            out.append((k, start, size, s, capacity - int(room[s])))
            room[s] -= size
            cost[s] += size + size * size / SQUARES_PER_TOKEN
            start, left = start + size, left - size
    return out


PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document: doc_id, start, length, doc_tokens, sequence_id, offset, ids.

    A document is its tokens followed by `end_id`; a null or empty text is `end_id` alone. `ids` holds the
    piece's token ids as little-endian 32-bit numbers; sequences are to be padded to `capacity`. Rows that share
    an id are packed one by one; rows without an id are left out; other columns are not read. `tokenizer_path`
    must exist on every executor."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        from pyspark import TaskContext
        sequence = TaskContext.get().partitionId() << 36
        pool: list[tuple[int, int, bytes, int]] = []
        size = 0

        def table(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

        def packed():
            placed = assign([len(ids) // 4 for _, _, ids, _ in pool], capacity)
            for k, start, length, s, offset in placed:
                doc, before, ids, total = pool[k]
                yield doc, before + start, length, total, sequence + s, offset, ids[4 * start:4 * (start + length)]

        for batch in batches:
            for a in range(0, len(batch), 256):
                part = batch.slice(a, 256)
                full = []
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc, ids in zip(part.column(0).to_pylist(), tokenize(texts, tokenizer_path)):
                    ids += end
                    total, at = len(ids) // 4, 0
                    while total - at >= capacity:
                        full.append((doc, at, capacity, total, sequence, 0, ids[4 * at:4 * (at + capacity)]))
                        sequence, at = sequence + 1, at + capacity
                    if at < total:
                        pool.append((doc, at, ids[4 * at:], total))
                        size += total - at
                if full:
                    yield table(full)
                if size >= GROUP_TOKENS:
                    yield table(list(packed()))
                    sequence += -(-size // capacity)
                    pool, size = [], 0
        if pool:
            yield table(list(packed()))

    ship_package(docs.sparkSession)
    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
            .where("doc_id is not null")
            .mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_report(spark, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4,096 tokens, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
