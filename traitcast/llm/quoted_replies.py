"""Rebuild conversations from messages that quote each other.

Quoted lines start with one `>` per level. The passages of every level are normalised and hashed, and so is
what each message says itself, alone and together with what it quotes in turn. A message replies to the one whose
own words it quotes at the lowest level; where several wrote the same words, the deeper levels tell their
conversations apart. Following replies upwards gives the conversation and the message's turn in it.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitcast.llm.components import stored
from traitcast.session import ship_package

_MARKS = re.compile(r"\s*((?:>\s?)+)")
#: Lines such as "On Monday, Ann wrote:" above a quote.
_INTRODUCTION = re.compile(r".*\b(wrote|writes|schrieb|schreibt|écrit|a écrit|escribió)\b.*:\s*$", re.I)


def parse_message(text: str) -> tuple[str, list[tuple[int, str]]]:
    """A message's own text and its quoted passages as (level, passage), in order."""
    own: list[str] = []
    quoted: list[tuple[int, list[str]]] = []
    last = 0
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        level = marks[1].count(">") if marks else 0
        if level:
            if not last and own and _INTRODUCTION.match(own[-1]):
                own.pop()
            if level != last:
                quoted.append((level, []))
            quoted[-1][1].append(line[marks.end():])
        else:
            own.append(line)
        last = level
    return "\n".join(own).strip(), [(level, "\n".join(p)) for level, p in quoted]


def _plain(text: str) -> str:
    return " ".join(text.lower().split())


def passage_keys(own: str, quoted: list[tuple[int, str]]) -> list[dict]:
    """Keys of a message's own text (level 0) and of its quoted passages, in lower case and with single blanks.

    A passage has keys as a whole and for each of its lines: one for the words alone (depth 0), and one together with
    the next level, the next two and so on. A reply's passage and the message it quotes so share the keys of all
    levels that both still have."""
    from xxhash import xxh64_digest
    texts: dict[int, list[str]] = {}
    for level, passage in quoted:
        texts.setdefault(level, []).append(passage)
    below = [(level, xxh64_digest(_plain("\n".join(texts[level])).encode("utf-8", "replace"))) for level in sorted(texts)]
    out = []
    for level, passage in [(0, own), *quoted]:
        whole = _plain(passage)
        for part in {whole, *map(_plain, passage.split("\n"))} - {""}:
            key = xxh64_digest(part.encode("utf-8", "replace"))
            for depth, words in enumerate([b"", *(d for n, d in below if n > level)]):
                key = xxh64_digest(key + words) if words else key
                out.append({"hash": int.from_bytes(key, "big", signed=True), "size": len(part), "level": level, "depth": depth, "whole": part == whole})
    return out


def _parse(batches):
    key = pa.list_(pa.struct([("hash", pa.int64()), ("size", pa.int64()), ("level", pa.int64()), ("depth", pa.int64()), ("whole", pa.bool_())]))
    for batch in batches:
        own, keys = [], []
        for text in batch.column(1).to_pylist():
            body, quoted = parse_message(text or "")
            own.append(body)
            keys.append(passage_keys(body, quoted))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.string()), pa.array(keys, key)], ["message_id", "text", "keys"])


_FOUND = "message_id long, hash long, size long, level long, depth long, whole boolean, writer long, part int"


def _latest(batches):
    """Quoted keys with the last own key of the same hash above them, and a row without id for the end of the partition.

    Keys of the first hash keep a null writer where the partition has none, as an earlier partition may."""
    part, first, last, writer = TaskContext.get().partitionId(), None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, hashes, level = (batch.column(k).to_numpy() for k in (0, 1, 3))
        rows = np.arange(len(ids))
        start = np.maximum.accumulate(np.where(np.r_[True, hashes[1:] != hashes[:-1]], rows, 0))
        own = np.maximum.accumulate(np.where(level == 0, rows, -1))
        known, writers = own >= start, ids[own]
        first = hashes[0] if first is None else first
        if hashes[0] == last and writer is not None:
            carried = (start == 0) & ~known
            known, writers = known | carried, np.where(carried, writer, writers)
        last, writer = hashes[-1], writers[-1] if known[-1] else None
        kept = pa.array((level > 0) & (known | (hashes == first)))
        out = pa.Table.from_batches([batch]).append_column("writer", pa.array(writers, pa.int64(), mask=~known))
        yield from out.append_column("part", pa.array(np.full(len(ids), part, np.int32))).filter(kept).to_batches()
    if last is not None:
        end = {"message_id": None, "hash": int(last), "size": None, "level": None, "depth": None, "whole": None,
               "writer": None if writer is None else int(writer), "part": part}
        types = [pa.int64()] * 5 + [pa.bool_(), pa.int64(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(end.values(), types)], list(end))


def latest_writers(keys: DataFrame) -> DataFrame:
    """Quoted keys with `writer`, the latest earlier message with the same key of its own; keys without one are left out.

    Keys are sorted by hash and message over all partitions, so that words which very many messages share are spread
    by message; what a partition needs to know of those before it is one row each."""
    columns = ["message_id", "hash", "size", "level", "depth", "whole"]
    ordered = (keys.select(*columns).repartitionByRange("hash", "message_id")
               .sortWithinPartitions("hash", "message_id", F.col("level") == 0))
    found = stored(ordered.mapInArrow(_latest, _FOUND), "writers")
    last, before = (None, None), []
    for end in sorted(found.where("message_id is null").select("part", "hash", "writer").collect()):
        if last[1] is not None:
            before.append((end.part, *last))
        if end.writer is not None or end.hash != last[0]:
            last = (end.hash, end.writer)
    before = keys.sparkSession.createDataFrame(before, "part int, hash long, earlier long")
    found = found.where("message_id is not null")
    return (found.where("writer is not null").select(*columns, "writer")
            .union(found.where("writer is null").join(F.broadcast(before), ["part", "hash"]).select(*columns, "earlier")))


def link_quotations(messages: DataFrame, id_column: str = "message_id", text_column: str = "text") -> DataFrame:
    """conversation_id, turn, message_id, reply_to and text (without quotes) of every message.

    Ids must grow in the order of writing; of rows that share an id, the one with the smallest text counts, and
    rows without an id are left out. A passage that several earlier messages wrote belongs to the one that shares most
    of the deeper quotes, and of those to the latest. Null texts and messages that quote nothing known open a
    conversation: turn 0, conversation_id their own id."""
    ship_package(messages.sparkSession)
    source = (messages.select(F.col(id_column).cast("long").alias("message_id"), F.col(text_column).cast("string").alias("text"))
              .where("message_id is not null").groupBy("message_id").agg(F.min("text").alias("text")))
    parsed = stored(source.mapInArrow(_parse, "message_id long, text string, keys array<struct<hash: long, size: long, level: long, depth: long, whole: boolean>>"), "messages")
    keys = parsed.select("message_id", F.inline("keys"))
    # the lowest quoted level decides, there who wrote a whole passage, shares most levels and wrote most of it, then the latest
    replies = (latest_writers(keys).groupBy("message_id", "level", "depth", "writer").agg(F.max("whole").alias("whole"), F.sum("size").alias("size"))
               .groupBy("message_id").agg(F.max(F.struct(-F.col("level"), "whole", "depth", "size", "writer")).getField("writer").alias("reply_to")))
    tree = stored(parsed.select("message_id").join(replies, "message_id", "left").select(
        "message_id", "reply_to", F.coalesce("reply_to", "message_id").alias("top"), F.when(F.col("reply_to").isNull(), 0).otherwise(1).cast("long").alias("turn"),
        F.col("reply_to").isNotNull().alias("open")), "replies")
    while not tree.where("open").isEmpty():
        # every round doubles the steps taken towards the opening message; who has reached it rests
        above = tree.where("turn > 0").select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("turn").alias("more"),
                                              F.col("open").alias("further"))
        moved = tree.where("open").join(above, "top", "left").select(
            "message_id", "reply_to", F.coalesce("next", "top").alias("top"), (F.col("turn") + F.coalesce("more", F.lit(0))).alias("turn"),
            F.coalesce("further", F.lit(False)).alias("open"))
        tree = stored(tree.where("not open").union(moved), "replies")
    return tree.join(parsed, "message_id").select(F.col("top").alias("conversation_id"), "turn", "message_id", "reply_to", "text")
