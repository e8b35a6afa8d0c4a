"""The tree of all beginnings that conversations share: what training can compute once for many of them.

Every distinct sequence of first turns is a node. The tree is built like a burst trie. All conversations that
go on from one node lie in a container; a container with too many turns bursts by the next turn, and the node
above becomes part of the trie's head. As every beginning of a conversation has a key that is a sum over its
turns, the sizes of all possible containers come from one count, and all bursts happen at once. What is left are
small containers. Each one is sorted and swept once, which gives its nodes with the totals of all that lies
below them.

A head node's totals add up from the containers and heads below it. Each of those belongs to its smallest
conversation, so the sums run along conversations and no head collects what lies under it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traitcast.llm.components import stored
from traitcast.operators.ordinal import cumulative_sum, ordinal
from traitcast.session import ship_package

#: Turns in a container that doesn't burst.
CONTAINER_TURNS = 1_000
#: Consecutive turns, or depths, of a conversation that one task orders together: 2 to this power.
BLOCK_BITS = 12
#: Ids in one piece of a node's list of ended conversations.
LISTED_IDS = 1 << 14
_NOTHING = hashlib.sha256(b"").hexdigest()
_PIECES = ["s1", "s2", "s3", "s4"]
_KEY, _PARENT = ["k1", "k2"], ["p1", "p2"]


def _node_key(depth: Column, sums: list[Column], names: list[str]) -> list[Column]:
    """128 bits that stand for the first `depth` turns."""
    return [F.xxhash64(F.lit(i), depth, *sums).alias(n) for i, n in enumerate(names)]


def _steps(turns: DataFrame) -> DataFrame:
    """One row per turn: conv_id, depth (from 1), left (turns from here on), bytes, turn_id, and the keys of the
    beginnings with and without it."""
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        role.alias("role"), F.octet_length(text).cast("long").alias("bytes"),
                        F.xxhash64(F.lit(1), role, text).alias("turn_id"), F.xxhash64(F.lit(2), role, text).alias("other_id")
                        ).where("conv_id is not null")
    order = [F.col("turn").asc_nulls_first(), "role", "turn_id", "other_id"]
    block = F.coalesce(F.shiftright("turn", BLOCK_BITS), F.lit(-(1 << 63)))
    placed = ordinal(rows, ["conv_id"], order, block, "depth").drop("turn", "role")
    a, b = F.xxhash64("turn_id", "other_id", "depth"), F.xxhash64("other_id", "depth", "turn_id")
    low = F.lit((1 << 32) - 1)
    own = [F.shiftrightunsigned(a, 32), a.bitwiseAND(low), F.shiftrightunsigned(b, 32), b.bitwiseAND(low)]
    placed = placed.select("conv_id", "depth", "bytes", "turn_id", *(c.alias(f"own_{n}") for n, c in zip(_PIECES, own)),
                           *(c.alias(n) for n, c in zip(_PIECES, own)))
    summed = cumulative_sum(placed, ["conv_id"], "depth", _PIECES, F.shiftright("depth", BLOCK_BITS))
    lengths = placed.groupBy("conv_id").agg(F.count("*").alias("turns"))
    return summed.join(lengths, "conv_id").select(
        "conv_id", "depth", (F.col("turns") - F.col("depth") + 1).alias("left"), "bytes", "turn_id",
        *_node_key(F.col("depth"), [F.col(n) for n in _PIECES], _KEY),
        *_node_key(F.col("depth") - 1, [F.col(n) - F.col(f"own_{n}") for n in _PIECES], _PARENT))


class _Node:
    __slots__ = ("bytes", "n", "conv", "leaves", "saved", "children", "ends")

    def __init__(self, size: int):
        self.bytes, self.n, self.conv, self.leaves, self.saved = size, 0, None, 0, 0
        self.children: list[list] = []
        self.ends: list[int] = []

    def add(self, n: int, conv: int) -> None:
        self.n += n
        self.conv = conv if self.conv is None else min(self.conv, conv)


def sweep_container(suffixes: list[tuple[list[int], int, list[int]]], depth: int) -> Iterator[list]:
    """Nodes of a container whose first turns stand at `depth`, from (turn ids, conv_id, bytes per turn) of its
    conversations: [conv_id, depth, parent's conv_id (None at the top), n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256]."""
    path: list[_Node] = []
    done: list[list] = []

    def close():
        node = path.pop()
        node.saved += (node.n - 1) * node.bytes
        node.leaves = node.leaves or 1
        for child in node.children:
            child[2] = node.conv
        ends = ",".join(map(str, sorted(node.ends)))
        row = [node.conv, depth + len(path), None, node.n, len(node.children), node.leaves, node.saved,
               hashlib.sha256(ends.encode()).hexdigest() if ends else _NOTHING]
        done.append(row)
        if path:
            above = path[-1]
            above.add(node.n, node.conv)
            above.leaves += node.leaves
            above.saved += node.saved
            above.children.append(row)
    before: list[int] = []
    for ids, conv, sizes in sorted(suffixes):
        shared = next((i for i, (a, b) in enumerate(zip(before, ids)) if a != b), min(len(before), len(ids)))
        while len(path) > shared:
            close()
        path.extend(_Node(size) for size in sizes[shared:])
        path[-1].add(1, conv)
        path[-1].ends.append(conv)
        before = ids
    while path:
        close()
    yield from done


_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
          "ends_sha256 string")


def _swept(batches):
    """Nodes of all containers of a task; its rows come ordered by container, conversation and depth."""
    names = ["c1", "c2", "p1", "p2", "conv_id", "depth", "turn_id", "bytes"]
    rows = (row for batch in batches for row in zip(*(batch.column(n).to_pylist() for n in names)))

    def nodes():
        for (_, _, p1, p2), members in groupby(rows, key=lambda r: r[:4]):
            suffixes, first = [], 0
            for conv, turns in groupby(members, key=lambda r: r[4]):
                turns = list(turns)
                first = turns[0][5]
                suffixes.append(([t[6] for t in turns], conv, [t[7] for t in turns]))
            for node in sweep_container(suffixes, first):
                yield (*node, p1, p2) if node[2] is None else (*node, None, None)
    found = nodes()
    while part := list(islice(found, 10_000)):
        kinds = [pa.int64()] * 7 + [pa.string()] + [pa.int64()] * 2
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part), kinds)],
                                         [*(f.split()[0] for f in _NODES.split(", ")), *_PARENT])


def _id_lists(batches):
    """Runs of ids of one node as text, from rows ordered by node and id."""
    rows = (row for batch in batches for row in zip(*(batch.column(n).to_pylist() for n in [*_KEY, "conv_id"])))
    for key, members in groupby(rows, key=lambda r: r[:2]):
        while ids := [r[2] for r in islice(members, LISTED_IDS)]:
            yield pa.RecordBatch.from_pydict({"k1": [key[0]], "k2": [key[1]], "first": [ids[0]], "ids": [",".join(map(str, ids))]})


def _digests(batches):
    rows = (row for batch in batches for row in zip(*(batch.column(n).to_pylist() for n in [*_KEY, "ids"])))
    for key, lists in groupby(rows, key=lambda r: r[:2]):
        digest = hashlib.sha256()
        for i, part in enumerate(lists):
            digest.update((b"," if i else b"") + part[2].encode())
        yield pa.RecordBatch.from_pydict({"k1": [key[0]], "k2": [key[1]], "ends_sha256": [digest.hexdigest()]})


def _ends_of_heads(ended: DataFrame) -> DataFrame:
    """(k1, k2, ends_sha256) from (k1, k2, conv_id). A digest has to read its ids in order, but gets them in long pieces."""
    lists = ended.orderBy(*_KEY, "conv_id").mapInArrow(_id_lists, "k1 long, k2 long, first long, ids string")
    return lists.repartition(*_KEY).sortWithinPartitions(*_KEY, "first").mapInArrow(_digests, "k1 long, k2 long, ends_sha256 string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """Every node of the tree of conversation beginnings, from `turns` (conv_id, turn, role, text).

    A node of depth d is a distinct sequence of first d turns (role and text); the root has depth 0 and all
    conversations. Returns conv_id (the smallest conversation that begins with it; with depth it names the node),
    depth, parent_conv_id (null for the root), n_convs, n_children, n_leaves (nodes without children in its
    subtree), saved_tokens (bytes of turns that needn't be read again, over its subtree) and ends_sha256 (digest
    of the comma-joined ids of conversations that end there). Subtrees include their top.

    Null turns come first; turns with equal numbers are ordered by role, then by a hash of the text. Null roles and
    texts are empty. Rows without conv_id are left out. `conversations` (conv_id) adds conversations without
    turns. Without any conversation there is no node."""
    ship_package(turns.sparkSession)
    steps = stored(_steps(turns), "turn-steps")
    everyone = steps.select("conv_id").distinct()
    if conversations is not None:
        everyone = everyone.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null")).distinct()
    everyone = stored(everyone, "conversations")

    zero = F.lit(0).cast("long")
    root_key = _node_key(zero, [zero] * len(_PIECES), _KEY)
    missing = F.lit(None).cast("long")
    root = everyone.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        *root_key, missing.alias("p1"), missing.alias("p2"), zero.alias("depth"), zero.alias("bytes"), "n_convs", "conv_id")
    burst = steps.groupBy(*_KEY).agg(
        F.sum("left").alias("load"), F.first("p1").alias("p1"), F.first("p2").alias("p2"), F.first("depth").alias("depth"),
        F.first("bytes").alias("bytes"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")
        ).where(F.col("load") > container_turns).drop("load")
    heads = stored(root.unionByName(burst), "trie-heads")

    # A conversation has at most container_turns turns below the heads.
    top = F.min(F.struct("depth", *_KEY, *_PARENT)).over(Window.partitionBy("conv_id"))
    contained = steps.join(heads.select(*_KEY), _KEY, "left_anti").withColumn("top", top).select(
        F.col("top.k1").alias("c1"), F.col("top.k2").alias("c2"), F.col("top.p1").alias("p1"), F.col("top.p2").alias("p2"),
        "conv_id", "depth", "turn_id", "bytes")
    nodes = stored(contained.repartition("c1", "c2").sortWithinPartitions("c1", "c2", "conv_id", "depth")
                   .mapInArrow(_swept, f"{_NODES}, p1 long, p2 long"), "tree-nodes")
    tops = nodes.where("p1 is not null")

    children = heads.where("p1 is not null").select(*_PARENT).union(tops.select(*_PARENT)).groupBy(*_PARENT).agg(
        F.count("*").alias("n_children"))
    heads = stored(heads.join(children.toDF(*_KEY, "n_children"), _KEY, "left").fillna(0, ["n_children"]), "trie-heads")
    # What each head and container adds stands with its smallest conversation; sums run up along conversations.
    added = heads.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"),
                         F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves")).union(
        tops.select("conv_id", "depth", "saved_tokens", "n_leaves")).select("*", missing.alias("k1"), missing.alias("k2"))
    at_heads = steps.join(heads.select(*_KEY), _KEY, "left_semi").select("conv_id", "depth", *_KEY).union(
        everyone.select("conv_id", zero, *root_key))
    at_heads = at_heads.join(added.select("conv_id").distinct(), "conv_id", "left_semi").select(
        "conv_id", "depth", zero.alias("saved_tokens"), zero.alias("n_leaves"), *_KEY)
    places = added.union(at_heads).groupBy("conv_id", "depth").agg(
        F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"), F.max("k1").alias("k1"),
        F.max("k2").alias("k2")).withColumn("up", -F.col("depth"))
    below = cumulative_sum(places, ["conv_id"], "up", ["saved_tokens", "n_leaves"], F.shiftright("up", BLOCK_BITS))
    below = below.where("k1 is not null").groupBy(*_KEY).agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))

    last = steps.where("left = 1").select(*_KEY, "conv_id").join(heads.select(*_KEY), _KEY, "left_semi")
    idle = everyone.join(steps.select("conv_id").distinct(), "conv_id", "left_anti").select(*root_key, "conv_id")
    names = [f.split()[0] for f in _NODES.split(", ")]
    above = heads.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    of_heads = (heads.join(below, _KEY).join(_ends_of_heads(last.union(idle)), _KEY, "left").join(above, _PARENT, "left")
                .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NOTHING))))
    of_tops = tops.drop("parent_conv_id").join(above, _PARENT)
    return nodes.where("p1 is null").select(*names).union(of_tops.select(*names)).union(of_heads.select(*names))
