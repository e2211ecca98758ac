"""The prefix trie of conversations: which openings they share, and how much text a shared prefix saves.

A trie of all conversations fits no single task, so conversations are cut into blocks in the order of their
ids.  Within a block each (position, turn) has a bitmap of the conversations that hold this turn there.  Going
down from the root, the bitmap of a node meets those of the turns at the next position; what they have in
common are the node's children.  Nodes of all blocks are then merged by their key, a hash of all turns so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.llm.shared import saved

#: A node as its block knows it.  `node` counts the block's nodes in depth-first order; its subtree ends before `beyond`.
LOCAL = "block long, node int, beyond int, key binary, parent binary, depth long, n_bytes long, first long, members long, ends string"
ROOT = b"root"
Turn = tuple[bytes, int]


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list[int], list[list[Turn]]]]:
    """Ids and turns of up to `size` conversations at a time, from rows sorted by conversation and turn."""
    ids: list[int] = []
    turns: list[list[Turn]] = []
    for batch in batches:
        for conversation, turn, n_bytes in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn_hash", "n_bytes"))):
            if not ids or ids[-1] != conversation:
                if len(ids) == size:
                    yield ids, turns
                    ids, turns = [], []
                ids.append(conversation)
                turns.append([])
            if turn is not None:
                turns[-1].append((turn, n_bytes))
    if ids:
        yield ids, turns


def _places(bitmap: int) -> Iterator[int]:
    """The places of a bitmap's bits, lowest first."""
    while bitmap:
        low = bitmap & -bitmap
        yield low.bit_length() - 1
        bitmap ^= low


def block_trie(ids: list[int], turns: list[list[Turn]]) -> list[list]:
    """The trie nodes of one block of conversations in depth-first order, as rows of LOCAL."""
    postings: list[dict[Turn, int]] = [{} for _ in range(max(map(len, turns)))]
    longer = [0] * (len(postings) + 1)  # by position, the conversations that have a turn there
    for k, own in enumerate(turns):
        for position, turn in enumerate(own):
            postings[position][turn] = postings[position].get(turn, 0) | 1 << k
            longer[position] |= 1 << k
    rows, above = [], []
    waiting = [((1 << len(ids)) - 1, 0, ROOT, None, 0, -1)]
    while waiting:
        members, depth, key, parent, n_bytes, parent_node = waiting.pop()
        node, first = len(rows), next(_places(members))
        ends = ",".join(str(ids[k]) for k in _places(members & ~longer[depth])) or None
        rows.append([ids[0], node, node + 1, key, parent, depth, n_bytes, ids[first], members.bit_count(), ends])
        above.append(parent_node)
        left = members & longer[depth]
        while left:
            turn = turns[next(_places(left))][depth]
            child = left & postings[depth][turn]
            left ^= child
            waiting.append((child, depth + 1, hashlib.sha256(key + turn[0]).digest()[:16], key, turn[1], node))
    for node in range(len(rows) - 1, 0, -1):
        rows[above[node]][2] = max(rows[above[node]][2], rows[node][2])
    return rows


def _local_nodes(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    columns = [column.split() for column in LOCAL.split(", ")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    for ids, turns in _blocks(batches, size):
        rows = block_trie(ids, turns)
        for start in range(0, len(rows), 50_000):
            values = zip(*rows[start : start + 50_000])
            yield pa.RecordBatch.from_arrays([pa.array(v, kinds[kind]) for v, (_, kind) in zip(values, columns)], [name for name, _ in columns])


def _subtree_sums(block: pa.Table) -> pa.Table:
    """Sums of leaves and saved tokens over each node's subtree within a block, whose nodes are in depth-first order."""
    block = block.sort_by("node")
    start, beyond = block["node"].to_numpy(), block["beyond"].to_numpy()
    sums = []
    for name in ("leaf", "saved"):
        total = np.concatenate([[0], np.cumsum(block[name].to_numpy())])
        sums.append(pa.array(total[beyond] - total[start], pa.int64()))
    return pa.table([block["key"], *sums], ["key", "leaf", "saved"])


def _end_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its lists of ended conversations, which arrive in the order of blocks."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for own, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if own != key:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = own, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["key", "ends_sha256"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_size: int = 1024) -> DataFrame:
    """One row per node of the trie over conversations, a node being a distinct sequence of first turns.

    `turns` has conv_id, turn, role and text.  A conversation's turns are ordered by `turn`, null first; equal
    ones by a hash of role and text.  Null roles and texts are empty; repeated rows are turns of their own; rows
    without conv_id are left out.  `conversations` (conv_id) adds conversations that may have no turn.  An empty
    table has no nodes.

    Returns conv_id (the smallest that starts with the node's turns), depth, parent_conv_id (null for the
    root), n_convs, n_children, n_leaves and saved_tokens (over the node's subtree: UTF-8 bytes of last turns,
    once for each conversation but the first), and ends_sha256 (of the ids that end here, ascending, joined by commas).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.unhex(F.sha2(content, 256)).alias("turn_hash"), F.octet_length(text).cast("long").alias("n_bytes"))
    if conversations is not None:
        present = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(present, allowMissingColumns=True)
    rows = saved(rows.where("conv_id is not null")).repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "turn_hash")
    local = saved(rows.mapInArrow(partial(_local_nodes, size=block_size), LOCAL))

    # The smallest member and the depth name a node as well as its key does.
    nodes = local.groupBy("key").agg(
        F.min("first").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"), F.max("n_bytes").alias("n_bytes"), F.sum("members").alias("n_convs")
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, "key", "left").fillna(0, ["n_children"]))

    # Each node counts in the one block that holds its smallest member, as do all nodes above it.
    own = nodes.select("key", F.col("conv_id").alias("first"), (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"))
    weighed = local.select("block", "node", "beyond", "key", "first").join(own, ["key", "first"], "left").fillna(0, ["leaf", "saved"])
    sums = weighed.select("block", "node", "beyond", "key", "leaf", "saved").groupBy("block").applyInArrow(_subtree_sums, "key binary, leaf long, saved long")
    sums = sums.groupBy("key").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = local.where("ends is not null").select("key", "block", "ends").repartition("key").sortWithinPartitions("key", "block")
    ends = ends.mapInArrow(_end_hashes, "key binary, ends_sha256 string")

    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(sums, "key").join(ends, "key", "left").join(parents, "parent", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
