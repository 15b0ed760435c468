"""Tree of the common beginnings of conversations.

Conversations are dealt into shards. A shard keeps, for every turn at every
position, the set of conversations that have it there as the bits of one
integer. The conversations below a node, met with those that have a certain next
turn, are the conversations below one of its children, so a walk down the tree
needs only intersections. Nodes of different shards are one if a digest of
their turns is the same; counts add up over shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.sources.storage import cut_lineage

SHARD_CONVERSATIONS = 2048

LOCAL = "shard int, path binary, least long, members long, ended long"
LOCAL_ARROW = pa.schema([("shard", pa.int32()), ("path", pa.binary()), ("least", pa.int64()), ("members", pa.int64()), ("ended", pa.int64())])
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_words long, ends array<long>"


class Bitmaps:
    """Conversations of a shard, in the order of their ids, and the nodes that a walk down their tree meets."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by("conv_id")
        self.ids = rows.column("conv_id").to_pylist()
        turns = rows.column("turns").combine_chunks()
        turns = turns.chunk(0) if isinstance(turns, pa.ChunkedArray) and turns.num_chunks else turns
        lengths = turns.value_lengths().to_numpy(zero_copy_only=False)
        flat = turns.flatten()
        raw = np.c_[flat.field("high").to_numpy(), flat.field("low").to_numpy()].astype("<i8").tobytes()
        self.words = flat.field("words").to_pylist()
        self.keys = [raw[k:k + 16] for k in range(0, len(raw), 16)]
        self.starts = (np.cumsum(lengths) - lengths).tolist()
        self.having: dict[tuple[int, bytes], int] = {}
        self.ending: dict[int, int] = {}
        for i, (start, length) in enumerate(zip(self.starts, lengths.tolist())):
            for k in range(length):
                place = k, self.keys[start + k]
                self.having[place] = self.having.get(place, 0) | 1 << i
            self.ending[length] = self.ending.get(length, 0) | 1 << i

    def nodes(self) -> Iterator[tuple[bytes, int, int, int, int, int]]:
        """Digest, number of the parent, depth, words of the last turn, members and ended members of every node; parents come first."""
        todo, number = [(b"", -1, 0, 0, (1 << len(self.ids)) - 1)], 0
        while todo:
            path, parent, depth, words, members = todo.pop()
            ended = members & self.ending.get(depth, 0)
            yield path, parent, depth, words, members, ended
            rest = members ^ ended
            while rest:
                at = self.starts[(rest & -rest).bit_length() - 1] + depth
                child = rest & self.having[depth, self.keys[at]]
                rest ^= child
                todo.append((blake2b(path + self.keys[at], digest_size=16).digest(), number, depth + 1, self.words[at], child))
            number += 1

    def least(self, members: int) -> int:
        return self.ids[(members & -members).bit_length() - 1]

    def listed(self, members: int) -> list[int]:
        out = []
        while members:
            out.append(self.least(members))
            members &= members - 1
        return out


def _local_nodes(key: tuple, rows: pa.Table) -> pa.Table:
    bitmaps, shard = Bitmaps(rows), key[0].as_py()
    found = [(shard, path, bitmaps.least(members), members.bit_count(), ended.bit_count()) for path, _, _, _, members, ended in bitmaps.nodes()]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), LOCAL_ARROW.types)], schema=LOCAL_ARROW)


def _summed_nodes(rows: pa.Table, known: pa.Table) -> pa.Table:
    """What the shard's conversations add to the figures of every node.

    Each node counts once among its parent's children, and as a leaf once above
    it: in the shard that holds its smallest conversation.
    """
    bitmaps = Bitmaps(rows)
    told = dict(zip(known.column("path").to_pylist(), zip(known.column("owner").to_pylist(), known.column("leaf").to_pylist())))
    nodes = list(bitmaps.nodes())
    owners = [told[n[0]] for n in nodes]
    children, leaves, saved = ([0] * len(nodes) for _ in range(3))
    for k in range(len(nodes) - 1, -1, -1):
        _, parent, _, words, members, _ = nodes[k]
        own = bitmaps.least(members) == owners[k][0]
        leaves[k] += own and owners[k][1]
        saved[k] += words * (members.bit_count() - own)
        if parent >= 0:
            children[parent] += own
            leaves[parent] += leaves[k]
            saved[parent] += saved[k]
    return pa.table({
        "conv_id": pa.array([o[0] for o in owners], pa.int64()), "depth": pa.array([n[2] for n in nodes], pa.int64()),
        "parent_conv_id": pa.array([owners[n[1]][0] if n[1] >= 0 else None for n in nodes], pa.int64()),
        "n_convs": pa.array([n[4].bit_count() for n in nodes], pa.int64()), "n_children": pa.array(map(int, children), pa.int64()),
        "n_leaves": pa.array(map(int, leaves), pa.int64()), "saved_words": pa.array(saved, pa.int64()),
        "ends": pa.array([bitmaps.listed(n[5]) for n in nodes], pa.list_(pa.int64()))})


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the tree of common beginnings, and the conversations that end at them.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` adds
    ids of conversations that may have no turns. A node is a sequence of first
    turns, compared by role and text; the root has none. It is named by
    ``conv_id``, the smallest conversation that begins with it, and its
    ``depth``. The other columns: ``parent_conv_id``, ``n_convs`` that begin with it,
    ``n_children``, ``n_leaves`` at or below it, and ``saved_words``: the words that
    need not be stored or read again if every node from here on down is kept
    once. The second table has ``conv_id`` and ``depth`` of a node and ``member``, a
    conversation with no further turns.

    Turns are in the order of ``turn``, nulls first, equal ones in a fixed order.
    A null role or text is empty. Rows without a ``conv_id`` are left out. No
    conversations have no tree, not even a root. Turns are compared by 128 bits
    of hashes; those of one conversation, without their texts, are held at once.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(role, text).alias("high"), F.xxhash64(F.lit(1), role, text).alias("low"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    whole = cut_lineage(rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    number = -(-whole.count() // SHARD_CONVERSATIONS) or 1
    shards = whole.select(F.pmod(F.xxhash64("conv_id"), F.lit(number)).cast("int").alias("shard"), "conv_id", "turns")
    local = shards.groupBy("shard").applyInArrow(_local_nodes, LOCAL)
    same = Window.partitionBy("path")
    known = local.select("shard", "path", F.min("least").over(same).alias("owner"), (F.sum("members").over(same) == F.sum("ended").over(same)).alias("leaf"))
    parts = cut_lineage(shards.groupBy("shard").cogroup(known.groupBy("shard")).applyInArrow(_summed_nodes, NODE))
    figures = ("n_convs", "n_children", "n_leaves", "saved_words")
    nodes = parts.groupBy("conv_id", "depth", "parent_conv_id").agg(*(F.sum(c).alias(c) for c in figures))
    return nodes, parts.select("conv_id", "depth", F.explode("ends").alias("member"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, sha256()
    for batch in batches:
        ids, depths, members = (batch.column(c).to_numpy() for c in range(3))
        cuts = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (depths[1:] != depths[:-1])][:len(ids)])
        done = []
        for lo, hi in zip(cuts.tolist(), [*cuts[1:].tolist(), len(ids)]):
            here = int(ids[lo]), int(depths[lo])
            if here != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = here, sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, members[lo:hi].tolist())).encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in enumerate((pa.int64(), pa.int64(), pa.string()))], ["conv_id", "depth", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids, joined by commas, of the conversations that end at each node.

    Ids are read in order and never held together, however many end at one node.
    """
    ordered = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member")
    return ordered.select("conv_id", "depth", "member").mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string")
