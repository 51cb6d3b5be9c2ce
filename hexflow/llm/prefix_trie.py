"""The trie of conversation beginnings: which turns conversations share, and what sharing saves.

Every distinct beginning of a conversation is a node.  Totals of a node's subtree are
passed up by time-forward processing: nodes come deepest first, and each sends its
totals to its parent through a priority queue.  That happens in shards, which are
neighbouring parts of the trie, so that few parents lie outside; what is left for
those goes along their paths afterwards.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from heapq import heappop, heappush
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexflow.llm.common import stored

#: Levels that a node's place in the order of the trie is taken from; deeper ones only lie less close together.
PATH_LEVELS = 64
#: Totals that a queue holds in memory.
QUEUE_LIMIT = 200_000
#: Characters of conversation ids that are hashed at a time.
CHUNK = 1 << 20

_TURN_ROWS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
                        ("path", pa.binary()), ("bytes", pa.int64()), ("ends", pa.int64())])
_TOTALS = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("n_convs", pa.int64()),
                     ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved", pa.int64()), ("outside", pa.bool_())])
_BATCH = 10_000


def _sql(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.binary(): "binary", pa.bool_(): "boolean", pa.string(): "string"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == _BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns], strict=True)


def beginnings(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """(conv_id, depth, node, parent, path, bytes, ends): one row for each beginning of each conversation.

    ``node`` is a 128-bit digest of the beginning's turns, ``parent`` that of the one
    without its last turn, ``bytes`` the length of the last text and ``ends`` 1 for the
    whole conversation.  Depth 0 is the empty beginning.  A conversation passes through
    its task turn by turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.lit(1).alias("is_turn"), "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    if ids is not None:
        none = {"turn": rows.schema["turn"].dataType, "digest": "binary", "bytes": "long"}
        rows = rows.unionByName(ids.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long"), F.lit(0).alias("is_turn"), *[F.lit(None).cast(t).alias(c) for c, t in none.items()]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chained():
            last = None
            for conv_id, is_turn, digest, size in _tuples(batches):
                if last is None or last[0] != conv_id:
                    if last is not None:
                        yield (*last, 1)
                    last = (conv_id, 0, b"", None, b"", 0)
                if is_turn:
                    yield (*last, 0)
                    _, depth, parent, _, path, _ = last
                    node = hashlib.blake2b(parent + digest, digest_size=16).digest()
                    last = (conv_id, depth + 1, node, parent, path + node[:2] if depth < PATH_LEVELS else path, size)
            if last is not None:
                yield (*last, 1)

        yield from _batches(chained(), _TURN_ROWS)

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", F.asc_nulls_first("turn"), "digest")
    return ordered.select("conv_id", "is_turn", "digest", "bytes").mapInArrow(run, _sql(_TURN_ROWS))


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``limit`` of them in memory; the others lie sorted in temporary files."""

    def __init__(self, limit: int = QUEUE_LIMIT):
        self.limit, self.heap, self.heads = limit, [], []

    def push(self, item: tuple) -> None:
        heappush(self.heap, item)
        if len(self.heap) > self.limit:
            file = TemporaryFile()
            self.heap.sort()
            for i in range(0, len(self.heap), _BATCH):
                pickle.dump(self.heap[i:i + _BATCH], file)
            file.seek(0)
            self.heap = []
            self._next(self._read(file), len(self.heads))

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield from pickle.load(file)
                except EOFError:
                    return

    def _next(self, run: Iterator[tuple], number: int) -> None:
        item = next(run, None)
        if item is not None:
            heappush(self.heads, (item, number, id(run), run))

    def peek(self) -> tuple | None:
        """The smallest item, or None."""
        if self.heads and (not self.heap or self.heads[0][0] < self.heap[0]):
            return self.heads[0][0]
        return self.heap[0] if self.heap else None

    def pop(self) -> tuple:
        if self.heads and (not self.heap or self.heads[0][0] < self.heap[0]):
            item, number, _, run = heappop(self.heads)
            self._next(run, number)
            return item
        return heappop(self.heap)


def pass_up(nodes: Iterator[tuple], limit: int = QUEUE_LIMIT) -> Iterator[tuple]:
    """Subtree totals of nodes (node, parent, conv_id, depth, n_convs, ends, bytes) that come deepest first, then by ``node``.

    A node that all its conversations end at is a leaf.  Totals for a parent that isn't
    among the nodes are given out too, marked as outside.
    """
    queue = SpillingQueue(limit)

    def received(depth: int, node: bytes) -> list[int]:
        total = [0, 0, 0]
        while (head := queue.peek()) is not None and head[:2] == (-depth, node):
            total = [a + b for a, b in zip(total, queue.pop()[2:], strict=True)]
        return total

    def outside(before: tuple | None) -> Iterator[tuple]:
        while (head := queue.peek()) is not None and (before is None or head[:2] < before):
            yield (head[1], None, None, -head[0], None, *received(-head[0], head[1]), True)

    for node, parent, conv_id, depth, n_convs, ends, size in nodes:
        yield from outside((-depth, node))
        n_children, n_leaves, saved = received(depth, node)
        n_leaves += ends == n_convs
        saved += (n_convs - 1) * size
        yield node, parent, conv_id, depth, n_convs, n_children, n_leaves, saved, False
        if parent is not None:
            queue.push((1 - depth, parent, 1, n_leaves, saved))
    yield from outside(None)


def _ends_digest(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) of rows (node, conv_id).

    Very many conversations may end at one node, so sorted ranges of them are joined to
    pieces of text first; one task then hashes a node's pieces one after the other.
    """
    schema = pa.schema([("node", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])

    def join(batches):
        def pieces():
            node, held, size = None, [], 0
            for own, conv_id in _tuples(batches):
                if held and (own != node or size > CHUNK):
                    yield node, held[0], ",".join(map(str, held))
                    held, size = [], 0
                node = own
                held.append(conv_id)
                size += 20
            if held:
                yield node, held[0], ",".join(map(str, held))

        yield from _batches(pieces(), schema)

    def digest(batches):
        def digests():
            node, sha = None, None
            for own, _, ids in _tuples(batches):
                if own != node:
                    if sha is not None:
                        yield node, sha.hexdigest()
                    node, sha = own, hashlib.sha256(ids.encode())
                else:
                    sha.update(b"," + ids.encode())
            if sha is not None:
                yield node, sha.hexdigest()

        yield from _batches(digests(), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))

    joined = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(join, _sql(schema))
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations (conv_id, turn, role, text).

    (conv_id, depth) names a node: the smallest conversation that begins so, and the number
    of turns; ``parent_conv_id`` is null for the empty beginning, the root.  ``n_convs``
    conversations begin so; ``ends_sha256`` is the digest of the sorted ids of those that have no
    further turn.  ``n_children`` counts the next longer beginnings and ``n_leaves`` those in the
    subtree that nothing continues.  ``saved_tokens`` sums over the subtree how many bytes of text
    need not be processed again if each beginning is processed once.

    Turns come by ``turn``, null first; equal ones in a fixed order.  Null roles and texts
    count as empty, rows without a ``conv_id`` are left out.  ``ids`` may list conversations
    without any turn, which end at the root.  No conversations give no rows.
    """
    steps = stored(beginnings(turns, ids), "conversation-beginnings")
    same = {c: F.min(c).alias(c) for c in ("parent", "depth", "path", "bytes")}
    nodes = stored(steps.groupBy("node").agg(*same.values(), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                                             F.sum("ends").alias("ends")), "trie-nodes")
    shards = nodes.repartitionByRange("path", "node").sortWithinPartitions(F.desc("depth"), "node")
    totals = stored(shards.select("node", "parent", "conv_id", "depth", "n_convs", "ends", "bytes")
                    .mapInArrow(lambda b: _batches(pass_up(_tuples(b)), _TOTALS), _sql(_TOTALS)), "subtree-totals")

    # What shards have left for parents elsewhere reaches these and all nodes above them, which any of their conversations passes.
    left = totals.where("outside").groupBy("node").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved")])
    roots = left.join(nodes.select("node", "conv_id", F.col("depth").alias("at")), "node").drop("node")
    above = steps.select("conv_id", "depth", "node").join(roots, "conv_id").where("depth <= at")
    more = above.groupBy("node").agg(F.sum(F.when(F.col("depth") == F.col("at"), F.col("n_children")).otherwise(0)).alias("more_children"),
                                     F.sum("n_leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))

    def total(own: str, added: str):
        return F.col(own) + F.coalesce(added, F.lit(0))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (totals.where("NOT outside").join(more, "node", "left").join(_ends_digest(steps.where("ends = 1").select("node", "conv_id")), "node", "left")
            .join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", total("n_children", "more_children").alias("n_children"),
                    total("n_leaves", "more_leaves").alias("n_leaves"), total("saved", "more_saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
