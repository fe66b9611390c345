"""The trie of shared conversation beginnings, built by truncation peeling.

Conversations are peeled from their ends.  The deepest turn is stripped, and what is left merges
with the conversations that end there and with others that were stripped to the same turns; so each
node is met once, with all that lies below it added up.  Sorted by their turns, conversations that
become equal when stripped are neighbours.  Each task therefore peels one range of the sorted
conversations, however many of them begin alike.  Only nodes on the first and last conversation of
a range can go on in the next range; those few are handed on unfinished and peeled at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.session import store

#: Bytes that stand for a turn in a path: 16 of a digest, 4 for the length of the text.
TURN = 20
NOBODY = 2**63 - 1
#: Finished rows that a node holds until its smallest member is known; beyond, they name its key.
HELD = 10_000

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
# Unfinished nodes have a place in the order of ranges, and a row without depth names a key's node.
PEELED = f"{NODE}, parent_key binary, key binary, place long, turn binary, ends string"
ARROW = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
FIELDS = pa.schema([(name, ARROW[kind]) for name, kind in (part.split() for part in PEELED.split(", "))])


@dataclass(slots=True)
class Node:
    """A node whose members are still being merged."""

    turn: bytes
    first: int = NOBODY
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: list[str] = field(default_factory=list)
    below: list[dict] = field(default_factory=list)
    key: bytes | None = None
    sha: object = None


def strip(path: list[Node]) -> Iterator[dict]:
    """Finish the deepest node of ``path`` and merge it into the one above."""
    node = path.pop()
    size = int.from_bytes(node.turn[16:], "big")
    leaves, saved = node.leaves or 1, node.saved + (node.convs - 1) * size
    sha = node.sha or hashlib.sha256(",".join(node.ends).encode())
    row = {"conv_id": node.first, "depth": len(path), "n_convs": node.convs, "n_children": node.children}
    row |= {"n_leaves": leaves, "saved_tokens": saved, "ends_sha256": sha.hexdigest()}
    for child in node.below:
        yield child | {"parent_conv_id": node.first}
    if node.key:
        yield {"key": node.key, "conv_id": node.first}
    if not path:
        yield row
        return
    above = path[-1]
    above.convs += node.convs
    above.first = min(above.first, node.first)
    above.children += 1
    above.leaves += leaves
    above.saved += saved
    above.below.append(row)
    if len(above.below) >= HELD:
        above.key = above.key or keys(path)[-1]
        yield from name_parent(above)


def keys(path: list[Node]) -> list[bytes]:
    """A digest of the turns up to each node of ``path``."""
    so_far, found = hashlib.blake2b(digest_size=16), []
    for node in path:
        so_far.update(node.turn)
        found.append(so_far.digest())
    return found


def name_parent(node: Node) -> Iterator[dict]:
    """Let go of the rows below a node, with its key in place of its smallest member."""
    for child in node.below:
        yield child | {"parent_key": node.key}
    node.below.clear()


def unfinished(path: list[Node], place: int) -> Iterator[dict]:
    """The nodes of a path as they are, for :func:`peel_edges`."""
    for depth, (node, key) in enumerate(zip(path, keys(path), strict=True)):
        node.key = key
        yield from name_parent(node)
        row = {"conv_id": node.first, "depth": depth, "n_convs": node.convs, "n_children": node.children}
        row |= {"n_leaves": node.leaves, "saved_tokens": node.saved, "key": key, "place": place, "turn": node.turn}
        yield row | {"ends": ",".join(node.ends) or None}


def peel_range(rows: Iterator[tuple[int, int, bytes]]) -> Iterator[dict]:
    """Peel the conversations (range, conv_id, path) of one range, in the order of their paths."""
    path: list[Node] = []
    first: list[Node] = []  # nodes on the first conversation, once they are left behind
    on_first = NOBODY  # how many nodes of the path are on it still
    at = 0
    for at, conv, turns in rows:
        turns = [b"", *(turns[i : i + TURN] for i in range(0, len(turns), TURN))]
        same = 0
        while same < min(len(turns), len(path)) and path[same].turn == turns[same]:
            same += 1
        while len(path) > same:
            if len(path) <= on_first:
                first.append(path.pop())
            else:
                yield from strip(path)
        on_first = min(on_first, same or len(turns))
        path.extend(Node(turn) for turn in turns[same:])
        node = path[-1]
        node.convs += 1
        node.first = min(node.first, conv)
        node.ends.append(str(conv))
    if first:
        # Nodes that both conversations pass through are told with the last one.
        yield from unfinished([Node(node.turn) for node in path[:on_first]] + first[::-1], 2 * at)
    yield from unfinished(path, 2 * at + 1)


def peel_edges(rows: Iterator[dict]) -> Iterator[dict]:
    """Peel the unfinished nodes of all ranges, in the order of their places and depths."""
    path: list[Node] = []
    for row in rows:
        depth = row["depth"]
        if depth < len(path) and path[depth].key != row["key"]:
            while len(path) > depth:
                yield from strip(path)
        if depth == len(path):
            path.append(Node(row["turn"], key=row["key"]))
        node = path[depth]
        node.first = min(node.first, row["conv_id"])
        node.convs += row["n_convs"]
        node.children += row["n_children"]
        node.leaves += row["n_leaves"]
        node.saved += row["saved_tokens"]
        if row["ends"]:
            # The members of one node may be a large part of all conversations.
            if node.sha:
                node.sha.update(b",")
            node.sha = node.sha or hashlib.sha256()
            node.sha.update(row["ends"].encode())
    while path:
        yield from strip(path)


def _batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == 5000:
            yield pa.RecordBatch.from_pylist(held, schema=FIELDS)
            held.clear()
    yield pa.RecordBatch.from_pylist(held, schema=FIELDS)


def _peel_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for _, each in groupby(rows, lambda row: row[0]):
        yield from _batches(peel_range(each))


def _peel_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _batches(peel_edges(row for batch in batches for row in batch.to_pylist()))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning (role and text of the first turns) of the conversations.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name conversations (conv_id)
    that have no turns.  A node is told by its depth and its smallest member, ``conv_id``.  It has
    ``n_convs`` members, ``n_children`` longer beginnings by one turn, and ``n_leaves`` nodes without
    children below or at it.  ``saved_tokens`` adds up, over the node and all below, the bytes of its
    last text for every member but one.  ``ends_sha256`` is a digest of the ids of the members that
    end there.

    Turns are ordered by ``turn``, null first, and turns with equal numbers by a digest of role and
    text; repeated rows are turns of their own.  A null role or text counts as empty.  Turns without
    conv_id belong to no conversation.  Without any conversation there are no nodes.  A conversation
    is moved as one row, with 20 bytes for each turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0")).alias("code"))
    coded = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        coded = coded.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("turn")), lambda x: x["code"]), "")
    paths = coded.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.unhex(joined).alias("path"))
    paths = store(paths, "conversation-paths")

    ranges = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = paths.repartitionByRange(ranges, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    peeled = ordered.select(F.spark_partition_id().cast("long"), "conv_id", "path").mapInArrow(_peel_ranges, PEELED)
    peeled = store(peeled, "peeled-ranges")
    # At most two paths for each range.
    edges = peeled.where("place IS NOT NULL").coalesce(1).sortWithinPartitions("place", "depth")
    edges = store(edges.mapInArrow(_peel_edges, PEELED), "peeled-edges")

    done = peeled.where("place IS NULL").unionByName(edges)
    columns = [part.split()[0] for part in NODE.split(", ")]
    names = done.where("depth IS NULL").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("named"))
    nodes = done.where("depth IS NOT NULL")
    later = nodes.where("parent_key IS NOT NULL").join(names, "parent_key").withColumn("parent_conv_id", F.col("named"))
    return nodes.where("parent_key IS NULL").select(columns).unionByName(later.select(columns))
