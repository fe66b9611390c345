"""Near duplicates by a chosen-path similarity join over minwise tokens.

Each text is the set of its five-word shingles, and each distinct set is described by 64 minwise
tokens: two sets agree on a token with a probability equal to their Jaccard similarity.  A tree
sends a set down the paths that its tokens choose, so similar sets tend to meet in a node.  Nodes
with many sets branch again on further tokens; small ones are compared exhaustively.  Independent
trees are repeated until the chance that a pair never meets is negligible.

Sets that are all alike would stay together in every branch, and multiply with each level.  So
before a large node branches, its sets are compared in full with one of them, the pivot.  Sets linked
to the pivot are connected, and need to meet only the others; without others the node is done.

Comparing tokens gives clusters that hold every pair worth a closer look.  The links themselves
are decided on the full shingle sets, which are moved once per cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.llm.texts import as_bytes, map_rows, shingles, word_hashes
from leadfunnel.operators.components import connected_components
from leadfunnel.session import store

TOKENS = 64
#: Sets that agree on fewer tokens are not compared in full: 5 standard deviations below 0.75.
LEAST_AGREEING = 31
#: Sets that are compared exhaustively in one task.
NODE = 4096
MOST_LEVELS = 24


def minwise_tokens(documents: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, tokens) of each whole text; null keys for texts without words."""
    rng = np.random.default_rng(64)
    factors, offsets = rng.integers(0, 2**32, (2, TOKENS), dtype=np.uint32)
    factors |= np.uint32(1)

    def describe(text: bytes) -> tuple[int, bytes | None, bytes | None]:
        found = shingles(word_hashes(text), size)
        if not len(found):
            return 0, None, None
        least = np.full(TOKENS, 2**32 - 1, np.uint32)
        for at in range(0, len(found), 4096):
            part = (found[at : at + 4096] >> np.uint64(32)).astype(np.uint32)
            np.minimum(least, (part[:, None] * factors + offsets).min(axis=0), out=least)
        return len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), least.tobytes()

    def each(batch: pa.RecordBatch) -> dict[str, object]:
        rows = zip(*map(describe, as_bytes(batch["text"])), strict=True)
        return {"doc_id": batch["doc_id"]} | dict(zip(("n_shingles", "set_key", "tokens"), rows, strict=True))

    return map_rows(documents.select("doc_id", "text"), lambda: each, "doc_id long, n_shingles long, set_key binary, tokens binary")


def chosen_paths(
    sets: DataFrame, trees: int, link: Callable[[DataFrame], DataFrame], node: int, levels: int
) -> tuple[DataFrame, DataFrame]:
    """(node, doc_id) and (doc_id, linked_id): small nodes in which the ``sets`` (doc_id, tokens)
    meet, over all trees, and links found on the way.

    A node branches on one or two of its tokens, 4/3 on average, so that a pair with similarity
    3/4 is expected to stay together in one branch per level.  ``link`` gets (doc_id, pivot) and
    returns the linked ones.  Nodes whose sets are all linked to their pivot end there.  Where few are
    not, those few meet all the others, in parts.  Nodes that are large after the last level are cut
    into blocks, and each pair of blocks meets, so no pair is lost.
    """
    token = lambda at: F.substring("tokens", F.pmod(at, F.lit(TOKENS)) * 4 + 1, F.lit(4))
    child = lambda at: F.xxhash64(F.col("node"), at, token(at))
    one, two = F.xxhash64("node", F.lit(1)), F.xxhash64("node", F.lit(2))
    children = F.when(F.pmod(F.xxhash64("node", F.lit(3)), F.lit(3)) == 0, F.array(child(one), child(two))).otherwise(F.array(child(one)))
    tree = F.explode(F.array(*[F.lit(t) for t in range(trees)]))
    large = sets.select("doc_id", "tokens", tree.alias("tree")).select("doc_id", "tokens", F.xxhash64("tree").alias("node"))
    leaves, links = [], []
    numbered = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    for level in range(levels):
        members = store(large.select("doc_id", F.explode(F.array_distinct(children)).alias("node")), "path-nodes")
        sizes = store(members.groupBy("node").agg(F.count("*").alias("n"), F.min("doc_id").alias("pivot")).where("n > 1"), "path-sizes")
        leaves.append(members.join(sizes.where(F.col("n") <= node), "node").select("node", "doc_id"))
        big = sizes.where(F.col("n") > node)
        if big.isEmpty():
            break
        inside = store(members.join(big, "node"), "large-nodes")
        found = store(link(inside.where("doc_id != pivot").select("doc_id", "pivot").distinct()), "pivot-links")
        links.append(found)
        known = found.select("doc_id", F.col("linked_id").alias("pivot"), F.lit(False).alias("other"))
        other = F.coalesce("other", F.col("doc_id") != F.col("pivot"))
        inside = store(inside.join(known, ["doc_id", "pivot"], "left").withColumn("other", other), "compared-nodes")
        others = inside.groupBy("node").agg(F.count_if("other").alias("others")).where("others > 0")
        inside = inside.join(others, "node")
        few = F.col("others") <= node // 4
        parts = F.ceil(F.col("n") / (node // 2))
        own = F.array(F.pmod(F.xxhash64("doc_id"), parts))
        meeting = inside.where(few).select("node", "doc_id", F.explode(F.when(F.col("other"), numbered(parts)).otherwise(own)).alias("part"))
        leaves.append(meeting.select(F.xxhash64("node", "part").alias("node"), "doc_id"))
        rest = inside.where(~few)
        if level == levels - 1:
            block = F.pmod(F.xxhash64("doc_id"), parts)
            pairs = rest.select("node", "doc_id", block.alias("block"), F.explode(numbered(parts)).alias("with"))
            leaves.append(pairs.select(F.xxhash64("node", F.least("block", "with"), F.greatest("block", "with")).alias("node"), "doc_id"))
        large = rest.join(sets, "doc_id").select("doc_id", "tokens", "node")
    nodes = leaves[0]
    for more in leaves[1:]:
        nodes = nodes.unionByName(more)
    linked = sets.sparkSession.createDataFrame([], "doc_id long, linked_id long")
    for more in links:
        linked = linked.unionByName(more)
    return nodes, linked


def components(n: int, neighbours: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``n`` items, the first item of its connected component.

    ``neighbours(i, rest)`` says which of ``rest`` are linked with i.  Items that are already
    connected are never compared again.
    """
    root, rest = np.arange(n), np.arange(n)
    while len(rest):
        start, queue, rest = rest[0], [rest[0]], rest[1:]
        while queue and len(rest):
            linked = neighbours(queue.pop(), rest)
            root[rest[linked]] = start
            queue.extend(rest[linked])
            rest = rest[~linked]
    return root


def linked_in_groups(rows: DataFrame, group: str, value: str, find: Callable[[list], np.ndarray]) -> DataFrame:
    """(doc_id, linked_id): each member's first connected member, by ``find`` over a group's values."""
    schema = "doc_id long, linked_id long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        values: list = []
        out: list[tuple[int, int]] = []
        current = None

        def flush() -> None:
            if len(ids) > 1:
                root = find(values)
                out.extend((doc, ids[first]) for doc, first in zip(ids, root, strict=True) if ids[first] != doc)
            ids.clear()
            values.clear()

        def batch_out() -> pa.RecordBatch:
            columns = [pa.array(x, pa.int64()) for x in (zip(*out, strict=True) if out else ([], []))]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "linked_id"])

        for batch in batches:
            for key, doc, item in zip(*(batch[name].to_pylist() for name in (group, "doc_id", value)), strict=True):
                if key != current:
                    flush()
                    current = key
                ids.append(doc)
                values.append(item)
            if len(out) > 10_000:
                yield batch_out()
        flush()
        yield batch_out()

    ordered = rows.select(group, "doc_id", value).repartition(group).sortWithinPartitions(group, "doc_id")
    return ordered.mapInArrow(run, schema)


def alike(values: list[bytes]) -> np.ndarray:
    """Components of token rows that agree on at least LEAST_AGREEING tokens."""
    tokens = np.frombuffer(b"".join(values), np.uint32).reshape(len(values), -1)
    return components(len(tokens), lambda i, rest: (tokens[rest] == tokens[i]).sum(axis=1) >= LEAST_AGREEING)


def likely_members(rows: DataFrame, groups: DataFrame, bits: int = 1 << 26) -> DataFrame:
    """``rows`` without most of those whose doc_id is not in ``groups``, and without moving any.

    The ids are marked in a bitmap of at most ``bits`` bits (8 MB), which every task gets.  Ids that
    share a bit with a member stay, so the result still has to be joined with the groups.
    """
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(bits)) + 1
    bucket, bit = F.bitmap_bucket_number(spot).alias("_bucket"), F.bitmap_bit_position(spot)
    marks = groups.select(bucket, bit.alias("_bit")).groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    byte = F.substring("_marks", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))
    marked = F.conv(F.hex(byte), 16, 10).cast("int").bitwiseAND(F.pow(F.lit(2), F.col("_bit") % 8).cast("int")) != 0
    return rows.select("*", bucket, bit.alias("_bit")).join(F.broadcast(marks), "_bucket").where(marked).select(rows.columns)


def near_duplicates(
    documents: DataFrame, similarity: int = 75, size: int = 5, trees: int = 12, node: int = NODE, levels: int = MOST_LEVELS
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): documents connected by links between near copies.

    Two documents are linked if their sets of ``size``-word shingles have a Jaccard similarity of
    at least ``similarity`` percent.  A-Z count as a-z, and a text of fewer words is one shingle.
    ``component_id`` is the smallest doc_id reachable over links, and that document is kept.  Null
    texts and texts without words are linked with nothing.  Repeated rows of one doc_id are
    repeated in the result.  A pair of similarity 0.75 misses every tree with probability 1e-7 as long
    as no more than ``node`` distinct texts meet in a node; each further level makes that likelier.
    """
    marks = store(minwise_tokens(documents, size), "minwise-tokens")
    # Texts with equal sets are one class, which its smallest doc_id stands for.
    first = marks.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    sets = store(marks.join(first, ["set_key", "doc_id"]).select("doc_id", "set_key", "tokens").dropDuplicates(["doc_id"]), "distinct-sets")

    def comparer(texts: list[str]) -> Callable[[int, np.ndarray], np.ndarray]:
        """Says which of some texts are linked with the i-th one."""
        found = [shingles(word_hashes((text or "").encode()), size) for text in texts]
        ends = np.cumsum([len(x) for x in found])
        codes = np.unique(np.concatenate(found), return_inverse=True)[1]
        counts, starts = np.diff(ends, prepend=0), ends - np.diff(ends, prepend=0)
        mark = np.zeros(codes.max() + 1, np.int64)

        def neighbours(i: int, rest: np.ndarray) -> np.ndarray:
            own = codes[starts[i] : ends[i]]
            mark[own] = 1
            if len(rest) < 8:
                shared = np.array([mark[codes[starts[k] : ends[k]]].sum() for k in rest])
            else:
                shared = np.add.reduceat(mark[codes], starts)[rest]
            mark[own] = 0
            return 100 * shared >= similarity * (counts[i] + counts[rest] - shared)

        return neighbours

    def linked_to_first(texts: list[str]) -> np.ndarray:
        root = np.arange(len(texts))
        root[1:][comparer(texts)(0, root[1:])] = 0
        return root

    whole = documents.select("doc_id", "text")

    def link(pairs: DataFrame) -> DataFrame:
        """The (doc_id, pivot) pairs that are linked; a pivot's many partners are spread over tasks."""
        parts = F.ceil(F.col("n") / 1000)
        counts = store(pairs.groupBy("pivot").agg(F.count("*").alias("n")), "pivots")
        group = lambda part: F.xxhash64("pivot", part).alias("node")
        rows = pairs.join(counts, "pivot").select(group(F.pmod(F.xxhash64("doc_id"), parts)), "doc_id")
        pivots = counts.select("pivot", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
        rows = rows.unionByName(pivots.select(group(F.col("part")), F.col("pivot").alias("doc_id")))
        return linked_in_groups(likely_members(whole, rows).join(rows, "doc_id"), "node", "text", linked_to_first)

    nodes, pivot_links = chosen_paths(sets.select("doc_id", "tokens"), trees, link, node, levels)
    nodes = store(nodes, "path-leaves")
    clusters = connected_components(linked_in_groups(nodes.join(sets, "doc_id"), "node", "tokens", alike))
    clusters = store(clusters.toDF("doc_id", "node"), "clusters")
    large = store(clusters.groupBy("node").count().where(F.col("count") > node).select("node"), "large-clusters")
    # The texts of a cluster are compared in one task, unless it is large: then in its nodes.
    groups = clusters.join(large, "node", "left_anti").select("node", "doc_id")
    if not large.isEmpty():
        groups = groups.unionByName(nodes.join(clusters.join(large, "node", "left_semi").select("doc_id"), "doc_id").select("node", "doc_id"))

    def confirmed(texts: list[str]) -> np.ndarray:
        return components(len(texts), comparer(texts))

    texts = likely_members(whole, groups).join(groups, "doc_id")
    links = linked_in_groups(texts, "node", "text", confirmed).unionByName(pivot_links)
    links = connected_components(links).toDF("doc_id", "component_id")
    by_set = store(sets.join(links, "doc_id").select("set_key", "component_id"), "linked-sets")
    by_set = first.join(by_set, "set_key", "left").select("set_key", F.coalesce("component_id", "doc_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return marks.join(by_set, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )
