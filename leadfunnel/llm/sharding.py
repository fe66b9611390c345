"""Shards of bounded size on a consistent-hash ring.

Each shard has many points (virtual nodes) on a ring of hash values, and a row belongs to the next
point clockwise from the hash of its key.  A shard takes no more rows than its part of the whole:
when it is full, the rows left over go on clockwise to the next point whose shard has room.  So
shards are balanced by construction, while another number of shards moves only the rows near new
points and those left over.

Rows between two points are alike for this purpose, so their number is enough to decide how many go
where.  That is settled on a few thousand counts, one for each point; rows then find their shard
from their number within the arc before their point.
"""

from __future__ import annotations

import hashlib
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadfunnel.llm.texts import map_rows
from leadfunnel.operators.ranking import sequence_within
from leadfunnel.session import store

#: Ranks up to ``upto`` in an arc go to ``shard``, at slot rank + ``shift``.
PIECE = "arc long, pieces array<struct<upto: long, shard: int, shift: long>>"


def ring(shards: int, points: int) -> list[tuple[int, int]]:
    """(position, shard) of every point, clockwise; a shard's points don't depend on the others."""
    spot = lambda name: int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "big", signed=True)
    return sorted((spot(f"{shard}/{point}"), shard) for shard in range(shards) for point in range(points))


def share_out(counts: list[int], owners: list[int], shards: int, slack: float) -> list[list[tuple[int, int, int]]]:
    """For each arc, pieces (upto, shard, shift) that place its ``counts`` rows.

    ``owners`` has the shard of each arc's point.  All shards together have room for all rows and
    ``slack`` times as many more; without slack, their sizes differ by one row at most.
    """
    room = -int(-sum(counts) * (1 + slack) // 1)
    free = [(shard + 1) * room // shards - shard * room // shards for shard in range(shards)]
    used = [0] * shards
    pieces: list[list[tuple[int, int, int]]] = [[] for _ in counts]
    placed = [0] * len(counts)

    def place(arc: int, shard: int) -> int:
        """Put as much of an arc as fits into a shard; returns what is left."""
        n = min(counts[arc] - placed[arc], free[shard] - used[shard])
        if n:
            # Ranks start at 1, slots at 0.
            pieces[arc].append((placed[arc] + n, shard, used[shard] - placed[arc] - 1))
            placed[arc] += n
            used[shard] += n
        return counts[arc] - placed[arc]

    moving: deque[int] = deque()
    full = [arc for arc, shard in enumerate(owners) if place(arc, shard)]
    for arc in [*range(len(owners)), *range(len(owners))]:  # twice around meets every shard
        while moving and not place(moving[0], owners[arc]):
            moving.popleft()
        if full and full[0] == arc:
            moving.append(full.pop(0))
    return pieces


def assign_shards(rows: DataFrame, key: Column, shards: int, points: int = 128, slack: float = 0.0) -> DataFrame:
    """``rows`` with a ``shard`` from 0 and a ``slot``, which numbers the rows of a shard from 0.

    The ``key`` should tell rows apart.  Rows with equal or null keys lie at one spot of the ring and
    are told apart by all their columns, which must be sortable; they can fill several shards.
    Repeated rows are placed one by one.  ``slack`` leaves shards room beyond an equal part: with
    more of it, fewer rows move when the number of shards changes.  Columns of ``rows`` named shard
    or slot are replaced.  Rows are moved as they are, so leave out large columns and join them later.
    """
    rows = rows.drop("shard", "slot")
    places = ring(shards, points)
    positions, owners = np.array([place[0] for place in places]), [place[1] for place in places]
    columns = rows.columns
    spotted = rows.withColumn("_spot", F.xxhash64(key))
    # The first position at or after the row's own; beyond the last one the ring starts again.
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spotted.schema.fields) + ", _arc long"

    def locate(batch: pa.RecordBatch) -> dict[str, object]:
        arcs = np.searchsorted(positions, batch["_spot"].to_numpy()) % len(positions)
        return {name: batch[name] for name in batch.schema.names} | {"_arc": arcs}

    located = map_rows(spotted, lambda: locate, schema)
    numbered = store(sequence_within(located, ["_arc"], ["_spot", *columns], "_rank"), "ring-arcs")
    # One count for each point of the ring.
    counts = dict(numbered.groupBy("_arc").count().collect())
    pieces = share_out([counts.get(arc, 0) for arc in range(len(places))], owners, shards, slack)
    plan = rows.sparkSession.createDataFrame([(arc, each) for arc, each in enumerate(pieces) if each], PIECE)
    own = F.filter("pieces", lambda piece: piece["upto"] >= F.col("_rank"))[0]
    found = numbered.join(F.broadcast(plan), F.col("_arc") == F.col("arc")).select(*columns, "_rank", own.alias("_own"))
    return found.select(*columns, F.col("_own.shard").alias("shard"), (F.col("_rank") + F.col("_own.shift")).alias("slot"))
