"""Hard negatives for contrastive training, found through one-bit codes of rotated vectors.

After a random rotation the signs of a vector's components are a good short description of it: the
code.  What a code leaves of the vector is coded again, a few times over.  Stored with each code is
its alignment, the factor by which the code's +1 and -1 come closest to what it describes.

The product of a coded vector with an anchor is estimated by counting bits, since the anchor's
components are whole numbers of eight bits.  What the codes leave out can change that estimate by at
most the product of two lengths (Cauchy-Schwarz).  So every score has an interval that surely holds
it, and only vectors whose interval reaches into the wanted range are scored in full, in integers.

Anchors are compared with all vectors, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadfunnel.llm.texts import bound_batches, map_rows
from leadfunnel.session import store

LEVELS = 5
PLANES = 8
#: Anchors that are sent to all tasks at a time.
BLOCK = 8192
ROWS = 8192
CODED = "vec_id long, label long, vector binary, codes binary, alignments binary, rest double"
FOUND = "anchor_id long, positive_id long, vec_id long, score long"


def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(12).normal(size=(size, size)))[0]


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (rows x levels x words), their alignments, and the length of what they leave out."""
    rest = vectors @ turn
    size = rest.shape[1]
    codes = np.zeros((len(rest), LEVELS, -(-size // 64)), np.uint64)
    alignments = np.zeros((len(rest), LEVELS))
    for level in range(LEVELS):
        bits = rest >= 0
        packed = np.zeros((len(rest), codes.shape[2] * 8), np.uint8)
        packed[:, : -(-size // 8)] = np.packbits(bits, axis=1)
        codes[:, level] = packed.view(np.uint64)
        alignments[:, level] = np.abs(rest).mean(axis=1)
        rest = rest - np.where(bits, 1, -1) * alignments[:, level, None]
    return codes, alignments, np.sqrt((rest**2).sum(axis=1))


class Anchor:
    """An anchor's components as bit planes, to be multiplied with codes by counting bits."""

    def __init__(self, vector: np.ndarray, turn: np.ndarray):
        turned = vector @ turn
        self.low = turned.min()
        self.step = (turned.max() - self.low) / (2**PLANES - 1) or 1.0
        whole = np.rint((turned - self.low) / self.step)
        planes = (whole.astype(np.int64)[None, :] >> np.arange(PLANES)[:, None]) & 1
        packed = np.zeros((PLANES, -(-len(turned) // 64) * 8), np.uint8)
        packed[:, : -(-len(turned) // 8)] = np.packbits(planes.astype(np.uint8), axis=1)
        self.planes = packed.view(np.uint64)
        near = self.low + self.step * whole
        self.sum = near.sum()
        self.length = np.sqrt((turned**2).sum())
        self.off = np.sqrt(((turned - near) ** 2).sum())

    def intervals(self, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
        """Bounds that surely hold the product with each row."""
        guess = np.zeros(len(rows.ids))
        for level in range(LEVELS):
            ones = np.zeros(len(rows.ids))
            for plane, words in enumerate(self.planes):
                for word, mask in enumerate(words):
                    ones += np.bitwise_count(rows.codes[level][word] & mask) * float(2**plane)
            guess += rows.alignments[level] * (2 * (self.low * rows.set[level] + self.step * ones) - self.sum)
        slack = rows.rest * self.length + rows.length * self.off
        slack += 1e-9 * (rows.length * self.length + 1)  # rounding
        return guess - slack, guess + slack


class Rows:
    """A few thousand coded vectors as arrays."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches)
        of = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind).reshape(table.num_rows, -1)
        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.vectors = of("vector", np.int64)
        codes = of("codes", np.uint64).reshape(table.num_rows, LEVELS, -1)
        self.codes = np.ascontiguousarray(codes.transpose(1, 2, 0))
        self.set = np.bitwise_count(self.codes).sum(axis=1, dtype=np.int64)
        self.alignments = np.ascontiguousarray(of("alignments", np.float64).T)
        self.rest = table["rest"].to_numpy()
        self.length = np.sqrt((self.vectors.astype(np.float64) ** 2).sum(axis=1)) + self.rest

    def pick(self, chosen: np.ndarray) -> Rows:
        some = object.__new__(Rows)
        some.ids, some.labels, some.vectors = self.ids[chosen], self.labels[chosen], self.vectors[chosen]
        some.codes, some.set, some.alignments = self.codes[:, :, chosen], self.set[:, chosen], self.alignments[:, chosen]
        some.rest, some.length = self.rest[chosen], self.length[chosen]
        return some


Best = list[tuple[int, int]]  # (-score, vec_id), best first


def within(low: np.ndarray, high: np.ndarray, floor: float, ceiling: float, best: Best, most: int) -> np.ndarray:
    """Which rows can be among the ``most`` best with a score from ``floor`` to ``ceiling``."""
    sure = low[(low >= floor) & (high <= ceiling)]
    if len(sure) >= most:
        floor = max(floor, np.partition(sure, -most)[-most])
    if len(best) == most:
        floor = max(floor, -best[-1][0])
    return (high >= floor) & (low <= ceiling)


def merge(best: Best, scores: np.ndarray, ids: np.ndarray, most: int) -> Best:
    """``best`` with further rows, cut to the ``most`` best; ties go to the smaller id."""
    order = np.lexsort((ids, -scores))[:most]
    return sorted(best + [(-int(scores[i]), int(ids[i])) for i in order])[:most]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Rows]:
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= ROWS:
            yield Rows(held)
            held, n = [], 0
    if n:
        yield Rows(held)


def _search(coded: DataFrame, find: Callable[[Iterator[Rows]], dict[tuple[int, int | None], Best]]) -> DataFrame:
    """The best rows of each partition, as ``find`` returns them per anchor and positive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(*key, vec, -score) for key, best in find(_chunks(batches)).items() for score, vec in best]
        columns = zip(*found, strict=True) if found else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "vec_id", "score"]
        )

    return coded.mapInArrow(run, FOUND)


def _ranked(found: DataFrame, most: int) -> DataFrame:
    """The best rows over all partitions, with their rank; each task sends on at most ``most``."""
    order = F.row_number().over(
        Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    )
    return found.withColumn("rank", order).where(F.col("rank") <= most)


def code_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Whole-number vectors with their codes; rows with a missing or non-finite part are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = rows.select("vec_id", F.col("label").cast("long").alias("label"), whole.alias("vector"))
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 1

    def each() -> Callable[[pa.RecordBatch], dict[str, object]]:
        turn = rotation(size)

        def code(batch: pa.RecordBatch) -> dict[str, object]:
            lengths = np.array([len(x) for x in batch["vector"]])
            matrix = np.zeros((len(lengths), size), np.int64)
            matrix[np.arange(size) < lengths[:, None]] = batch["vector"].flatten().to_numpy()
            codes, alignments, rest = encode(matrix.astype(np.float64), turn)
            packed = {"vector": matrix, "codes": codes, "alignments": alignments}
            return {"vec_id": batch["vec_id"], "label": batch["label"], "rest": rest} | {
                name: [row.tobytes() for row in values] for name, values in packed.items()
            }

        return code

    return map_rows(rows, each, CODED)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its nearest vectors of the same label, the hardest negatives.

    ``vectors`` has vec_id, embedding and label.  Components are multiplied by ``scale`` and rounded
    down, and scores are inner products of these whole numbers.  An anchor's positives are the
    ``positives`` other vectors of its label with the highest scores.  Negatives have another label
    and score at most as high as the positive, but at least ``least_percent`` of it; the best
    ``negatives`` are returned, ranked from 1.  Equal scores go to the smaller vec_id.

    Rows with a null id or label, or a vector that is null or has a null or non-finite component,
    take no part.  Shorter vectors count as filled up with zeros.  Anchors without positives, and
    positives without negatives, have no rows.  Every vector is searched, so results are exact.
    """
    bound_batches(vectors.sparkSession)
    coded = store(code_vectors(vectors, scale), "coded-vectors")
    anchors = store(coded.where(is_anchor).select("vec_id", "label", "vector"), "anchors")
    blocks = -(-anchors.count() // BLOCK)
    found = None
    for block in range(blocks):
        some = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        mined = _mine(coded, some, positives, negatives, least_percent)
        found = mined if found is None else found.unionByName(mined)
    if found is None:
        schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return vectors.sparkSession.createDataFrame([], schema)
    return found


def _mine(coded: DataFrame, anchors: DataFrame, positives: int, negatives: int, least_percent: int) -> DataFrame:
    """:func:`hard_negatives` of one block of anchors."""
    context = coded.sparkSession.sparkContext
    block = context.broadcast([(row.vec_id, row.label, bytes(row.vector)) for row in anchors.collect()])

    def prepared() -> Iterator[tuple[int, int, np.ndarray, Anchor]]:
        turn = None
        for vec, label, data in block.value:
            vector = np.frombuffer(data, np.int64)
            turn = rotation(len(vector)) if turn is None else turn
            yield vec, label, vector, Anchor(vector.astype(np.float64), turn)

    def nearest(chunks: Iterator[Rows]) -> dict[tuple[int, int | None], Best]:
        known, best = list(prepared()), {}
        for rows in chunks:
            alike = {label: rows.pick(np.flatnonzero(rows.labels == label)) for label in np.unique(rows.labels)}
            for vec, label, vector, anchor in known:
                if label not in alike:
                    continue
                own, so_far = alike[label], best.get((vec, None), [])
                low, high = anchor.intervals(own)
                low[own.ids == vec] = high[own.ids == vec] = -np.inf
                left = np.flatnonzero(within(low, high, -np.inf, np.inf, so_far, positives) & (own.ids != vec))
                best[vec, None] = merge(so_far, own.vectors[left] @ vector, own.ids[left], positives)
        return best

    near = store(_ranked(_search(coded, nearest), positives).drop("positive_id", "rank"), "positives")
    wanted: dict[int, Best] = {}
    for row in near.collect():  # a few for each anchor of the block
        wanted.setdefault(row.anchor_id, []).append((row.score, row.vec_id))
    wanted = context.broadcast(wanted)

    def hardest(chunks: Iterator[Rows]) -> dict[tuple[int, int | None], Best]:
        known = [(anchor, wanted.value[anchor[0]]) for anchor in prepared() if anchor[0] in wanted.value]
        best: dict[tuple[int, int | None], Best] = {}
        for rows in chunks:
            for (vec, label, vector, anchor), goals in known:
                low, high = anchor.intervals(rows)
                other = rows.labels != label
                ranges = [(goal, positive, -(-least_percent * goal // 100)) for goal, positive in goals]
                low[~other] = high[~other] = -np.inf
                chosen = np.zeros(len(other), bool)
                for goal, positive, least in ranges:
                    chosen |= within(low, high, least, goal, best.get((vec, positive), []), negatives)
                left = np.flatnonzero(chosen)
                scores, ids = rows.vectors[left] @ vector, rows.ids[left]
                for goal, positive, least in ranges:
                    fits = (scores >= least) & (scores <= goal)
                    best[vec, positive] = merge(best.get((vec, positive), []), scores[fits], ids[fits], negatives)
        return best

    hard = _ranked(_search(coded, hardest), negatives)
    scored = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    found = hard.join(scored, ["anchor_id", "positive_id"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
    return store(found, "hard-negatives")
