"""A hierarchical Pitman-Yor language model, trained and applied on Spark.

Words are drawn in restaurants.  Every previous word has a restaurant of its own, and all of them
share the root as their parent: each table in a context restaurant is a customer of the root.  The
word before a text is its end sign.  Gibbs sampling seats the customers of each context given the
root, then those of the root given the contexts; predictive probabilities of the last seatings are
averaged.

Texts are handled in blocks.  A block counts its distinct (previous word, word) pairs and deals
them by previous word into buckets, so a bucket holds whole restaurants and can seat them on its
own.  The root is dealt by word into parts.  In each round the parts tell the buckets the seats of
their words in the root, and the buckets answer with the tables they opened.  A word that was
ordered once in a restaurant always has one table there, so only the other pairs move again.
Numbers travel as compressed arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.llm.texts import as_bytes, map_rows, word_hashes
from leadfunnel.session import store

#: Stands for the end of a text, which is a token too.
END = np.uint64(0xE0F)
#: Words are told apart by this many bits of their hashes.
HASH_BITS = 48
STRENGTH = 1.0
#: A bucket gets about this many training tokens, so the number of buckets grows with the corpus.
BUCKET_TOKENS = 1_500_000
#: Up to this many customers of a dish, the number of tables is drawn from its exact distribution.
EXACT_CUSTOMERS = 256


def packed(array: np.ndarray, kind: type) -> bytes:
    """The numbers as compressed bytes: first all lowest bytes, then all second ones, and so on."""
    array = np.ascontiguousarray(array, kind)
    return zstandard.compress(array.view(np.uint8).reshape(len(array), array.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def packed_sorted(array: np.ndarray) -> bytes:
    """Ascending numbers, as the steps between them."""
    return packed(np.diff(array.astype(np.uint64), prepend=np.uint64(0)), np.uint64)


def unpacked_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def joined(arrays: Iterable[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *arrays])


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the place of each value among them.

    Like ``np.unique``, in about half the memory; a value that only the call holds is freed early.
    """
    order = np.argsort(values)
    values = values[order]
    first = np.append(True, values[1:] != values[:-1])[: len(values)]
    places = np.empty(len(values), np.uint32)
    places[order] = np.cumsum(first, dtype=np.uint32) - np.uint32(1)
    return values[first], places


def columns(names: str, rows: list[tuple]) -> dict[str, list]:
    """The rows as one list per name."""
    return {name: [row[at] for row in rows] for at, name in enumerate(names.split())}


def range_cuts(hashes: np.ndarray, ranges: int) -> list[tuple[int, slice]]:
    """(range, its slice) of sorted hashes, for each non-empty one of ``ranges`` equal parts."""
    ends = (np.arange(1, ranges, dtype=np.float64) * 2.0**HASH_BITS / ranges).astype(np.uint64)
    cuts = np.concatenate(([0], np.searchsorted(hashes, ends), [len(hashes)]))
    return [(int(at), slice(cuts[at], cuts[at + 1])) for at in np.flatnonzero(np.diff(cuts))]


def text_blocks(documents: DataFrame) -> DataFrame:
    """One row per block of texts: its documents, its distinct words in order, and its tokens.

    ``words`` are sorted hashes, ``tokens`` the place of each token among the words, and
    ``trained`` is the number of tokens in texts that aren't held out.
    """

    def each(batch: pa.RecordBatch) -> dict[str, object]:
        texts = [np.append(word_hashes(text) >> np.uint64(64 - HASH_BITS), END) for text in as_bytes(batch["text"])]
        sizes = np.array([len(text) for text in texts])
        words, tokens = np.unique(np.concatenate(texts), return_inverse=True)
        held = np.array(batch["held_out"].to_pylist(), bool)
        return {
            "docs": [packed(batch["doc_id"].to_numpy(), np.int64)],
            "held": [packed(held, bool)],
            "sizes": [packed(sizes, np.int64)],
            "words": [packed_sorted(words)],
            "tokens": [packed(tokens, np.uint32)],
            "trained": [int(sizes[~held].sum())],
        }

    schema = "docs binary, held binary, sizes binary, words binary, tokens binary, trained long"
    rows = map_rows(documents.select("doc_id", "held_out", "text"), lambda: each, schema)
    return store(rows.withColumn("block", F.monotonically_increasing_id()), "text-blocks")


class Block(NamedTuple):
    """A block's words and tokens, and its distinct pairs, ordered by previous word, then word."""

    words: np.ndarray
    tokens: np.ndarray
    sizes: np.ndarray
    trained: np.ndarray  # whether each token is learned from
    context: np.ndarray  # of each pair: the place of its previous word
    word: np.ndarray
    of_token: np.ndarray  # the pair of each token


def read_block(row: dict[str, bytes]) -> Block:
    words, tokens = unpacked_sorted(row["words"]), unpacked(row["tokens"], np.uint32)
    sizes, held = unpacked(row["sizes"], np.int64), unpacked(row["held"], bool)
    # Every text ends with END, so only the first one lacks it before its first word.
    before = np.append(np.searchsorted(words, END), tokens[:-1])
    pairs, of_token = distinct(before.astype(np.int64, copy=False) * len(words) + tokens)
    return Block(words, tokens, sizes, np.repeat(~held, sizes), *np.divmod(pairs, len(words)), of_token)


def context_buckets(blocks: DataFrame, buckets: int) -> DataFrame:
    """One row per bucket of previous words: its restaurants, and which pairs each block asks for.

    ``context`` and ``n`` are the restaurant and the customers of every pair.  The pairs with more
    than one customer are repeated in ``many`` (their places) and ``dish`` (their places in
    ``dishes``, the words' hashes).  ``single`` holds the words ordered once somewhere, with the
    number of those restaurants in ``singles``.
    """

    def dealt(batch: pa.RecordBatch) -> dict[str, object]:
        rows = []
        for row in batch.to_pylist():
            block = read_block(row)
            n = np.bincount(block.of_token[block.trained], minlength=len(block.word))
            context, word = block.words[block.context], block.words[block.word]
            for bucket, own in range_cuts(context, buckets):
                rows.append((bucket, row["block"], packed_sorted(context[own]), packed(word[own], np.uint64), packed(n[own], np.uint32)))
        return columns("bucket block context word n", rows)

    def merged(table: pa.Table) -> pa.Table:
        rows = table.sort_by("block").to_pylist()
        counts = [unpacked(row["n"], np.uint32) for row in rows]
        words, word = distinct(joined((unpacked(row["word"], np.uint64) for row in rows), np.uint64))
        # A restaurant may hold many millions of pairs, so no array is kept longer than needed.
        context = distinct(joined((unpacked_sorted(row["context"]) for row in rows), np.uint64))[1]
        pairs, asked = distinct(context.astype(np.int64) * len(words) + word)
        del context, word
        n = np.bincount(asked, weights=joined(counts, np.uint32), minlength=len(pairs)).astype(np.int64)
        context, word = np.divmod(pairs, len(words))
        many = np.flatnonzero(n > 1)
        dishes, dish = np.unique(word[many], return_inverse=True)
        single, singles = np.unique(word[n == 1], return_counts=True)
        found = {
            "blocks": packed([row["block"] for row in rows], np.int64),
            "sizes": packed([len(x) for x in counts], np.int64),
            "asked": packed(np.diff(asked.astype(np.int64), prepend=0), np.int64),
            "context": packed_sorted(context),
            "n": packed(n, np.int64),
            "many": packed_sorted(many),
            "dish": packed(dish, np.uint32),
            "dishes": packed_sorted(words[dishes]),
            "single": packed_sorted(words[single]),
            "singles": packed(singles, np.int64),
        }
        columns = {name: pa.array([value], pa.binary()) for name, value in found.items()}
        often = {name: pa.array([int((n == times).sum())]) for name, times in (("once", 1), ("twice", 2))}
        return pa.table({"bucket": table["bucket"][:1]} | columns | often)

    rows = map_rows(blocks.drop("docs", "trained"), lambda: dealt, "bucket int, block long, context binary, word binary, n binary")
    names = "blocks sizes asked context n many dish dishes single singles".split()
    schema = ", ".join(["bucket int", *(f"{name} binary" for name in names), "once long", "twice long"])
    return store(rows.groupBy("bucket").applyInArrow(merged, schema), "context-buckets")


def root_parts(blocks: DataFrame, buckets: DataFrame, parts: int) -> DataFrame:
    """One row per part of the words: their counts, and which of them each bucket and block asks for.

    ``n`` is the number of training tokens of each word and ``fixed`` that of the restaurants
    where it was ordered once.  ``known``, ``once`` and ``twice`` count words: those seen in training, and
    those ordered in one and in two restaurants.
    """

    def from_blocks(batch: pa.RecordBatch) -> dict[str, object]:
        rows = []
        for row in batch.to_pylist():
            words, tokens = unpacked_sorted(row["words"]), unpacked(row["tokens"], np.uint32)
            trained = np.repeat(~unpacked(row["held"], bool), unpacked(row["sizes"], np.int64))
            n = np.bincount(tokens[trained], minlength=len(words))
            rows += [(part, "block", row["block"], packed_sorted(words[own]), packed(n[own], np.int64)) for part, own in range_cuts(words, parts)]
        return columns("part kind asker words n", rows)

    def from_buckets(batch: pa.RecordBatch) -> dict[str, object]:
        rows = []
        for row in batch.to_pylist():
            orders = np.bincount(unpacked(row["dish"], np.uint32))
            for kind, name, n in (("bucket", "dishes", orders), ("single", "single", unpacked(row["singles"], np.int64))):
                words = unpacked_sorted(row[name])
                rows += [(part, kind, row["bucket"], packed_sorted(words[own]), packed(n[own], np.int64)) for part, own in range_cuts(words, parts)]
        return columns("part kind asker words n", rows)

    def merged(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("kind", "ascending"), ("asker", "ascending")]).to_pylist()
        hashes = [unpacked_sorted(row["words"]) for row in rows]
        words, place = np.unique(joined(hashes, np.uint64), return_inverse=True)
        places = np.split(place, np.cumsum([len(x) for x in hashes])[:-1])
        found, sums = {}, {}
        for kind in ("block", "bucket", "single"):
            own = [at for at, row in enumerate(rows) if row["kind"] == kind]
            asked = joined((places[at] for at in own), np.int64)
            sums[kind] = np.bincount(asked, weights=joined((unpacked(rows[at]["n"], np.int64) for at in own), np.int64), minlength=len(words))
            found[f"{kind}_ids"] = packed([rows[at]["asker"] for at in own], np.int64)
            found[f"{kind}_sizes"] = packed([len(hashes[at]) for at in own], np.int64)
            found[f"{kind}_asked"] = packed(np.diff(asked, prepend=0), np.int64)
        found = {name: value for name, value in found.items() if not name.startswith("single")}
        found |= {"n": packed(sums["block"], np.int64), "fixed": packed(sums["single"], np.int64)}
        orders = sums["bucket"] + sums["single"]
        often = {"known": orders > 0, "once": orders == 1, "twice": orders == 2}
        return pa.table(
            {"part": table["part"][:1]}
            | {name: pa.array([value], pa.binary()) for name, value in found.items()}
            | {name: pa.array([int(value.sum())]) for name, value in often.items()}
        )

    schema = "part int, kind string, asker long, words binary, n binary"
    asks = map_rows(blocks.select("block", "words", "tokens", "held", "sizes"), lambda: from_blocks, schema)
    asks = asks.union(map_rows(buckets.select("bucket", "dish", "dishes", "single", "singles"), lambda: from_buckets, schema))
    names = "block_ids block_sizes block_asked bucket_ids bucket_sizes bucket_asked n fixed".split()
    schema = ", ".join(["part int", *(f"{name} binary" for name in names), "known long", "once long", "twice long"])
    return store(asks.groupBy("part").applyInArrow(merged, schema), "root-parts")


class TableCounts:
    """Draws how many tables the customers of a dish take, for a given discount.

    ``n`` customers take t tables with a chance in proportion to S(n, t) * pull**t, where S are
    the generalised Stirling numbers of the discount.
    """

    def __init__(self, discount: float) -> None:
        self.discount = discount
        size = EXACT_CUSTOMERS
        self.log_stirling = np.full((size + 1, size + 1), -np.inf)
        self.log_stirling[1, 1] = 0.0
        tables = np.arange(1, size + 1)
        for n in range(1, size):
            with np.errstate(divide="ignore"):
                stay = np.log(np.maximum(n - discount * tables, 0.0))
            self.log_stirling[n + 1, 1:] = np.logaddexp(self.log_stirling[n, :-1], self.log_stirling[n, 1:] + stay)

    def draw(self, n: np.ndarray, pull: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """A number of tables for each dish; 0 for a dish without customers.

        Customers beyond ``EXACT_CUSTOMERS`` follow in groups of an eighth of those seated.  A
        table that opens early makes all later customers less likely, which weakens its pull.
        """
        tables = (n > 0).astype(np.int64)
        first = np.minimum(n, EXACT_CUSTOMERS)
        early = np.log(np.maximum(pull, 1e-300)) + self.discount * np.log(np.maximum(first, 1) / np.maximum(n, 1))
        order = np.argsort(first, kind="stable")
        sizes, starts = np.unique(first[order], return_index=True)
        for size, own in zip(sizes, np.split(order, starts[1:]), strict=True):
            if size < 2:
                continue
            for rows in np.array_split(own, len(own) * int(size) // 1_000_000 + 1):
                chance = self.log_stirling[size, 1 : size + 1] + early[rows, None] * np.arange(1, size + 1)
                chance = np.cumsum(np.exp(chance - chance.max(axis=1, keepdims=True)), axis=1)
                tables[rows] = 1 + (chance < rng.random((len(rows), 1)) * chance[:, -1:]).sum(axis=1)
        seated, left = EXACT_CUSTOMERS, np.flatnonzero(n > EXACT_CUSTOMERS)
        while len(left):
            coming = np.minimum(n[left] - seated, seated // 8)
            opening = pull[left] * ((seated + coming / 2) / n[left]) ** self.discount
            tables[left] += rng.binomial(coming, opening / (opening + seated - self.discount * tables[left]))
            seated += seated // 8
            left = left[n[left] > seated]
        return tables


class Root(NamedTuple):
    """What all tasks know of the root: sums over its words, and the discounts."""

    inner: float  # discount of the context restaurants
    outer: float  # discount of the root
    words: int
    customers: float
    tables: float

    def probability(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Of words with these seats in the root; one word without any stands for all unseen ones."""
        new = (STRENGTH + self.outer * self.tables) / (self.words + 1)
        return (customers - self.outer * tables + new) / (STRENGTH + self.customers)


def seat_root(parts: DataFrame, opened: DataFrame, root: Root, turn: int, kinds: tuple[str, ...]) -> tuple[Root, DataFrame]:
    """Seat the root's customers, given the tables that the buckets have ``opened``.

    Returns the new sums, and for each asker of the given ``kinds`` the customers and tables of
    its words, in parts.
    """
    # As the root's parent gives every word the same chance, so do all its words' new tables.
    scale = np.random.default_rng([turn, 0]).gamma(STRENGTH / root.outer + root.tables)
    pull = root.outer * scale / (root.words + 1)

    def each(batch: pa.RecordBatch) -> dict[str, object]:
        law, rows = TableCounts(root.outer), []
        for row in batch.to_pylist():
            customers = unpacked(row["fixed"], np.int64)
            asked = np.cumsum(unpacked(row["bucket_asked"], np.int64))
            tables = joined((unpacked(x["tables"], np.int64) for x in sorted(row["opened"] or [], key=lambda x: x["bucket"])), np.int64)
            customers = customers + np.bincount(asked, weights=tables, minlength=len(customers)).astype(np.int64)
            tables = law.draw(customers, np.full(len(customers), pull), np.random.default_rng([turn, 1, row["part"]]))
            rows.append((row["part"], None, None, None, None, None, int(customers.sum()), int(tables.sum())))
            for kind in kinds:
                asked, ids = np.cumsum(unpacked(row[f"{kind}_asked"], np.int64)), unpacked(row[f"{kind}_ids"], np.int64)
                n = unpacked(row["n"], np.int64) if kind == "block" else np.zeros(len(customers), np.int64)
                cuts = np.cumsum(unpacked(row[f"{kind}_sizes"], np.int64))[:-1]
                for asker, own in zip(ids, np.split(asked, cuts), strict=False):
                    rows.append((row["part"], kind, int(asker), packed(customers[own], np.int64), packed(tables[own], np.int64), packed(n[own], np.int64), 0, 0))
        return columns("part kind asker customers tables n all_customers all_tables", rows)

    wanted = {f"{kind}_{name}" for kind in (*kinds, "bucket") for name in ("ids", "sizes", "asked")}
    found = opened.groupBy("part").agg(F.collect_list(F.struct("bucket", "tables")).alias("opened"))
    rows = parts.select("part", "n", "fixed", *sorted(wanted)).join(found.hint("merge"), "part", "left")
    schema = "part int, kind string, asker long, customers binary, tables binary, n binary, all_customers long, all_tables long"
    answers = store(map_rows(rows, lambda: each, schema), "root-seats")
    sums = answers.agg(F.sum("all_customers"), F.sum("all_tables")).first()
    return root._replace(customers=float(sums[0] or 0), tables=float(sums[1] or 0)), answers.drop("all_customers", "all_tables")


def answers_of(answers: DataFrame, kind: str, key: str) -> DataFrame:
    """(``key``, root): all answers to each asker of a kind."""
    own = answers.where(F.col("kind") == kind).groupBy(F.col("asker").alias(key))
    return own.agg(F.collect_list(F.struct("part", "customers", "tables", "n")).alias("root"))


def root_seats(row: dict[str, object], names: str) -> list[np.ndarray]:
    """The answers' arrays of these names, in the order of the asker's words."""
    parts = sorted(row["root"] or [], key=lambda x: x["part"])
    return [joined((unpacked(x[name], np.int64) for x in parts), np.int64) for name in names.split()]


def seat_contexts(row: dict[str, object], root: Root, law: TableCounts, seed: list[int], sweeps: int, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Seat a bucket's restaurants ``sweeps`` times, given the root.

    Returns the tables of every pair after the last sweep, and their mean over the last ``keep``.
    Given a draw of its scale, the dishes of a restaurant don't depend on each other.
    """
    context, n = unpacked_sorted(row["context"]).astype(np.int64), unpacked(row["n"], np.int64)
    many, dish = unpacked_sorted(row["many"]).astype(np.int64), unpacked(row["dish"], np.uint32)
    probability = root.probability(*root_seats(row, "customers tables"))[dish]
    rng = np.random.default_rng([*seed, row["bucket"]])
    tables = (n > 0).astype(np.int64)
    mean = np.zeros(len(n))
    for sweep in range(sweeps):
        scale = rng.gamma(STRENGTH / root.inner + np.bincount(context, weights=tables))
        tables[many] = law.draw(n[many], root.inner * scale[context[many]] * probability, rng)
        if sweep >= sweeps - keep:
            mean += tables / keep
    return tables, mean


def opened_tables(buckets: DataFrame, parts: int, answers: DataFrame | None, root: Root, turn: int, sweeps: int) -> DataFrame:
    """(part, bucket, tables): the tables of each bucket's dishes; without ``answers`` one per restaurant."""

    def each(batch: pa.RecordBatch) -> dict[str, object]:
        law, rows = TableCounts(root.inner), []
        for row in batch.to_pylist():
            dish, dishes = unpacked(row["dish"], np.uint32), unpacked_sorted(row["dishes"])
            tables = np.ones(len(dish), np.int64)
            if "root" in row:
                tables = seat_contexts(row, root, law, [turn, 2], sweeps, 1)[0][unpacked_sorted(row["many"]).astype(np.int64)]
            tables = np.bincount(dish, weights=tables, minlength=len(dishes))
            rows += [(part, row["bucket"], packed(tables[own], np.int64)) for part, own in range_cuts(dishes, parts)]
        return columns("part bucket tables", rows)

    rows = buckets.select("bucket", "dish", "dishes")
    if answers is not None:
        rows = buckets.select("bucket", "context", "n", "many", "dish", "dishes")
        rows = rows.join(answers_of(answers, "bucket", "bucket").hint("merge"), "bucket", "left")
    return store(map_rows(rows, lambda: each, "part int, bucket int, tables binary"), "opened-tables")


def discount(once: int | None, twice: int | None) -> float:
    """The usual estimate, from how many dishes were ordered once and twice."""
    return float(np.clip((once or 0) / max((once or 0) + 2 * (twice or 0), 1), 0.05, 0.95))


def score_texts(documents: DataFrame, rounds: int = 2, sweeps: int = 4, samples: int = 3) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of each whole text.

    ``documents`` has doc_id, text and held_out; the model learns from texts that are not held
    out.  Tokens are words between ASCII white space, A-Z as a-z, and an end of text.  ``score``
    is the model's log10 probability of all tokens; one extra word stands for all unseen ones.
    ``base_score`` is that of single words with 0.1 added to each count.  Null texts are empty and
    have the end token only.  Repeated rows count each time they occur.

    The root is seated ``rounds`` times.  In between and at the end, the context restaurants are
    seated ``sweeps`` times, and the last ``samples`` seatings give the probabilities.
    """
    blocks = text_blocks(documents.withColumn("held_out", F.coalesce("held_out", F.lit(False))))
    trained = blocks.agg(F.sum("trained")).first()[0] or 0
    parts = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), trained // BUCKET_TOKENS)
    buckets = context_buckets(blocks, parts)
    words = root_parts(blocks, buckets, parts)
    known, *often = words.agg(F.sum("known"), F.sum("once"), F.sum("twice")).first()
    known = known or 0
    root = Root(discount(*buckets.agg(F.sum("once"), F.sum("twice")).first()), discount(*often), known, 0.0, float(known))
    answers = None
    for turn in range(rounds):
        opened = opened_tables(buckets, parts, answers, root, turn, sweeps)
        root, answers = seat_root(words, opened, root, turn, ("bucket", "block") if turn == rounds - 1 else ("bucket",))

    def replies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        law = TableCounts(root.inner)
        for row in (batch.slice(at, 1).to_pylist()[0] for batch in batches for at in range(batch.num_rows)):
            _, tables = seat_contexts(row, root, law, [rounds, 2], sweeps, samples)
            context, n = unpacked_sorted(row["context"]).astype(np.int64), unpacked(row["n"], np.int64)
            seats = STRENGTH + np.bincount(context, weights=n)
            # A pair's probability is ``own`` and the root's probability of the word times ``rest``.
            own = ((n - root.inner * tables) / seats[context]).astype(np.float32)
            rest = ((STRENGTH + root.inner * np.bincount(context, weights=tables)) / seats).astype(np.float32)[context]
            del tables, context, n
            asked, ids = np.cumsum(unpacked(row["asked"], np.int64)), unpacked(row["blocks"], np.int64)
            cuts = np.cumsum(unpacked(row["sizes"], np.int64))[:-1]
            for block, pairs in zip(ids, np.split(asked, cuts), strict=True):
                values = [[int(block)], [row["bucket"]], [packed(own[pairs], np.float32)], [packed(rest[pairs], np.float32)]]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(values, (pa.int64(), pa.int32(), pa.binary(), pa.binary()), strict=True)], ["block", "bucket", "own", "rest"])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(at, 1).to_pylist()[0] for batch in batches for at in range(batch.num_rows)):
            block = read_block(row)
            pairs = sorted(row["pairs"], key=lambda x: x["bucket"])
            own, rest = (joined((unpacked(x[name], np.float32) for x in pairs), np.float32) for name in ("own", "rest"))
            customers, tables, n = root_seats(row, "customers tables n")
            score = np.log10(own + rest * root.probability(customers, tables)[block.word])
            base = np.log10((n + 0.1) / (trained + 0.1 * (known + 1)))
            starts = np.cumsum(block.sizes) - block.sizes
            found = {
                "doc_id": unpacked(row["docs"], np.int64),
                "held_out": unpacked(row["held"], bool),
                "n_tokens": block.sizes,
                "n_known": np.add.reduceat((n > 0).astype(np.int64)[block.tokens], starts),
                "base_score": np.add.reduceat(base[block.tokens], starts),
                "score": np.add.reduceat(score[block.of_token], starts),
            }
            yield pa.RecordBatch.from_pydict(found)

    asking = buckets.select("bucket", "blocks", "sizes", "asked", "context", "n", "many", "dish")
    asking = asking.join(answers_of(answers, "bucket", "bucket").hint("merge"), "bucket", "left")
    pairs = asking.mapInArrow(replies, "block long, bucket int, own binary, rest binary")
    # Shuffled rows are large, so a task gets few of them, however large the corpus is.
    pairs = pairs.repartition(parts, "block").groupBy("block").agg(F.collect_list(F.struct("bucket", "own", "rest")).alias("pairs"))
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    rows = blocks.drop("trained").join(pairs, "block").join(answers_of(answers, "block", "block"), "block")
    return rows.mapInArrow(scored, schema).withColumn("train_tokens", F.lit(trained).cast("long"))
