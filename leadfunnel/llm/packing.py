"""Packing of tokenised documents into fixed windows by non-negative least squares.

Documents are cut at multiples of the window, so only the last piece of each is short.  The
lengths of the pieces, in ``STEPS`` steps to a window, form a histogram of fixed size.  All
combinations of up to three pieces that fill a window are enumerated, and those of any number of
equal pieces and one other; non-negative least squares finds how often to repeat each so that
together they use up the histogram.  The counts
are rounded down, and what is left over is packed greedily.  This plan is small and depends on
the histogram alone; the pieces find their place in it by their number within their length.

Pieces take whole steps, which would waste most of a window on very short ones.  So these are first
strung together, and each string is packed like one piece.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter
from functools import cache
from unicodedata import is_normalized

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one core per task

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from leadfunnel.llm.texts import as_bytes, map_rows
from leadfunnel.session import store

#: A window is measured in this many steps.
STEPS = 128
#: Pieces of up to this many steps are strung together.
SHORT = 3
WORDS_KEPT = 1_500_000
#: Signs at the end of a word are tokens of their own.
SIGNS = bytes(sign for sign in range(33, 127) if not chr(sign).isalnum())


def plain(word: str) -> bool:
    """Whether a word has only letters, which a tokenizer leaves as they are and in one piece."""
    return word.isalpha() and (word.isascii() or is_normalized("NFC", word)) and word == word.lower()


class ByteLetters(dict[int, str]):
    """How byte-level models write the bytes of each character, for ``str.translate``."""

    def __missing__(self, code: int) -> str:
        self[code] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
        return self[code]


class WordTokens(dict[bytes, bytes]):
    """Token ids of whole texts, for a tokenizer that lower-cases and splits at white space and signs.

    Maps each distinct word seen to its ids, so a worker tokenises it once; the words are
    forgotten when they are too many for its memory.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = ByteLetters()

    def __missing__(self, word: bytes) -> bytes:
        stem, text = word.rstrip(SIGNS), word.decode()
        if plain(text):  # the model alone is several times faster than the whole tokenizer
            piece = text if text.isascii() else text.translate(self.letters)
            ids = array("I", [token.id for token in self.model.tokenize(piece)]).tobytes()
        elif stem != word and plain(stem.decode()):
            ids = self[stem] + self[word[len(stem) :]]
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def encode(self, texts: list[bytes], end: int) -> list[np.ndarray]:
        """The ids of each text, followed by ``end``."""
        if len(self) > WORDS_KEPT:
            self.clear()
        last = np.uint32(end).tobytes()
        # Special tokens are written <|like this|>.  Lower-casing bytes changes ASCII letters only.
        split = ((text if b"<|" in text else text.lower()).split() for text in texts)
        return [np.frombuffer(b"".join([self[word] for word in words]) + last, np.uint32) for words in split]


@cache
def word_tokens(path: str) -> WordTokens:
    """One per worker process, which runs many tasks."""
    return WordTokens(path)


def token_pieces(documents: DataFrame, tokenizer_path: str, window: int = 4096, end: int = 2) -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids): each document's tokens and an end token, cut into pieces.

    ``ids`` holds little-endian unsigned 32-bit token ids.  Null and empty texts have the end
    token only.  The tokenizer file must be at ``tokenizer_path`` on every executor.
    """

    def each(batch: pa.RecordBatch) -> dict[str, object]:
        tokens = word_tokens(tokenizer_path).encode(as_bytes(batch["text"]), end)
        rows = [
            (doc, start, min(window, len(ids) - start), len(ids), ids[start : start + window].tobytes())
            for doc, ids in zip(batch["doc_id"].to_pylist(), tokens, strict=True)
            for start in range(0, len(ids), window)
        ]
        return dict(zip(("doc_id", "start", "length", "doc_tokens", "ids"), zip(*rows, strict=True), strict=True))

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_rows(documents.select("doc_id", "text"), lambda: each, schema)


def least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The x >= 0 for which matrix @ x is nearest to target (Lawson and Hanson's active sets)."""
    x = np.zeros(matrix.shape[1])
    active = np.zeros(len(x), bool)
    tolerance = 1e-9 * max(1.0, np.abs(target).max())
    for _ in range(3 * len(target)):
        gain = matrix.T @ (target - matrix @ x)
        gain[active] = 0
        if gain.max() <= tolerance:
            break
        active[gain.argmax()] = True
        while True:
            trial = np.zeros(len(x))
            trial[active] = np.linalg.lstsq(matrix[:, active], target, rcond=None)[0]
            falling = active & (trial <= 0)
            if not falling.any():
                break
            x += (x[falling] / np.maximum(x[falling] - trial[falling], 1e-300)).min() * (trial - x)
            active &= x > tolerance
            x[~active] = 0
        x = trial
    return x


def full_windows(size: int) -> list[Counter[int]]:
    """Lengths that fill a window of ``size`` steps: two or three pieces, or many equal ones and one other."""
    few = [(a, b, size - a - b) for a in range(0, size // 3 + 1) for b in range(max(a, 1), (size - a) // 2 + 1)]
    many = [(a,) * n + (size - a * n,) for a in range(1, size // 3 + 1) for n in range(3, size // a + 1)]
    found = [Counter(k for k in lengths if k) for lengths in few + many]
    return list({tuple(sorted(lengths.items())): lengths for lengths in found}.values())


def packing_plan(counts: dict[int, int], size: int) -> list[tuple[Counter[int], int]]:
    """(lengths, repeats): windows of ``size`` steps that use up ``counts`` pieces of each length."""
    left = Counter(counts)
    plan: list[tuple[Counter[int], int]] = [(Counter([size]), left.pop(size))] if left[size] else []

    def use(lengths: Counter[int], repeats: int) -> None:
        repeats = min([repeats, *(left[k] // n for k, n in lengths.items())])
        if repeats > 0:
            plan.append((lengths, repeats))
            left.subtract({k: n * repeats for k, n in lengths.items()})

    combinations = full_windows(size)
    matrix = np.zeros((size, len(combinations)))
    for column, lengths in enumerate(combinations):
        for k, n in lengths.items():
            matrix[k, column] = n
    target = np.array([left[k] for k in range(size)], float)
    repeats = least_squares(matrix, target)
    for column in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        use(combinations[column], int(repeats[column] + 1e-6))
    while left := +left:  # the longest that still fits, again and again
        lengths, room = Counter(), size
        for k in sorted(left, reverse=True):
            lengths[k] = min(left[k], room // k)
            room -= k * lengths[k]
        lengths = +lengths
        use(lengths, min(left[k] // n for k, n in lengths.items()))
    return plan


def string_short(pieces: DataFrame, window: int, shares: int) -> DataFrame:
    """(member, piece_id, length, within): the short ``pieces`` as members of strings.

    A string is known by its first member, ``piece_id``; ``length`` is that of the whole string,
    about a quarter of a window, and ``within`` the member's offset in it.
    """
    share = F.pmod(F.xxhash64("piece_id"), F.lit(shares)).alias("share")
    short = pieces.where(F.col("length") <= SHORT * -(-window // STEPS)).select("piece_id", "length", share)
    running = Window.partitionBy("share").orderBy("piece_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    short = short.withColumn("start", F.sum("length").over(running) - F.col("length"))
    short = short.withColumn("string", F.floor(F.col("start") / max(1, window // 4)))
    string = Window.partitionBy("share", "string")
    return short.select(
        F.col("piece_id").alias("member"),
        F.min("piece_id").over(string).alias("piece_id"),
        F.sum("length").over(string).alias("length"),
        (F.col("start") - F.min("start").over(string)).alias("within"),
    )


def pack(pieces: DataFrame, window: int = 4096) -> DataFrame:
    """(piece_id, sequence_id, offset): where each of ``pieces`` (piece_id, length) goes.

    A sequence holds at most ``window`` tokens without gaps.  Short pieces go in strings.
    """
    shares = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = store(string_short(pieces, window, shares), "short-pieces")
    strings = members.where("member = piece_id").select("piece_id", "length")
    longer = pieces.where(F.col("length") > SHORT * -(-window // STEPS)).select("piece_id", "length")
    places = pack_by_length(longer.unionByName(strings), window).join(members.drop("length"), "piece_id", "left")
    return places.select(
        F.coalesce("member", "piece_id").alias("piece_id"), "sequence_id", (F.col("offset") + F.coalesce("within", F.lit(0))).alias("offset")
    )


def pack_by_length(pieces: DataFrame, window: int) -> DataFrame:
    """Like ``pack``, with every piece taking whole steps.

    Pieces of one length are numbered in shares dealt by piece, so a very common length is numbered
    by many tasks.
    """
    step = -(-window // STEPS)
    size = window // step
    shares = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.select(
        "piece_id",
        "length",
        F.least(F.ceil(F.col("length") / step), F.lit(size)).cast("int").alias("steps"),
        F.pmod(F.xxhash64("piece_id"), F.lit(shares)).cast("int").alias("share"),
    )
    held = store(pieces.groupBy("steps", "share").agg(F.count("*").alias("n")), "packing-counts")
    earlier = Window.partitionBy("steps").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("steps", "share", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {row["steps"]: row["n"] for row in held.groupBy("steps").agg(F.sum("n").alias("n")).collect()}

    # For each length: from which number on its pieces follow an entry of the plan.
    entries: dict[int, list[tuple[int, int, int, int]]] = {}
    used: Counter[int] = Counter()
    sequence = 0
    for lengths, repeats in packing_plan(counts, size):
        slot = 0
        for k, n in lengths.items():
            entries.setdefault(k, []).append((used[k], sequence, n, slot))
            used[k] += n * repeats
            slot += n
        sequence += repeats

    def placed() -> object:
        tables = {k: np.array(rows, np.int64) for k, rows in entries.items()}

        def each(batch: pa.RecordBatch) -> dict[str, object]:
            steps, number = batch["steps"].to_numpy(), batch["number"].to_numpy()
            found = np.zeros((2, len(steps)), np.int64)
            for k in np.unique(steps):
                own = steps == k
                first, base, n, slot = tables[k][np.searchsorted(tables[k][:, 0], number[own], "right") - 1].T
                found[:, own] = base + (number[own] - first) // n, slot + (number[own] - first) % n
            return {name: batch[name] for name in ("piece_id", "length")} | {"sequence_id": found[0], "slot": found[1]}

        return each

    own = F.row_number().over(Window.partitionBy("steps", "share").orderBy("piece_id")) - 1
    numbered = pieces.withColumn("own", own).join(before, ["steps", "share"]).withColumn("number", F.col("own") + F.col("before"))
    schema = "piece_id long, length long, sequence_id long, slot long"
    places = map_rows(numbered.select("piece_id", "length", "steps", "number"), placed, schema)
    earlier = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return places.select("piece_id", "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))


def pack_documents(documents: DataFrame, tokenizer_path: str, window: int = 4096, end: int = 2) -> tuple[DataFrame, DataFrame]:
    """The stored token pieces of ``documents``, and their places; join them on piece_id.

    Every row has at least one piece, and a repeated row is packed as often as it occurs.
    """
    pieces = token_pieces(documents, tokenizer_path, window, end)
    pieces = store(pieces.withColumn("piece_id", F.monotonically_increasing_id()), "token-pieces")
    return pieces, pack(pieces, window)
