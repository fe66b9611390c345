"""Exact deduplication by composable polynomial fingerprints.

A text is read as the digits of a number in base ``BASE`` modulo two primes.  The fingerprint
of two texts joined together follows from theirs: shift the first by the length of the second
and add.  So the parts of a huge text are hashed as separate rows, in any task, and their
shifted fingerprints are summed.  Texts with equal fingerprints and lengths are then compared
part by part, so a collision never drops a document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadfunnel.llm.texts import as_bytes, ascii_lower, map_rows
from leadfunnel.session import store

PRIMES = np.array([2147483647, 2147483629], np.uint64)
BASE = np.array([1103515245, 214013191], np.uint64)
BLOCK = 4096


def _powers(base: np.ndarray, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo PRIMES; one row per exponent."""
    out = np.ones((n, 2), np.uint64)
    for k in range(1, n):
        out[k] = out[k - 1] * base % PRIMES
    return out


def _power(exponent: int) -> np.ndarray:
    return np.array([pow(int(b), exponent, int(p)) for b, p in zip(BASE, PRIMES, strict=True)], np.uint64)


class Fingerprinter:
    """Fingerprints of byte strings; blocks of 4096 bytes are hashed together and then combined."""

    def __init__(self) -> None:
        # Exact in float64: 255 * 2**31 * 4096 < 2**53.
        self.within = _powers(BASE, BLOCK)[::-1].astype(np.float64)
        self.shifts = np.ones((1, 2), np.uint64)

    def __call__(self, data: bytes) -> np.ndarray:
        # Leading zeros don't change the number, so the first block may be short.
        codes = np.zeros(-(-len(data) // BLOCK) * BLOCK, np.float64)
        codes[len(codes) - len(data) :] = np.frombuffer(data, np.uint8)
        blocks = (codes.reshape(-1, BLOCK) @ self.within).astype(np.uint64) % PRIMES
        if len(blocks) > len(self.shifts):
            self.shifts = _powers(_power(BLOCK), 2 * len(blocks))
        return (blocks * self.shifts[: len(blocks)][::-1] % PRIMES).sum(axis=0) % PRIMES


def combine(left: np.ndarray, right: np.ndarray, right_length: int) -> np.ndarray:
    """The fingerprint of two texts joined together, from theirs and the length of the second."""
    return (left * _power(right_length) + right) % PRIMES


def text_parts(documents: DataFrame, text: Column, part_bytes: int, *keep: str) -> DataFrame:
    """(doc_id, *keep, part, after, body): each text in parts, and the bytes that follow each part."""
    size = F.octet_length("body")
    last = F.greatest(F.ceil(size / part_bytes), F.lit(1)) - 1
    return (
        documents.select("doc_id", *keep, F.encode(F.coalesce(text, F.lit("")), "UTF-8").alias("body"))
        .select("doc_id", *keep, "body", F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("part"))
        .select(
            "doc_id",
            *keep,
            "part",
            F.greatest(size - (F.col("part") + 1) * part_bytes, F.lit(0)).alias("after"),
            F.substring("body", F.col("part") * part_bytes + 1, F.lit(part_bytes)).alias("body"),
        )
    )


def fingerprints(documents: DataFrame, part_bytes: int = 1 << 20) -> DataFrame:
    """(doc_id, n_bytes, high, low) of every text after lower-casing A-Z; null counts as empty.

    Texts over ``part_bytes`` are split, and their parts are dealt out over all tasks.
    """

    def hashed() -> object:
        fingerprint = Fingerprinter()

        def each(batch: pa.RecordBatch) -> dict[str, object]:
            texts = [text.lower() for text in as_bytes(batch["body"])]  # bytes.lower() changes A-Z only
            after = batch["after"].to_pylist()
            found = [fingerprint(text) * _power(n) % PRIMES if n else fingerprint(text) for text, n in zip(texts, after, strict=True)]
            rows = np.array(found, np.int64).reshape(-1, 2)
            return {"doc_id": batch["doc_id"], "n_bytes": [len(text) for text in texts], "high": rows[:, 0], "low": rows[:, 1]}

        return each

    schema = "doc_id long, n_bytes long, high long, low long"
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    short = documents.where(size <= part_bytes).select("doc_id", F.lit(0).alias("after"), F.col("text").alias("body"))
    long = text_parts(documents.where(size > part_bytes), F.col("text"), part_bytes).repartition("doc_id", "part")
    parts = map_rows(long.select("doc_id", "after", "body"), hashed, schema).groupBy("doc_id")
    total = [F.pmod(F.sum(name), F.lit(int(prime))).alias(name) for name, prime in zip(("high", "low"), PRIMES, strict=True)]
    return map_rows(short, hashed, schema).unionByName(parts.agg(F.sum("n_bytes").alias("n_bytes"), *total))


def exact_duplicates(documents: DataFrame, part_bytes: int = 1 << 20) -> DataFrame:
    """(doc_id, keep_id, group_size, kept): groups of equal texts, of which the largest doc_id stays.

    Texts are equal when identical after lower-casing A-Z.  Null counts as the empty text, so
    all null and empty rows form one group.  Repeated rows of one doc_id count as one document.
    Other columns are ignored.  An empty table gives an empty result.
    """
    key = ["n_bytes", "high", "low"]
    documents = documents.select("doc_id", "text")
    marks = store(fingerprints(documents, part_bytes).dropDuplicates(["doc_id"]), "fingerprints")
    groups = store(marks.groupBy(*key).count().where("count > 1"), "fingerprint-groups")

    # Each task reduces its part of a group to the least and greatest body, so that a group
    # with a third of all rows is still compared in parallel.
    alike = documents.join(marks.join(groups.select(*key), key), "doc_id")
    differing = (
        text_parts(alike, ascii_lower(F.col("text")), part_bytes, *key)
        .groupBy(*key, "part")
        .agg(F.min("body").alias("least"), F.max("body").alias("greatest"))
        .where("least != greatest")
        .select(*key)
        .distinct()
    )
    differing = store(differing, "fingerprint-collisions")
    exact = F.lit("")
    if not differing.isEmpty():  # tell the texts behind one fingerprint apart by a second digest
        second = marks.join(differing, key, "left_semi").select("doc_id").join(documents, "doc_id")
        second = second.select("doc_id", F.sha2(ascii_lower(F.col("text")), 512).alias("exact")).dropDuplicates(["doc_id"])
        marks = store(marks.join(second, "doc_id", "left"), "fingerprints-told-apart")
        exact = F.coalesce("exact", F.lit(""))
    marks = marks.withColumn("exact", exact)
    groups = marks.groupBy(*key, "exact").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return marks.join(groups, [*key, "exact"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept")
    )
