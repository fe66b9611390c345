"""Shared text helpers: batches of whole texts, and hashed words as numpy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadfunnel.session import prepare

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def bound_batches(spark: SparkSession) -> None:
    """Hold Arrow batches to a few MB, so that batches of long texts fit in a worker's memory."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))


def documents(spark: SparkSession, base_dir: str, table: str = "documents") -> DataFrame:
    """The whole table, to be read in bounded batches."""
    bound_batches(spark)
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    # lower() is far faster, and the same for a text of ASCII characters.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def map_rows(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict[str, object]]], schema: str) -> DataFrame:
    """Apply a function to each Arrow batch; ``make`` builds it once per task.

    The function returns a dict from column name to values, in the order of ``schema``.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            if batch.num_rows:
                columns = function(batch)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[field.name], type=field.type) for field in arrow], schema=arrow
                )

    return df.mapInArrow(run, schema)


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 of each text; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes separate words; a random odd value per byte (A-Z like a-z); powers of R and 1/R."""
    space = np.zeros(256, bool)
    space[[32, 9, 10, 11, 12, 13]] = True
    values = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    return space, values, powers(R, BLOCK), powers(pow(R, -1, 2**64), BLOCK)


R = 0x9E3779B97F4A7C15
BLOCK = 1 << 18


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, 2**64))
        done += more
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits; a bijection."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, in order; A-Z count as a-z, and ASCII white space separates.

    A word's hash is a polynomial over its bytes, read off a running sum of the text, so the
    whole text is hashed with a few array operations.  Long texts go in blocks that end
    between words.
    """
    space, values, up, down = _tables()
    found, at = [], 0
    while at < len(text):
        end = len(text)
        if end - at > BLOCK:
            tail = np.flatnonzero(space[np.frombuffer(text, np.uint8, BLOCK, at)])
            if not len(tail):  # one word longer than a block
                word = text[at:].split(None, 1)[0]
                found.append(_long_word(word, values))
                at += len(word)
                continue
            end = at + int(tail[-1]) + 1
        codes = np.frombuffer(text, np.uint8, end - at, at)
        edges = np.flatnonzero(np.diff(np.concatenate(([True], space[codes], [True])).view(np.int8)))
        start, stop = edges[0::2], edges[1::2]
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(values[codes] * up[: len(codes)], out=sums[1:])
        if len(start):
            found.append(mix((sums[stop] - sums[start]) * down[start]))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _long_word(word: bytes, values: np.ndarray) -> np.ndarray:
    total = np.zeros(1, np.uint64)
    for at in range(0, len(word), BLOCK):
        codes = np.frombuffer(word, np.uint8, min(BLOCK, len(word) - at), at)
        part = (values[codes] * _tables()[2][: len(codes)]).sum(dtype=np.uint64)
        total += part * np.uint64(pow(R, at, 2**64))
    return mix(total)


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; fewer words make one shingle."""
    if not len(words):
        return words
    span = min(size, len(words))
    out = np.full(len(words) - span + 1, span, np.uint64)
    for k in range(span):
        out = out * np.uint64(R) + words[k : len(words) - span + 1 + k]
    return np.unique(mix(out))
