"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams in order.  A text is compared with each
profile by the out-of-place distance: how far each of the text's n-grams is from its place in
the profile, and the full length of the profile where it is missing.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.llm.texts import map_rows

#: n-grams of 1 to 3 letters are numbered by a hash of 16 bits.
CODES = 1 << 16
PROFILE = 400
UNKNOWN = "und"
BLOCK = 1 << 18


@cache
def _letters() -> np.ndarray:
    """For each code point: whether it is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> np.ndarray:
    """How often each n-gram code occurs in the whole text; all zero without a letter.

    Letters are lower-cased, and a run of anything else counts as one space.
    """
    total = np.zeros(CODES, np.int64)
    for at in range(0, len(text), BLOCK):
        points = np.frombuffer(text[at : at + BLOCK].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[points]
        if not letter.any():
            continue
        symbols = np.where(letter, points, 32)
        symbols = symbols[letter | np.append(True, letter[:-1])]  # one space for each run
        symbols = np.concatenate(([32], symbols, [32])).astype(np.uint32) * np.uint32(0x9E3779B1)
        grams = [symbols]
        for _ in range(2):
            grams.append((grams[-1][:-1] ^ np.uint32(0x5BD1E995)) * np.uint32(0x85EBCA6B) + symbols[len(grams) :])
        codes = np.concatenate(grams) * np.uint32(0xC2B2AE35) >> np.uint32(16)
        total += np.bincount(codes, minlength=CODES)
    return total


def ranked(counts: np.ndarray, size: int) -> np.ndarray:
    """The codes of the most frequent n-grams, most frequent first; ties by code."""
    found = np.flatnonzero(counts)
    if len(found) > size:
        least = np.partition(counts[found], len(found) - size)[len(found) - size]
        found = found[counts[found] >= least]
    return found[np.argsort(-counts[found], kind="stable")][:size]


def train_profiles(labelled: DataFrame, size: int = PROFILE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language in ``labelled`` (lang, text).

    Each task adds up its texts first, so at most 65,536 counts per language and task are
    shuffled.  The result holds ``size`` numbers per language.  Rows without a language or text
    are ignored.
    """

    def counted() -> object:
        def each(batch: pa.RecordBatch) -> dict[str, object]:
            totals: dict[str, np.ndarray] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                if lang in totals:
                    totals[lang] += ngram_counts(text)
                else:
                    totals[lang] = ngram_counts(text)
            found = {lang: np.flatnonzero(total) for lang, total in totals.items()}
            return {
                "lang": [lang for lang, codes in found.items() for _ in codes],
                "code": np.concatenate(list(found.values())),
                "n": np.concatenate([totals[lang][codes] for lang, codes in found.items()]),
            }

        return each

    rows = labelled.select("lang", "text").where("lang is not null and text is not null")
    counts = map_rows(rows, counted, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "code"))), 1, size)
    profiles = counts.groupBy("lang").agg(best["code"].alias("codes"))
    return {lang: codes for lang, codes in profiles.collect() if codes}


def identify_languages(documents: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE) -> DataFrame:
    """(doc_id, lang_pred, score): the language whose profile is nearest to each whole text.

    ``score`` is 1 minus the mean out-of-place distance as a share of the largest possible one.
    A text that is null or has no letter is ``und`` with score 0, and so is every text when
    there are no profiles.  Equal distances go to the first language by name.
    """
    names = sorted(profiles)

    def predicted() -> object:
        places = np.full((CODES, len(names)), -1, np.int32)
        for k, name in enumerate(names):
            places[profiles[name], k] = np.arange(len(profiles[name]))

        def predict(text: str | None) -> tuple[str, float]:
            codes = ranked(ngram_counts(text or ""), size)
            if not len(codes) or not names:
                return UNKNOWN, 0.0
            place = places[codes]
            apart = np.where(place < 0, size, np.abs(place - np.arange(len(codes))[:, None])).mean(axis=0)
            best = int(apart.argmin())
            return names[best], float(1 - apart[best] / size)

        def each(batch: pa.RecordBatch) -> dict[str, object]:
            found = [predict(text) for text in batch["text"].to_pylist()]
            return {"doc_id": batch["doc_id"], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]}

        return each

    return map_rows(documents.select("doc_id", "text"), predicted, "doc_id long, lang_pred string, score double")
