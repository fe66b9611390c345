"""Exact duplicates against grouping by the text itself."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from leadfunnel.llm import exact_dedup
from leadfunnel.llm.exact_dedup import Fingerprinter, combine, exact_duplicates

fingerprint = Fingerprinter()


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def expected(rows):
    groups = {}
    for doc, text in dict(rows).items():
        groups.setdefault(lower(text), []).append(doc)
    return {(doc, max(docs), len(docs), doc == max(docs)) for docs in groups.values() for doc in docs}


@given(st.binary(max_size=9000), st.binary(max_size=9000))
def test_fingerprints_of_joined_texts_combine(left, right):
    joined = combine(fingerprint(left), fingerprint(right), len(right))
    assert (joined == fingerprint(left + right)).all()


ROWS = [(1, "Same"), (2, "sAME"), (3, None), (4, ""), (5, "ÉTÉ"), (6, "été"), (7, "x" * 5000), (8, "X" * 5000), (9, "x" * 4999 + "y"), (9, "x" * 4999 + "y"), (10, "ab" * 40)]


def test_groups_of_short_and_split_texts(spark):
    docs = spark.createDataFrame([(doc, text, "clash") for doc, text in ROWS], "doc_id long, text string, part string")
    for part_bytes in (1 << 20, 700):
        got = exact_duplicates(docs, part_bytes).collect()
        assert {tuple(row) for row in got} == expected(ROWS) and len(got) == 10
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_texts_with_one_fingerprint_are_told_apart(spark, monkeypatch):
    one = np.zeros(2, np.uint64)
    monkeypatch.setattr(exact_dedup.Fingerprinter, "__call__", lambda self, data: one)
    # Every fingerprint is 0 here, as if all texts of a length collided.
    monkeypatch.setattr(exact_dedup, "fingerprints", lambda docs, size: docs.selectExpr("doc_id", "cast(length(text) as long) n_bytes", "0L high", "0L low"))
    rows = [(1, "aa"), (2, "bb"), (3, "AA"), (4, "c")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(row) for row in got} == expected(rows)
