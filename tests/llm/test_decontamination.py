"""Benchmark contamination against sliding windows, and the whole pipeline on small tables."""

import os
import random
import re

import pytest

import corpus_pipeline
from leadfunnel.llm.decontamination import contamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, window):
    windows = {}
    for item, text in items:
        found = words(text)
        size = min(window, len(found))
        for at in range(len(found) - size + 1 if size else 0):
            windows.setdefault(tuple(found[at : at + size]), set()).add(item)
    out = {}
    for doc, text in docs:
        found, hit, ids = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(found) - size + 1):
                if own := windows.get(tuple(found[at : at + size])):
                    hit |= set(range(at, at + size))
                    ids |= own
        out[doc] = (len(found), len(hit), sorted(str(x) for x in ids if x is not None), bool(hit) and 20 * len(hit) >= len(found))
    return out


@pytest.mark.parametrize("window", [3, 13])
def test_hits_equal_those_of_sliding_windows(spark, window):
    rng = random.Random(window)
    text = lambda n, sep=" ": sep.join(rng.choices(["The", "a", "of", "É", "été", "x1", "Zz", "中"], k=n))
    items = [(n, text(rng.randrange(1, 20))) for n in range(12)] + [(3, text(15)), (90, None), (91, " ,."), (None, text(14))]
    docs = [(n, text(rng.randrange(60), ", ")) for n in range(150)] + [(200, None), (201, ""), (202, "..."), (203, items[0][1] + " " + "filler " * 40_000)]
    docs += [(300 + n, f"-{text(3)} {item[1]} {text(9)}!") for n, item in enumerate(items)]
    found = contamination(
        spark.createDataFrame([(*doc, "clash") for doc in docs], "doc_id long, text string, item string"),
        spark.createDataFrame([(*item, 1) for item in items], "item_id long, text string, span int"),
        window,
    ).collect()
    assert {row.doc_id: (row.n_words, row.n_hit, row["items"], row.contaminated) for row in found} == expected(docs, items, window)
    assert len(found) == len(docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert contamination(docs.limit(0), items).count() == 0
    assert [tuple(row)[:3] for row in contamination(docs, items.limit(0)).collect()] == [(1, 2, 0)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_keeps_documents_whole(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    count = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"] and 0.8 * count < docs.count() <= count, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert packed.select("doc_id").distinct().count() == docs.count()
