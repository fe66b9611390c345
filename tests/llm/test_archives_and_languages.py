"""Web archives by round trip, languages by held-out texts, the language model by its totals."""

import base64
import gzip
import hashlib
import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from leadfunnel.llm import language_id, language_model, warc

PAGES = [
    (5, "http://a/", "<p>one</p>"), (3, "http://b/\r\nX: y", "<p>one</p>"), (9, None, None), (8, "http://c/", ""),
    (1, "u", "a\r\n\r\nb"), (2, "u", "\r\n\r\n"), (4, "u", "ends\r\n\r\n"), (6, "u", "\r\n"), (7, "u", "WARC/1.1\r\nContent-Length: 3\r\n\r\nno"), (10, "u", "é" * 70_000), (11, "u", "x\r"),
]


@pytest.mark.parametrize("least", [0, 11])
def test_archive_round_trip(spark, tmp_path, least):
    pages = spark.createDataFrame([(*page, "clash") for page in PAGES], "page_id long, url string, html string, original string")
    path = str(tmp_path / "archive")
    warc.write_archives(warc.resolve_revisits(pages.repartition(3), least), path, "2024-01-01T00:00:00Z")
    first = {}
    for page, _, html in sorted(PAGES, key=lambda x: x[0]):
        first.setdefault(html or "", page)
    expected = set()
    for page, _, html in PAGES:
        body = (html or "").encode()
        revisit = first[html or ""] != page and len(body) >= least
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        expected.add((page, len(body), digest, "revisit" if revisit else "response", first[html or ""] if revisit else None))
    assert {tuple(row) for row in warc.read_archives(spark, path).collect()} == expected
    files = [gzip.open(file).read() for file in (tmp_path / "archive").glob("part-*")]
    assert all(data.startswith(b"WARC/1.1\r\n") and data.endswith(b"\r\n\r\n") for data in files if data)


def test_empty_archive(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(warc.resolve_revisits(pages), str(tmp_path / "none"), "2024-01-01T00:00:00Z")
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    profiles = language_id.train_profiles(docs.where("doc_id % 4 != 2"))
    test = docs.where("doc_id % 4 = 2")
    right = language_id.identify_languages(test, profiles).join(test, "doc_id").where("lang_pred = lang").count()
    assert right >= 0.95 * test.count()


def test_languages_of_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "123 !?"), (4, "the cat and the hat"), (5, "DER HUND UND DIE KATZE"), (6, "the " * 200_000)]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, lang_pred string")
    known = [("en", "the cat and the dog with that hat"), ("de", "der hund und die katze mit dem hut"), (None, "x"), ("fr", None)]
    profiles = language_id.train_profiles(spark.createDataFrame(known, "lang string, text string"))
    got = {row.doc_id: (row.lang_pred, row.score) for row in language_id.identify_languages(docs, profiles).collect()}
    assert [got[n][0] for n in range(1, 7)] == ["und", "und", "und", "en", "de", "en"] and all(0 <= s <= 1 for _, s in got.values())
    assert {row.lang_pred for row in language_id.identify_languages(docs, {}).collect()} == {"und"}


def test_language_model_beats_single_words(spark):
    # Made-up texts in which each word decides the next.
    rng = random.Random(2)
    follows = {f"w{n}": [f"w{rng.randrange(30)}" for _ in range(3)] for n in range(30)}
    texts = []
    for _ in range(400):
        words = ["w0"]
        for _ in range(rng.randrange(80)):
            words.append(rng.choice(follows[words[-1]]))
        texts.append(" ".join(words).upper())
    rows = [(n, text, n % 10 == 0, 1.0) for n, text in enumerate([None, "", *texts, "unseen words"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, score double")
    found = language_model.score_texts(docs).toPandas().set_index("doc_id")
    tokens = {n: (text or "").lower().split() + [""] for n, text, *_ in rows}
    counts = Counter(word for n, words in tokens.items() if n % 10 for word in words)
    total = sum(counts.values())
    for n, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert math.isclose(found.base_score[n], base) and found.n_tokens[n] == len(words) and found.n_known[n] == sum(w in counts for w in words)
    held = found[found.held_out]
    assert len(found) == len(rows) and (found.train_tokens == total).all()
    assert held.score.sum() > 0.65 * held.base_score.sum()
    assert language_model.score_texts(docs.limit(0)).count() == 0


def test_reading_a_block_takes_little_memory():
    rng, n = np.random.default_rng(1), 300_000
    words = np.unique(np.append(rng.integers(0, 2**48, 20_000, np.uint64), language_model.END))
    tokens = rng.integers(0, len(words), n)
    tokens[-1] = np.searchsorted(words, language_model.END)
    packed = language_model.packed
    row = {"words": language_model.packed_sorted(words), "tokens": packed(tokens, np.uint32), "sizes": packed([n], np.int64), "held": packed([False], bool)}
    tracemalloc.start()
    block = language_model.read_block(row)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50 * n
    assert (block.word[block.of_token] == tokens).all() and (block.context[block.of_token][1:] == tokens[:-1]).all()


def test_language_model_learns_what_follows_rare_words(spark):
    # Made-up texts: "rare7" makes up 0.1 percent of all words, and "left" always follows it.
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(40)}" for _ in range(95)) + f" rare{n % 10} {'left' if n % 2 else 'right'}" for n in range(100)]
    rows = [*((n, text, False) for n, text in enumerate(texts)), (100, "w1 rare7 left", True), (101, "w1 rare7 right", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(3)
    score = {row["doc_id"]: row["score"] for row in language_model.score_texts(docs).where("held_out").collect()}
    assert score[100] > score[101] + 1


def test_probabilities_of_all_possible_texts_sum_to_one(spark):
    # Made-up words; "?" is the one word that stands for all unseen ones.
    rng = random.Random(4)
    words = [f"w{n}" for n in range(12)]
    rows = [(n, " ".join(rng.choices(words, range(1, 13), k=rng.randrange(12))), False) for n in range(300)]
    words.append("?")
    asked = ["", *words, *(f"{a} {b}" for a in words for b in words)]
    rows += [(1000 + n, text, True) for n, text in enumerate(asked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(3)
    found = {row["doc_id"]: 10 ** row["score"] for row in language_model.score_texts(docs).where("held_out").collect()}
    chance = {text: found[1000 + n] for n, text in enumerate(asked)}
    # A longer text's chance is that of its pairs, over that of the words they have in common.
    follow = np.array([[chance[f"{a} {b}"] / chance[a] for b in words] for a in words])
    longer = np.linalg.solve(np.eye(len(words)) - follow, np.ones(len(words)))
    assert abs(chance[""] + np.array([chance[word] for word in words]) @ longer - 1) < 1e-5


@pytest.mark.parametrize("pull", [0.01, 1.0, 30.0])
def test_table_counts_follow_their_distribution(pull):
    # Every way to seat 7 customers one by one: a new table counts for the pull, a taken one for its seats.
    ways = {1: 1.0}
    for seated in range(1, 7):
        ways = {t: ways.get(t - 1, 0) * pull + ways.get(t, 0) * (seated - 0.6 * t) for t in range(1, seated + 2)}
    mean = sum(t * way for t, way in ways.items()) / sum(ways.values())
    tables = language_model.TableCounts(0.6).draw(np.full(40_000, 7), np.full(40_000, pull), np.random.default_rng(1))
    assert abs(tables.mean() - mean) < 0.03


def test_many_customers_take_about_as_many_tables_as_the_exact_distribution_says(monkeypatch):
    draw = lambda: language_model.TableCounts(0.6).draw(np.full(4_000, 2_000), np.full(4_000, 20.0), np.random.default_rng(1)).mean()
    close = draw()
    monkeypatch.setattr(language_model, "EXACT_CUSTOMERS", 2_000)
    assert abs(close / draw() - 1) < 0.05
