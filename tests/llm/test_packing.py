"""Packing: tokens equal those of whole texts, every token is placed once, and little is padding."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leadfunnel.llm.packing import WordTokens, least_squares, pack, pack_documents, packing_plan, word_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
whole = Tokenizer.from_file(PATH)


def ids(text):
    return whole.encode(text, add_special_tokens=False).ids + [2]


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aBcés.,'’!<|>-1 \n\t\x1c\xa0ßΣ́中"), max_size=40) | st.text(max_size=20))
def test_tokens_equal_those_of_the_whole_text(text):
    assert word_tokens(PATH).encode([text.encode("utf-8", "replace")], 2)[0].tolist() == ids(text.encode("utf-8", "replace").decode())


@pytest.mark.parametrize("text", ["<|endoftext|> and <|ENDOFTEXT|>.", "wait... it's, well., 'Tis", "A. B.C, d.."])
def test_tokens_of_signs_and_special_tokens(text):
    assert word_tokens(PATH).encode([text.encode()], 2)[0].tolist() == ids(text)


@pytest.mark.parametrize("text", ["\ufb1d. \u0130, \u01c5!", "\u00c9t\u00e9... \u03a3\u03a3. \uac00\u11a8,"])
def test_letters_that_turn_into_marks_join_the_signs_behind_them(text):
    assert word_tokens(PATH).encode([text.encode()], 2)[0].tolist() == ids(text)


def test_words_of_letters_need_the_model_only():
    tokens = WordTokens(PATH)
    tokens.encode([b", ***"], 2)
    tokens.tokenizer = None
    text = "Newly seen, \u00e9l\u00e8ve***"
    assert tokens.encode([text.encode()], 2)[0].tolist() == ids(text)


def test_least_squares_finds_a_known_solution():
    matrix = np.random.default_rng(1).random((20, 60))
    solution = np.where(np.arange(60) % 9 == 0, 3.0, 0.0)
    found = least_squares(matrix, matrix @ solution)
    assert found.min() >= 0 and np.allclose(matrix @ found, matrix @ solution, atol=1e-6)


@settings(max_examples=50, deadline=None)
@given(st.dictionaries(st.integers(1, 16), st.integers(1, 500)))
def test_plan_uses_every_piece_once_and_overfills_nothing(counts):
    used = dict.fromkeys(counts, 0)
    for lengths, repeats in packing_plan(counts, 16):
        assert sum(k * n for k, n in lengths.items()) <= 16 and repeats > 0
        for k, n in lengths.items():
            used[k] += n * repeats
    assert used == counts


def test_plan_fills_windows_with_many_short_pieces():
    # Four pieces of 25 and one of 28 fill a window; taking the longest first leaves gaps.
    assert sum(repeats for _, repeats in packing_plan({25: 4000, 28: 1000}, 128)) <= 1001


def test_sequences_hold_every_token_once(spark):
    texts = [None, "", "one", "word " * 900, "Some words, said twice. " * 40] + [f"text number {n} " * (n % 37) for n in range(300)]
    rows = [(n, text, "clash") for n, text in enumerate(texts)] + [(2, "one", "clash")]  # a repeated row
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    pieces, places = pack_documents(docs, PATH, window=256)
    packed = pieces.join(places, "piece_id").toPandas()
    assert len(packed) == pieces.count() == places.count()
    for doc, own in packed.groupby("doc_id"):
        own = own.sort_values("start")
        joined = np.concatenate([np.frombuffer(x, np.uint32) for x in own["ids"]]).tolist()
        assert joined == ids(texts[doc] or "") * (2 if doc == 2 else 1)
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() <= 256
    assert packed["length"].sum() > 0.85 * 256 * packed["sequence_id"].nunique()
    empty, none = pack_documents(docs.limit(0), PATH)
    assert empty.count() == none.count() == 0


def test_very_short_pieces_waste_little(spark):
    pieces = spark.range(100_000).selectExpr("id as piece_id", "2 + cast(id % 1000 = 0 as long) * 700 as length")
    packed = pieces.join(pack(pieces), "piece_id").toPandas().sort_values(["sequence_id", "offset"])
    assert len(packed) == 100_000
    own = packed.groupby("sequence_id")["length"]
    assert own.sum().max() <= 4096 and (packed["offset"] == own.cumsum() - packed["length"]).all()
    assert packed["length"].sum() > 0.93 * 4096 * own.ngroups
