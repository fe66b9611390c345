"""Near duplicates against all pairs."""

import random

import pytest

from leadfunnel.llm import near_duplicates as near


def shingle_set(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def expected(rows):
    sets = {doc: shingle_set(text) for doc, text in rows}
    root = {doc: doc for doc in sets}

    def find(doc):
        return doc if root[doc] == doc else find(root[doc])

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {(doc, len(found), find(doc), find(doc) == doc) for doc, found in sets.items()}


def copies(rng, groups, of_each, words=60):
    """Made-up texts: groups of copies, each with up to four words replaced."""
    rows = []
    for group in range(groups):
        base = [f"w{rng.randrange(5000)}" for _ in range(words)]
        for _ in range(of_each):
            text = list(base)
            for _ in range(rng.randrange(5)):
                text[rng.randrange(words)] = f"x{rng.randrange(10**6)}"
            rows.append((len(rows) + 1, " ".join(text)))
    return rows


ODD = [(10_001, None), (10_002, ""), (10_003, " \n\t"), (10_004, "a b"), (10_005, "A  B"), (10_006, "a b c"), (10_007, "z" * 300_000), (10_008, "same " * 50)]


@pytest.mark.parametrize(("node", "levels"), [(4096, 24), (16, 24), (16, 1)])
def test_components_equal_those_of_all_pairs(spark, node, levels):
    rows = copies(random.Random(3), 40, 6) + copies(random.Random(4), 1, 60)
    rows = [(doc + 1000 * (k >= 240), text) for k, (doc, text) in enumerate(rows)] + ODD
    docs = spark.createDataFrame([(doc, text, 7) for doc, text in rows], "doc_id long, text string, node int")
    assert {tuple(row) for row in near.near_duplicates(docs, node=node, levels=levels).collect()} == expected(rows)


def test_a_large_family_with_borderline_pairs(spark):
    # Made-up copies of one text: about half of all pairs are linked, and the others nearly so.
    rng = random.Random(8)
    base = [f"w{n}" for n in range(120)]
    rows = [(doc, " ".join(f"x{rng.randrange(10**6)}" if rng.random() < 0.015 else word for word in base)) for doc in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(row) for row in near.near_duplicates(docs, node=256).collect()} == expected(rows)


def test_texts_alike_do_not_multiply(spark):
    tokens = near.minwise_tokens(spark.createDataFrame([(n, f"{'a b c d e f g h ' * 9} x{n}") for n in range(3000)], "doc_id long, text string"), 5)
    everything = lambda pairs: pairs.toDF("doc_id", "linked_id")
    nodes, links = near.chosen_paths(tokens.select("doc_id", "tokens"), 12, everything, 256, 24)
    assert nodes.count() < 3000 and links.select("doc_id").distinct().count() == 2999


def test_members_stay_and_most_others_go(spark):
    rows = spark.range(-5000, 5000).toDF("doc_id").selectExpr("doc_id", "'x' AS text")
    members = rows.where("doc_id % 50 = 0").select("doc_id")
    kept = near.likely_members(rows, members, 1 << 17)
    assert members.exceptAll(kept.select("doc_id")).count() == 0
    assert kept.count() < 300 and kept.columns == rows.columns


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f")], "doc_id long, text string")
    assert near.near_duplicates(docs.limit(0)).count() == 0
    assert sorted(map(tuple, near.near_duplicates(docs).collect())) == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
