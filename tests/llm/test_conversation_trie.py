"""The trie of conversation beginnings against one built node by node."""

import hashlib
import random

import pytest

from leadfunnel.llm import conversation_trie
from leadfunnel.llm.conversation_trie import TURN, peel_edges, peel_range, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def brute_trie(conversations):
    """Nodes of {conv_id: ((role, text), ...)}."""
    members, children, found, sums = {}, {}, set(), {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [sums[child] for child in children.get(node, [])]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        sums[node] = sum(leaves for leaves, _ in below) or 1, own + sum(saved for _, saved in below)
        ends = ",".join(str(conv) for conv in sorted(members[node]) if len(conversations[conv]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.add((min(members[node]), len(node), parent, len(members[node]), len(below), *sums[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def made_up(count, seed, depth=6):
    """Made-up chats with few different turns, so that many begin alike; some have no turns."""
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", ""]), rng.choice(["", "hi", "né 好"]))
    chats = {conv: tuple(turn() for _ in range(rng.randrange(depth))) for conv in range(count)}
    return chats | {count: (("user", "long"),) * 300, count + 1: (("user", "long"),) * 200 + (("user", "x" * 100_000),)}


def test_equals_a_trie_built_node_by_node(spark):
    chats = made_up(400, 1) | {9000 + n: (("user", "hi"), ("", "same")) for n in range(300)}  # a third are alike
    rows = [(conv, at or None, role or None, text or None, "x") for conv, turns in chats.items() for at, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    ids = spark.createDataFrame([(conv,) for conv in chats], "conv_id long")
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x")], SCHEMA)
    assert {tuple(row) for row in prefix_trie(turns, ids).collect()} == brute_trie(chats)


def test_repeated_rows_are_turns_and_no_rows_give_no_nodes(spark):
    turns = spark.createDataFrame([(1, 5, "user", "a", ""), (1, 5, "user", "a", "")], SCHEMA)
    assert {tuple(row) for row in prefix_trie(turns).collect()} == brute_trie({1: (("user", "a"),) * 2})
    assert prefix_trie(turns.limit(0)).count() == 0


@pytest.mark.parametrize("held", [1, 3, 10_000])
@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_ranges_of_any_size_give_one_trie(monkeypatch, held, size):
    monkeypatch.setattr(conversation_trie, "HELD", held)
    chats = made_up(120, size)
    code = lambda turn: hashlib.md5(repr(turn).encode()).digest() + len(turn[1].encode()).to_bytes(4, "big")
    paths = sorted((b"".join(map(code, turns)), conv) for conv, turns in chats.items())
    assert all(len(path) % TURN == 0 for path, _ in paths)
    rows = [row for at in range(0, len(paths), size) for row in peel_range((at, conv, path) for path, conv in paths[at : at + size])]
    edges = sorted((row for row in rows if "place" in row), key=lambda row: (row["place"], row["depth"]))
    rows = [row for row in rows if "place" not in row] + list(peel_edges(edges))
    names = {row["key"]: row["conv_id"] for row in rows if "depth" not in row}
    fields = ["n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    got = [
        (row["conv_id"], row["depth"], row.get("parent_conv_id", names.get(row.get("parent_key"))), *(row[name] for name in fields))
        for row in rows
        if "depth" in row
    ]
    assert len(got) == len(set(got)) and set(got) == brute_trie(chats)
