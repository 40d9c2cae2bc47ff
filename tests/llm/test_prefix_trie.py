"""The prefix trie against a plain dictionary of prefixes on small made-up conversations."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from pairsmith.llm import prefix_trie as trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, path string, least string"


def brute_force(talks: dict[int, list]) -> set[tuple]:
    members = defaultdict(set)
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
    found = set()
    for node, mine in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        ends = ",".join(str(c) for c in sorted(mine) if len(talks[c]) == len(node))
        found.add((
            min(mine), len(node), min(members[node[:-1]]) if node else None, len(mine),
            sum(len(n) == len(node) + 1 for n in below), len(childless),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), sha256(ends.encode()).hexdigest(),
        ))
    return found


def rows_of(talks: dict[int, list]) -> list[tuple]:
    return [(conv_id, i, role, text, "x", "y", "z") for conv_id, turns in talks.items() for i, (role, text) in enumerate(turns)]


def test_nodes_equal_brute_force(spark, monkeypatch):
    pick = random.Random(3)
    said = [("user", "a"), ("assistant", "bé\U0001f600"), ("", ""), ("user", "long " * 900)]
    talks = {i * 3 % 401 - 50: pick.choices(said, [5, 3, 1, 1], k=pick.choice([0, 1, 1, 2, 3, 4, 7])) for i in range(300)}
    talks |= {1000 + i: said[:3] for i in range(150)}  # one conversation that fills several shards
    talks[5000] = said * 200
    turns = spark.createDataFrame(rows_of(talks), SCHEMA)
    found = trie.prefix_trie(turns, spark.createDataFrame([(c,) for c in talks], "conv_id bigint"))
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == brute_force(talks)


def test_nulls_and_repeated_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 5, "", ""), (None, 1, "user", "a")]
    found = trie.prefix_trie(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    assert {tuple(r) for r in found.collect()} == brute_force({1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", "")]})
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("room", [1, 7, 1000])
def test_queue_pops_in_order_whatever_it_spills(room):
    pick, queue, held = random.Random(room), trie.SpillingQueue(room), []
    for i in range(2000):
        if held and pick.random() < 0.45:
            assert queue.first() == min(held)
            assert queue.pop() == min(held)
            held.remove(min(held))
        else:
            held.append((pick.randint(0, 50), i, "row"))
            queue.push(held[-1])
    assert [queue.pop() for _ in held] == sorted(held) and queue.first() is None
