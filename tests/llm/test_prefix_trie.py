"""The conversation trie against one built from whole texts."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from blotter.llm import prefix_trie
from blotter.shipping import ship_package


def made_turns() -> list[tuple]:
    """Made up: chats of few different turns, so that many begin alike."""
    pick = random.Random(6)
    rows = [(conv, turn, pick.choice(["user", "assistant"]), pick.choice(["hi", "hi", "ok"])) for conv in range(90) for turn in range(pick.randrange(1, 7))]
    long = [(conv, turn, "user", f"turn {turn}") for conv in (200, 201, 202) for turn in range(60 + conv % 3)]
    odd = [(300, None, None, None), (300, 5, "user", "b"), (300, 5, "user", "a"), (300, 5, "user", "a"), (301, None, "", ""), (-4, 1, "user", "é"), (None, 1, "user", "no conversation")]
    return rows + long + odd


def direct(rows: list[tuple], forks: dict[int, tuple]) -> dict:
    turns = defaultdict(list)
    for conv, _, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns[conv].append((role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, own in sorted(turns.items()):
        base, head = forks.get(conv, (None, 0))
        whole = tuple(turns.get(base, [])[:head] + own[head:])
        ends[whole].append(conv)
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(conv)
            if depth:
                children[whole[: depth - 1]].add(whole[:depth])
    leaves, saved, found = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        found[members[node][0], len(node)] = (members[node[:-1]][0] if node else None, len(members[node]), len(children[node]), leaves[node], saved[node], digest)
    return found


@pytest.mark.parametrize("block", [1_000, 3])
def test_nodes_are_those_of_whole_texts(spark, monkeypatch, block):
    ship_package(spark)
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    rows, pick = made_turns(), random.Random(7)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    # Heads of others: of itself, of none, longer than the other or the own one is.
    forks = {conv: (pick.choice([0, 3, 200, conv, 999]), pick.randrange(9)) for conv in [*range(0, 90, 2), 201, 301]}
    table = spark.createDataFrame([(conv, *fork) for conv, fork in forks.items()], "conv_id bigint, base_id bigint, head int")
    for given, known in ((None, {}), (table, forks)):
        got = {(row.conv_id, row.depth): tuple(row)[2:] for row in prefix_trie.trie_report(turns, given, at_once=4).collect()}
        assert got == direct(rows, known)


def test_fingerprints_that_collide_are_found_out(spark):
    ship_package(spark)
    rows = made_turns()
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    nodes, ends = prefix_trie.prefix_trie(turns, primes=(3, 2**61 - 1))
    assert {(row.conv_id, row.depth): row.n_convs for row in nodes.collect()} == {node: found[1] for node, found in direct(rows, {}).items()}
    assert ends.count() == turns.where("conv_id is not null").select("conv_id").distinct().count()
    with pytest.raises(RuntimeError):
        prefix_trie.prefix_trie(turns, primes=(3,))


def test_no_conversations(spark):
    ship_package(spark)
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert prefix_trie.trie_report(turns).collect() == []
