"""The tree of shared conversation beginnings against plain replays."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from streamenrich.llm import prefix_trie
from streamenrich.llm.parentheses import Parentheses

SCHEMA = "conv_id long, turn long, role string, text string, key string, shard string"


def replayed(rows: list[tuple], also: tuple = ()) -> list[tuple]:
    """Every node from lists of turns, in the order of the operator's columns."""
    own = defaultdict(list, {conv_id: [] for conv_id in also})
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, below, found = defaultdict(list), defaultdict(list), {}
    for conv_id, turns in own.items():
        path = tuple(turn[2:] for turn in sorted(turns))
        for depth in range(len(path) + 1):
            members[path[:depth]].append((conv_id, depth == len(path)))
    for path in sorted(members, key=len, reverse=True):
        children, ids = below[path], [conv_id for conv_id, _ in members[path]]
        leaves = sum(found[child][3] for child in children) if children else 1
        saved = sum(found[child][4] for child in children) + (len(path[-1][1].encode()) * (len(ids) - 1) if path else 0)
        ends = ",".join(map(str, sorted(conv_id for conv_id, last in members[path] if last)))
        found[path] = min(ids), len(ids), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()
        if path:
            below[path[:-1]].append(path)
    return sorted((node[0], len(path), found[path[:-1]][0] if path else -1, *node[1:]) for path, node in found.items())


def nodes(df) -> list[tuple]:
    return sorted(tuple(-1 if value is None else value for value in row) for row in df.collect())


# Made-up turns: a beginning that most share, copies, nulls, repeated turns, a long text and a long conversation.
TURNS = (
    [(c, t, "user", f"hello {t if t < 2 else c % 3}", "x", "y") for c in range(40) for t in range(c % 5)]
    + [(100 + c, t, "user", "copied", "x", "y") for c in range(30) for t in range(3)]
    + [(7, None, None, None, None, None), (7, None, "user", "früher", None, None), (8, 0, "user", "hello 0", None, None), (None, 1, "user", "no id", None, None)]
    + [(200, t, "a", str(t % 7), None, None) for t in range(700)]
    + [(201, 0, "user", "long " * 200_000, None, None)]
)


@pytest.mark.parametrize("shard_turns", [1 << 18, 100, 9])
def test_nodes_equal_a_replay(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", 4)
    turns = spark.createDataFrame(TURNS, SCHEMA)
    assert nodes(prefix_trie.prefix_nodes(turns)) == replayed(TURNS)


def test_conversations_without_turns_and_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert nodes(prefix_trie.prefix_nodes(none)) == []
    assert nodes(prefix_trie.prefix_nodes(none, spark.createDataFrame([(3,), (12,)], "conv_id long"))) == replayed([], (3, 12))


def test_closing_parentheses_equal_a_stack():
    rng = np.random.default_rng(5)
    opens, depth = [True], 1
    while len(opens) < 5_000:
        opens.append(bool(depth == 1 or rng.random() < 0.51))
        depth += 1 if opens[-1] else -1
    opens += [False] * depth
    tree, stack = Parentheses(np.array(opens)), []
    for at, is_open in enumerate(opens):
        if is_open:
            stack.append(at)
        else:
            assert tree.find_close(stack.pop()) == at
