"""The tree of shared conversation beginnings, and what sharing them would save.

A node is a distinct sequence of first turns. Conversations are reduced to one
digest a turn, ordered by these digests and dealt to shards of bounded size, so
that a common beginning, or one conversation copied many times, spreads over
several shards. A shard codes its own tree as balanced parentheses and reads
subtrees from it. Only the paths of a shard's first and last conversation (its
spines) can go on in other shards; they are merged afterwards, and are few.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamenrich.llm.parentheses import Parentheses
from streamenrich.llm.tables import stored, whole_text

SHARD_TURNS = 1 << 18
PIECE_IDS = 1 << 10  # conversation ids in one piece of a list that several shards hold
ROOT = b""

NODE = "key binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
PART = f"kind string, shard long, size long, piece long, ids string, {NODE}"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def digest(role: Column, text: Column) -> Column:
    """A digest of one turn, 16 bytes."""
    return F.unhex(F.md5(F.concat_ws("\x00", F.octet_length(role).cast("string"), role, text).cast("binary")))


def paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation its turns in order, as ``path`` (digests) and ``sizes`` (bytes of the texts)."""
    role, text = whole_text("role"), whole_text("text")
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), digest(role, text).alias("digest"), F.octet_length(text).alias("size")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    ordered = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select(F.col("conv_id").cast("long"), F.col("turns.digest").alias("path"), F.col("turns.size").alias("sizes"))


class Shard:
    """The tree of conversations that arrive ordered by path, then by id."""

    def __init__(self, paths: list[list[bytes]], sizes: list[list[int]], ids: list[int]):
        self.parent, self.depth, self.size, self.digest = [-1], [0], [0], [ROOT]
        self.ends: list[list[int]] = [[]]
        opens, path, open_nodes, first = [True], [], [0], None
        for conv_id, turns, held in zip(ids, paths, sizes):
            common = 0
            while common < len(path) and common < len(turns) and path[common] == turns[common]:
                common += 1
            opens.extend([False] * (len(path) - common) + [True] * (len(turns) - common))
            del open_nodes[common + 1 :]
            for depth in range(common, len(turns)):
                self.parent.append(open_nodes[-1])
                self.depth.append(depth + 1)
                self.size.append(held[depth])
                self.digest.append(turns[depth])
                self.ends.append([])
                open_nodes.append(len(self.parent) - 1)
            self.ends[open_nodes[-1]].append(conv_id)
            path, first = turns, first or list(open_nodes)
        opens.extend([False] * (len(path) + 1))
        self.spine = sorted({*first, *open_nodes})
        self.tree = Parentheses(np.array(opens))

    def nodes(self, shard: int) -> Iterator[tuple]:
        """Rows of ``PART``: whole nodes, and the spine's own shares of theirs."""
        after, leaves = self.tree.subtrees()
        count = len(after)
        number, parent = np.arange(count), np.array(self.parent)
        held = np.append(0, np.cumsum([len(ids) for ids in self.ends]))
        convs = held[after] - held[number]
        saved = np.append(0, np.cumsum((convs - 1) * np.array(self.size)))
        saved = saved[after] - saved[number]
        children = np.bincount(parent[1:], minlength=count)
        least = [min(ids, default=None) for ids in self.ends]
        for node in range(count - 1, 0, -1):
            above = self.parent[node]
            if least[above] is None or least[node] < least[above]:
                least[above] = least[node]
        keys = {0: ROOT}
        own = {}  # what a spine node has beside the rest of the spine: children, leaves, savings
        for node in self.spine:
            if node:
                keys[node] = hashlib.md5(keys[self.parent[node]] + self.digest[node]).digest()
            own[node] = [children[node], leaves[node], saved[node] - (convs[node] - 1) * self.size[node]]
        for node in self.spine[1:]:
            above = own[self.parent[node]]
            own[self.parent[node]] = [above[0] - 1, above[1] - leaves[node], above[2] - saved[node]]
        for node in range(count):
            above = self.parent[node]
            if node not in keys:
                ends = hashlib.sha256(",".join(map(str, self.ends[node])).encode()).hexdigest()
                below = keys.get(above)
                yield ("node", shard, None, None, None, None, below, self.depth[node], least[node], None if below is not None else least[above],
                       convs[node], children[node], leaves[node], saved[node], ends)
                continue
            more, bare, rest = own[node]
            # A node without children here may have some in another shard.
            bare = 0 if not children[node] else bare
            yield ("spine", shard, self.size[node], None, None, keys[node], keys.get(above), self.depth[node], least[node], None, convs[node], more, bare, rest, None)
            for at in range(0, len(self.ends[node]), PIECE_IDS):
                ids = ",".join(map(str, self.ends[node][at : at + PIECE_IDS]))
                yield ("ends", shard, None, at, ids, keys[node], *[None] * 9)


def merged_spines(parts: DataFrame) -> DataFrame:
    """Nodes that several shards may hold, each once, with the sums of their subtrees.

    There are at most two paths a shard, so one task adds up the subtrees, from the deepest node to the root.
    """
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = parts.filter("kind = 'spine'").groupBy("key", "parent", "depth", "size").agg(F.min("conv_id").alias("conv_id"), *sums)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        below: dict[bytes, list[int]] = {}
        for batch in batches:
            rows = []
            for key, parent, depth, size, conv_id, convs, children, leaves, saved in batch.itertuples(index=False):
                more = below.pop(key, [0, 0, 0])
                children, leaves, saved = children + more[0], leaves + more[1], saved + more[2] + (convs - 1) * size
                leaves = leaves if children else 1
                if depth:
                    above = below.setdefault(parent, [0, 0, 0])
                    below[parent] = [above[0] + 1, above[1] + leaves, above[2] + saved]
                rows.append((key, parent, depth, conv_id, convs, children, leaves, saved))
            yield pd.DataFrame(rows, columns=["key", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"])

    deepest_first = nodes.repartition(1).sortWithinPartitions(F.col("depth").desc())
    return deepest_first.mapInPandas(add_up, "key binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")


def joined_ends(parts: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each spine node, ascending and joined by commas: key, ends_sha256."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, total = None, hashlib.sha256()
        for batch in batches:
            done = []
            for key, ids in zip(batch["key"], batch["ids"]):
                if last is not None and key != last:
                    done.append((last, total.hexdigest()))
                    total = hashlib.sha256()
                total.update((("," if key == last else "") + ids).encode())
                last = key
            yield pd.DataFrame(done, columns=["key", "ends_sha256"])
        if last is not None:
            yield pd.DataFrame({"key": [last], "ends_sha256": [total.hexdigest()]})

    pieces = parts.filter("kind = 'ends'").select("key", "shard", "piece", "ids")
    return pieces.repartition("key").sortWithinPartitions("key", "shard", "piece").select("key", "ids").mapInPandas(add_up, "key binary, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) adds conversations that may have no turns. Turns
    are ordered by ``turn``, null first, then by role and text, so repeated
    rows are turns of their own. Null roles and texts count as empty; rows
    without a conversation id are left out. An empty table has no nodes.

    Returns conv_id (the smallest of a node's conversations), depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (bytes that
    storing each node's last text once would save, over its subtree) and
    ends_sha256 (of the ids of the conversations that end there).
    """
    rows = stored(paths(turns, conversations), "conversation-paths")
    total = rows.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    # Ids split the copies of one conversation too.
    dealt = rows.repartitionByRange(1 + total // SHARD_TURNS, "path", "conv_id").sortWithinPartitions("path", "conv_id")

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.concat(batches, ignore_index=True) if (batches := list(batches)) else []
        if len(held):
            tree = Shard([list(path) for path in held["path"]], [list(sizes) for sizes in held["sizes"]], held["conv_id"].tolist())
            names = [field.split()[0] for field in PART.split(", ")]
            yield pd.DataFrame(tree.nodes(TaskContext.get().partitionId()), columns=names).astype({name: "Int64" for name in names if f"{name} long" in PART})

    parts = stored(dealt.mapInPandas(build, PART), "trie-shards")
    spines = stored(merged_spines(parts), "trie-spines")
    ends = joined_ends(parts).withColumnRenamed("key", "_key")
    above = spines.select(F.col("key").alias("_parent"), F.col("conv_id").alias("_parent_conv_id"))
    empty = hashlib.sha256().hexdigest()
    shared = spines.join(ends, F.col("key") == F.col("_key"), "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(empty)))
    shared = shared.join(above, F.col("parent") == F.col("_parent"), "left").withColumn("parent_conv_id", F.col("_parent_conv_id"))
    # A shard's nodes meet only the spine of that shard, so no parent gathers the children of all shards.
    own_spine = parts.filter("kind = 'spine'").select("shard", "key").join(above, F.col("key") == F.col("_parent"))
    by_shard = stored(own_spine.select("shard", F.col("key").alias("parent"), "_parent_conv_id"), "trie-shard-spines")
    whole = parts.filter("kind = 'node'")
    hanging = whole.filter("parent is not null").join(by_shard, ["shard", "parent"]).withColumn("parent_conv_id", F.col("_parent_conv_id"))
    return shared.select(*COLUMNS).unionByName(hanging.select(*COLUMNS)).unionByName(whole.filter("parent is null").select(*COLUMNS))
