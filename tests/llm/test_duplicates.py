"""Duplicate detection against brute force on small made-up tables."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from streamenrich.llm import components, exact_dedup, fuse_filter, simhash, tables

# Made-up texts: repeats, near copies, nulls, empty and very long ones.
BASE = "the quick brown fox jumps over the lazy dog while seven green birds sing in the old garden by the river".split()


def _rows():
    rng = random.Random(5)
    texts = [None, "", " \t", "one", "One", "one two", "x" * 50_000, " ".join(BASE * 400)]
    for copy in range(60):
        words = BASE * 12
        for _ in range(copy % 4):
            words[rng.randrange(len(words))] = f"w{rng.randrange(50)}"
        texts.append(" ".join(words))
    texts += [" ".join(rng.choices(BASE, k=rng.randrange(1, 40))) for _ in range(100)]
    rows = [(i, text) for i, text in enumerate(texts + texts[:20] + texts[8:12] * 5)]
    rng.shuffle(rows)
    return rows + [(None, "one"), (None, "only here")]


def _plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(gram, seed=42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    rows = _rows()
    prints = [_plain_fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for _ in rows:
        before = list(group)
        for i, one in enumerate(prints):
            group[i] = min(group[j] for j, other in enumerate(prints) if (one ^ other).bit_count() <= 2)
        if group == before:
            break
    first = {}
    for (doc_id, _), member in zip(rows, group):
        first[member] = min((x for x in (first.get(member), doc_id) if x is not None), default=None)
    want = sorted((str(doc_id), f"{one:016x}", str(first[member])) for (doc_id, _), one, member in zip(rows, prints, group))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    got = simhash.near_duplicates(docs, 3, 2).collect()
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got) == want


def test_large_groups_link_as_small_ones():
    rng = np.random.default_rng(1)
    free = rng.choice(64, 21, replace=False)
    members = np.unique([np.bitwise_or.reduce(np.uint64(1) << rng.choice(free, 3).astype(np.uint64)) for _ in range(900)])
    large = simhash.linked_members(members, 2)
    pairs = np.bitwise_count(members[:, None] ^ members) <= 2
    assert len(members) > simhash.ALL_PAIRS
    assert (large[np.nonzero(pairs)[0]] == large[np.nonzero(pairs)[1]]).all()
    assert len(np.unique(large)) == 1


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, i) for i in range(1001, 1200)] + [(-5, 1100)]
    got = components.connected(spark.createDataFrame(chain + star + chain + [(7, 7)], "a long, b long"))
    assert {tuple(row) for row in got.collect()} == {(i, 0) for i in range(1, 61)} | {(i, -5) for i in range(1000, 1200)}
    assert components.connected(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("count", [0, 1, 2, 3, 10, 1000, 60_000])
def test_fuse_filter_holds_its_keys(count):
    rng = np.random.default_rng(count)
    keys = np.unique(rng.integers(0, 1 << 63, count).astype(np.uint64))
    fuse = fuse_filter.build(keys)
    assert fuse_filter.contains(fuse, keys).all()
    assert fuse_filter.contains(fuse, rng.integers(0, 1 << 63, 100_000).astype(np.uint64)).mean() < 0.006
    assert count < 60_000 or len(fuse) < 1.3 * count


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.unhex(F.substring(F.sha2(text, 256), 1, 2))])
def test_exact_groups_equal_brute_force(spark, digest):
    rows = _rows()
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(str(i), str(keep), len(ids), i == keep) for i in ids]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("clash"))
    got = exact_dedup.duplicates(docs, F.xxhash64("doc_id") % 2 == 0, digest)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in got.collect()) == sorted(want)


def test_digest_is_of_the_text(spark):
    docs = spark.createDataFrame([(1, "né"), (2, None)], "doc_id long, text string")
    got = {row.doc_id: bytes(row.digest).hex() for row in exact_dedup.duplicates(docs, F.lit(True)).collect()}
    assert got == {1: hashlib.sha256("né".encode()).hexdigest(), 2: hashlib.sha256(b"").hexdigest()}


def test_rows_are_removed_by_id_and_text(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (None, "a"), (None, None)], "doc_id long, text string")
    gone = docs.filter("text = 'a'").select("doc_id", tables.text_key().alias("text_key"))
    assert {tuple(row) for row in tables.without(docs, gone).collect()} == {(1, "b"), (None, None)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs, 3, 2).count() == 0
    assert exact_dedup.duplicates(docs, F.lit(True)).count() == 0
