"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a
text's word shingles. It is cut into blocks; fingerprints within ``max_bits``
of each other agree on all but ``max_bits`` of the blocks, whichever these
are, so for every such choice of blocks the fingerprints are joined on the
blocks that are left and the distance is then verified. Only distinct
fingerprints take part, and a group that agrees on its kept blocks can't
exceed two to the power of the free bits. Groups report one link per member,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamenrich.llm.components import connected
from streamenrich.llm.tables import stored, text_key, whole_text

HASH_SEED = 42
BLOCKS = 6
ALL_PAIRS = 512


def text_fingerprint(text: str, shingle_words: int) -> int:
    """The fingerprint as a signed integer; zero for a text without words.

    Words are split at ASCII white space and compared without the case of A-Z.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), map(b" ".join, shingles)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at : at + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return of(text)


def kept_bits(max_bits: int, blocks: int = BLOCKS) -> list[int]:
    """For each choice of ``max_bits`` free blocks, a mask of the bits in the others."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(masks, blocks - max_bits)]


def linked_members(members: np.ndarray, max_bits: int) -> np.ndarray:
    """For distinct fingerprints of one group, the position of the first member each is linked to."""
    count = len(members)
    if count <= ALL_PAIRS:
        one, other = np.nonzero(np.triu(np.bitwise_count(members[:, None] ^ members) <= max_bits, 1))
    else:
        # Look each member up with every few of the group's varying bits flipped.
        order = np.argsort(members)
        varying = int(np.bitwise_or.reduce(members ^ members[0]))
        bits = [1 << i for i in range(64) if varying >> i & 1]
        pairs = []
        for flips in (flips for n in range(1, max_bits + 1) for flips in combinations(bits, n)):
            wanted = members ^ np.uint64(sum(flips))
            at = order[np.minimum(np.searchsorted(members, wanted, sorter=order), count - 1)]
            found = np.flatnonzero((members[at] == wanted) & (at > np.arange(count)))
            pairs.append((found, at[found]))
        one, other = (np.concatenate(side) for side in zip(*pairs))
    first = np.arange(count)
    while True:
        least = np.minimum(first[one], first[other])
        if (least == first[one]).all() and (least == first[other]).all():
            return first
        np.minimum.at(first, one, least)
        np.minimum.at(first, other, least)
        first = first[first]


def links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprints`` within ``max_bits`` of each other."""

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def within(groups: pd.Series) -> pd.Series:
        found = []
        for group in groups:
            members = np.asarray(group, np.int64)
            first = linked_members(members.view(np.uint64), max_bits)
            moved = np.flatnonzero(first != np.arange(len(members)))
            found.append([{"a": int(members[i]), "b": int(members[first[i]])} for i in moved])
        return pd.Series(found)

    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in kept_bits(max_bits)]
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(mask).alias("bits")) for i, mask in enumerate(masks))))
    groups = fingerprints.select("fingerprint", keys.alias("key")).groupBy("key").agg(F.collect_list("fingerprint").alias("members"))
    return groups.filter(F.size("members") > 1).select(F.inline(within("members")))


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Groups of near-duplicate ``docs`` (doc_id, text).

    Returns one row per document: doc_id, text_key, fingerprint (16 hex
    digits) and component_id, the smallest doc_id that can be reached over
    links of at most ``max_bits`` differing bits. Null texts count as empty;
    texts without words have fingerprint zero and are linked like others.
    Null ids are passed over unless a group has no other.
    """
    rows = docs.select("doc_id", text_key().alias("text_key"), fingerprint(whole_text("text"), shingle_words).alias("fingerprint"))
    rows = stored(rows, "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected(links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    members = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(members.join(firsts, "root").select("fingerprint", "component_id"), "components")
    return rows.join(named, "fingerprint").select(
        "doc_id", "text_key", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
