"""URL rules as Bloom filter cascades: exact answers for every key of the corpus, without a join.

A rule is a host and a path prefix. The keys of a page are its host's suffixes,
each with the path cut to the lengths that rules have; the universe is every
key that the corpus holds. The first filter encodes the listed keys, the second
those other keys that pass it by mistake, the third the listed keys that pass
the second, and so on until no mistake is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamenrich.llm.tables import stored

BITS_PER_KEY = 12
PROBES = 6
MAX_FILTER_BYTES = 256 << 20

Level = tuple[int, np.ndarray]  # salt and 64-bit words


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From the host's end to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, F.lit("://"))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _positions(one: np.ndarray, two: np.ndarray, salt: int, bits: int) -> Iterator[np.ndarray]:
    for i in range(PROBES):
        mixed = one + (two | np.uint64(1)) * np.uint64(salt * PROBES + i + 1)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        yield (mixed ^ (mixed >> np.uint64(32))) % np.uint64(bits)


def _passes(level: Level, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    salt, words = level
    found = np.ones(len(one), bool)
    for position in _positions(one, two, salt, 64 * len(words)):
        found &= (words[position >> np.uint64(6)] >> (position & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def contains(cascade: list[Level], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether keys, given by two hashes each, are listed: the first filter that refuses a key tells its side."""
    listed, open_ = np.full(len(one), len(cascade) % 2 == 1), np.ones(len(one), bool)
    for i, level in enumerate(cascade):
        refused = open_ & ~_passes(level, one, two)
        listed[refused] = i % 2 == 1
        open_ &= ~refused
    return listed


def _encode(keys: DataFrame, salt: int) -> Level | None:
    count = keys.count()
    if not count:
        return None
    size = -(-count * BITS_PER_KEY // 64) + 1
    if 8 * size > MAX_FILTER_BYTES:
        raise ValueError(f"{count} keys need more than {MAX_FILTER_BYTES} bytes; divide the rules by host and filter each part")

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = np.zeros(size, np.uint64)
            for at in _positions(*_hashes(batch), salt, 64 * size):
                np.bitwise_or.at(own, at >> np.uint64(6), np.uint64(1) << (at & np.uint64(63)))
            used = np.flatnonzero(own)
            yield pd.DataFrame({"word": used, "bits": own[used].view(np.int64)})

    rows = keys.mapInPandas(words, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    level = np.zeros(size, np.uint64)
    level[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return salt, level


def _hashes(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return tuple(batch[name].to_numpy(np.int64).view(np.uint64) for name in ("one", "two"))


def build(listed: DataFrame, others: DataFrame) -> list[Level]:
    """The cascade that tells ``listed`` from ``others``, each with distinct keys as two hashes (one, two)."""
    cascade: list[Level] = []
    while level := _encode(listed, len(cascade)):
        cascade.append(level)

        def passing(batches: Iterator[pd.DataFrame], level: Level = level) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch[_passes(level, *_hashes(batch))]

        listed, others = stored(others.mapInPandas(passing, others.schema), "cascade-level"), listed
    return cascade


def _two_hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key).alias("one"), F.xxhash64(key, F.lit("second")).alias("two")


def judge(pages: DataFrame, rules: dict[str, str], default: str = "allow") -> DataFrame:
    """Judge ``pages`` (page_id, url) by ``rules``: host and path prefix, mapped to "allow" or "block".

    A rule fits its host and all subdomains; the longest that fits decides, and
    ``default`` holds where none does. Returns page_id, host, path, rule and
    verdict. A url that is null or has no ``://`` has an empty host and path.
    """
    spark = pages.sparkSession
    url = F.coalesce("url", F.lit(""))
    lengths = sorted({len(rule) - rule.index("/") for rule in rules})
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    cuts = F.filter(F.array(*map(F.lit, lengths)), lambda length: length <= F.length("path"))
    keys = F.flatten(F.transform(suffixes, lambda suffix: F.transform(cuts, lambda length: F.concat(suffix, F.substring(F.col("path"), F.lit(1), length)))))
    found = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path")).withColumn("keys", keys)

    listed = spark.createDataFrame(sorted(rules.items()), "key string, verdict string")
    universe = found.select(F.explode("keys").alias("key")).distinct()
    marked = universe.join(listed, "key", "left").select(*_two_hashes(F.col("key")), "verdict")
    marked = stored(marked, "url-keys")
    blocked, allowed = (marked.filter(F.col("verdict") == verdict).drop("verdict") for verdict in ("block", "allow"))
    is_listed = build(marked.filter("verdict is not null").drop("verdict"), marked.filter("verdict is null").drop("verdict"))
    is_blocked = build(blocked, allowed)

    @F.pandas_udf("array<int>")
    def verdicts(one: pd.Series, two: pd.Series) -> pd.Series:
        """Of each key 0: no rule, 1: allow, 2: block."""
        counts = one.map(len).to_numpy()
        first, second = (np.concatenate([np.zeros(0, np.int64), *side]).astype(np.int64).view(np.uint64) for side in (one, two))
        found = contains(is_listed, first, second) * (1 + contains(is_blocked, first, second).astype(np.int32))
        return pd.Series(np.split(found, np.cumsum(counts)[:-1])) if len(counts) else pd.Series([], dtype=object)

    hashes = F.transform("keys", lambda key: _two_hashes(key)[0]), F.transform("keys", lambda key: _two_hashes(key)[1])
    pairs = F.zip_with("keys", verdicts(*hashes), lambda key, verdict: F.struct(key.alias("keys"), verdict.alias("verdict")))
    fitting = F.filter(pairs, lambda pair: pair["verdict"] > 0)
    longest = F.array_max(F.transform(fitting, lambda pair: F.struct(F.length(pair["keys"]).alias("length"), pair["keys"].alias("rule"), pair["verdict"].alias("verdict"))))
    judged = found.withColumn("fit", longest)
    verdict = F.when(F.col("fit.verdict") == 2, "block").when(F.col("fit.verdict") == 1, "allow").otherwise(default)
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"))
