"""Toxicity of a text, from Kneser-Ney models of toxic and of ordinary documents.

Both models give the probability of a word after the word before it. A pair of
words counts once for every document that has it. Below pairs stand single
words, counted by how many different words they follow, so that a phrase that
is only copied often counts little. Words rare in one class take the counts that
both classes share. Expressions that the two models hardly tell apart, or that
few toxic documents hold, get the shared probability in both and cancel out.

What is left is the difference of the two log-likelihoods, divided by the
length of the text. A logistic curve, fitted on labelled documents that the
counts leave out, turns it into a chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamenrich.llm.tables import stored, text_key, whole_text

DISCOUNT = 0.75
LEAST_CONTEXTS = 4  # toxic documents of a pair, or words before a word, from which it has a probability of its own
LEAST_RATIO = 2.0  # difference of log-probabilities from which an expression tells the classes apart
MAX_EXPRESSIONS = 1 << 20  # of the strongest evidence, in the model that every task holds; the others are joined
CURVE_ROWS = 20_000  # labelled documents, at most, that the curve is fitted on
SMALL_LABELS = 2_000_000  # up to so many labels are sent to the documents, more are joined by sorting

START = 1
LETTERS = bytes(byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256))


def pairs(text: str) -> np.ndarray:
    """Each word of a text after the one before: two 32-bit hashes in one number; the first follows ``START``."""
    found = text.lower().encode().translate(LETTERS).split()
    words = np.fromiter(map(crc32, found), np.int64, len(found))
    return words | np.append(START, words[:-1])[: len(words)] << 32


def pair_counts(labelled: DataFrame) -> DataFrame:
    """In how many toxic and ordinary documents of ``labelled`` (text, toxic) each pair stands."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic, texts in batch.groupby("toxic")["text"]:
                found, documents = np.unique(np.concatenate([np.unique(pairs(text)) for text in texts]), return_counts=True)
                yield pd.DataFrame({"pair": found, "toxic": documents * int(toxic), "ordinary": documents * int(not toxic)})

    counted = labelled.select("text", "toxic").mapInPandas(count, "pair long, toxic int, ordinary int")
    return counted.groupBy("pair").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def discounted(count: Column, total: Column, kinds: Column, wider: Column) -> Column:
    """Kneser-Ney: what a discounted count leaves, and its share of what all discounts gave up."""
    own = F.greatest(count - DISCOUNT, F.lit(0.0)) / total + DISCOUNT * kinds / total * wider
    return F.when(total > 0, own).otherwise(wider)


def expressions(counts: DataFrame) -> DataFrame:
    """Pairs and words that tell toxic documents apart: ``key`` (a pair, or a word alone), ``ratio``, ``evidence``."""
    counts = stored(counts.withColumn("word", F.col("pair").bitwiseAND(0xFFFFFFFF)).withColumn("before", F.shiftrightunsigned("pair", 32)), "word-pairs")
    follows = [F.count_if(F.col(name) > 0).alias(name) for name in ("toxic", "ordinary")]
    words = stored(counts.groupBy("word").agg(*follows), "words")
    sums = words.agg(*(f(name).alias(f"{name}_{kind}") for name in ("toxic", "ordinary") for kind, f in (("total", F.sum), ("kinds", lambda n: F.count_if(F.col(n) > 0))))).first()
    if not sums.toxic_total or not sums.ordinary_total:
        return words.select(F.col("word").alias("key"), F.lit(0.0).alias("ratio"), F.lit(0.0).alias("evidence")).limit(0)
    shared = (F.col("toxic") + F.col("ordinary")) / (sums.toxic_total + sums.ordinary_total)
    chance = {name: discounted(F.col(name), F.lit(sums[f"{name}_total"]), F.lit(sums[f"{name}_kinds"]), shared) for name in ("toxic", "ordinary")}
    words = words.select("word", F.col("toxic").alias("contexts"), *(chance[name].alias(f"{name}_word") for name in chance))
    alone = words.select(F.col("word").alias("key"), "contexts", F.log(F.col("toxic_word") / F.col("ordinary_word")).alias("ratio"))

    attested = counts.filter(F.col("toxic") >= LEAST_CONTEXTS)
    after = counts.groupBy("before").agg(*(f.alias(f"{name}_{kind}") for name in chance for kind, f in (("total", F.sum(name)), ("kinds", F.count_if(F.col(name) > 0)))))
    both = attested.join(after, "before").join(words.drop("contexts"), "word")
    after_word = [discounted(F.col(name), F.col(f"{name}_total"), F.col(f"{name}_kinds"), F.col(f"{name}_word")) for name in chance]
    paired = both.select(F.col("pair").alias("key"), F.col("toxic").alias("contexts"), F.log(after_word[0] / after_word[1]).alias("ratio"))
    telling = alone.unionByName(paired).filter((F.col("contexts") >= LEAST_CONTEXTS) & (F.col("ratio") > LEAST_RATIO))
    return telling.select("key", "ratio", (F.col("ratio") * F.col("contexts")).alias("evidence"))


class Model:
    """Differences of log-likelihood by expression."""

    def __init__(self, table: pd.DataFrame):
        # The closing entry is larger than any key, so that a search always ends at an entry.
        table = table.sort_values("key")
        self.keys = np.append(table["key"].to_numpy(np.int64), np.iinfo(np.int64).max)
        self.ratios = np.append(table["ratio"].to_numpy(float), 0.0)

    def ratio(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ratios[at], 0.0)

    def difference(self, text: str) -> float:
        """Mean difference of the log-likelihoods over the words of a text; zero without words."""
        found = pairs(text)
        if not len(found):
            return 0.0
        return float(np.maximum(self.ratio(found), self.ratio(found & 0xFFFFFFFF)).mean())


def differences(text: Column, model: Model) -> Column:
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.difference).astype(float)

    return score(text)


def divided(found: DataFrame) -> tuple[Model, DataFrame | None]:
    """The model of the ``MAX_EXPRESSIONS`` expressions of the strongest evidence, and a table of the others, if there are any."""
    found = stored(found, "expressions")
    held = found.orderBy(F.desc("evidence"), "key").limit(MAX_EXPRESSIONS).toPandas()
    if len(held) < MAX_EXPRESSIONS:
        return Model(held), None
    key, evidence = int(held["key"].iloc[-1]), float(held["evidence"].iloc[-1])
    return Model(held), found.filter((F.col("evidence") < evidence) | ((F.col("evidence") == evidence) & (F.col("key") > key)))


def missing_differences(texts: DataFrame, model: Model, others: DataFrame) -> DataFrame:
    """What the expressions in ``others`` add to the differences that ``model`` finds: text_key, missing."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                found = [np.unique(pairs(text), return_counts=True) for text in part["text"]]
                pair = np.concatenate([kinds for kinds, _ in found])
                yield pd.DataFrame({
                    "text_key": np.repeat(part["text_key"].to_numpy(), [len(kinds) for kinds, _ in found]),
                    "pair": pair,
                    "share": np.concatenate([times / max(times.sum(), 1) for _, times in found]),
                    "held": np.maximum(model.ratio(pair), model.ratio(pair & 0xFFFFFFFF)),
                })

    found = texts.select(text_key().alias("text_key"), "text").mapInPandas(count, "text_key long, pair long, share double, held double")
    found = found.distinct().withColumn("word", F.col("pair").bitwiseAND(0xFFFFFFFF))  # copies of a text count once
    for name in ("pair", "word"):
        found = found.join(others.select(F.col("key").alias(name), F.col("ratio").alias(f"{name}_ratio")), name, "left")
    more = F.greatest("held", "pair_ratio", "word_ratio") - F.col("held")
    return found.groupBy("text_key").agg(F.sum(more * F.col("share")).alias("missing"))


def with_differences(rows: DataFrame, model: Model, others: DataFrame | None) -> DataFrame:
    """``rows`` with the ``difference`` of each text, by all expressions, in place of the text."""
    found = rows.select("*", differences(F.col("text"), model).alias("difference"), text_key().alias("text_key")).drop("text")
    if others is not None:
        found = found.join(missing_differences(rows, model, others), "text_key", "left")
        found = found.withColumn("difference", F.col("difference") + F.coalesce("missing", F.lit(0.0))).drop("missing")
    return found.drop("text_key")


def fitted_curve(differences: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through labelled differences, slightly held back."""
    scale = differences.std() or 1.0
    x = np.column_stack([differences / scale, np.ones(len(differences))])
    weights, held = np.zeros(2), np.diag([0.05, 0.05])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = (x * (chance * (1 - chance))[:, None]).T @ x + held
        weights = weights - np.linalg.solve(slope, x.T @ (chance - toxic) + held @ weights)
    return float(max(weights[0], 0.0) / scale), float(weights[1])


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of the documents that ``labels`` (doc_id, toxic) names, with their label; of several labels the highest holds."""
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    known = stored(known, "toxicity-labels")
    small = known.count() <= SMALL_LABELS
    return docs.select("doc_id", "text").join(F.broadcast(known) if small else known.hint("merge"), "doc_id")


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``score``, the chance that a text is toxic: doc_id, score.

    ``labels`` (doc_id, toxic) teaches the models; documents without a label
    count for nothing there. Null texts count as empty, and equal texts score
    alike. If the labels hold only one class, or none, all documents get the same
    score; without any label it is zero.
    """
    docs = docs.select("doc_id", whole_text("text").alias("text"))
    # By text, so that copies stand on the same side.
    for_curve = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    labelled = with_labels(docs, labels)
    model, others = divided(expressions(pair_counts(labelled.filter(~for_curve))))
    examples = with_differences(labelled.filter(for_curve), model, others)
    examples = examples.orderBy(F.xxhash64("doc_id")).limit(CURVE_ROWS).toPandas()
    slope, offset = fitted_curve(examples["difference"].to_numpy(float), examples["toxic"].to_numpy(float)) if len(examples) else (0.0, -30.0)
    found = with_differences(docs, model, others)
    return found.select("doc_id", (1 / (1 + F.exp(-(F.col("difference") * slope + offset)))).alias("score"))
