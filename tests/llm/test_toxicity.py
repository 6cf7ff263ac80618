"""Toxicity on held-out documents, and the counts below it against plain ones."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from streamenrich.llm import toxicity

# Made-up words; the harsh ones stand for insults.
PLAIN = [a + b for a in ("ba", "do", "ki", "lu", "me", "no", "pa", "ri") for b in ("n", "st", "lo", "mi", "ra", "te", "ko", "s")]
HARSH = ["grolk", "vrazz", "übelk", "skumpf"]


def made_up(number: int, toxic: bool) -> str:
    rng = random.Random(number)
    words = rng.choices(PLAIN, k=rng.randint(20, 200))
    for at in range(0, len(words), 15) if toxic else ():
        words[at] = rng.choice(HARSH)
    return " ".join(words).capitalize() + "."


@pytest.fixture(scope="module")
def corpus():
    return [(i, made_up(i, i % 6 == 0), int(i % 6 == 0)) for i in range(900)]


def test_held_out_documents(spark, corpus):
    odd = [(-1, None, 0), (-2, "", 0), (None, "no id", 0), (-3, "!!! 123", 0), (-4, "banana " * 300_000, 0), (5, corpus[5][1], 0)]
    docs = spark.createDataFrame([(*row, 0.5, "x") for row in corpus + odd], "doc_id long, text string, n int, score double, toxic string")
    labels = [(i, toxic, "x") for i, _, toxic in corpus if i % 4] + [(1, None, "x"), (None, 1, "x"), (10**9, 1, "x")]
    found = toxicity.scored(docs, spark.createDataFrame(labels, "doc_id long, toxic int, text string")).collect()
    assert len(found) == len(corpus) + len(odd) and all(0 <= row.score <= 1 for row in found)
    toxic = {i: kind for i, _, kind in corpus}
    right = [(row.score >= 0.5) == toxic[row.doc_id] for row in found if row.doc_id in toxic and row.doc_id % 4 == 0]
    assert sum(right) / len(right) > 0.97
    assert all(row.score < 0.5 for row in found if row.doc_id is None or row.doc_id < 0)


@pytest.mark.parametrize("label", [None, 0, 1])
def test_labels_of_one_class(spark, corpus, label):
    docs = spark.createDataFrame([row[:2] for row in corpus[:20]], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i in range(20 if label is not None else 0)], "doc_id long, toxic int")
    scores = {row.score for row in toxicity.scored(docs, labels).collect()}
    assert len(scores) == 1 and (scores.pop() >= 0.5) == (label == 1)


def test_pairs_count_once_for_each_document(spark, corpus):
    rows = [(text, bool(toxic)) for _, text, toxic in corpus[:60]]
    found = toxicity.pair_counts(spark.createDataFrame(rows, "text string, toxic boolean")).collect()
    counts = {kind: Counter() for kind in (True, False)}
    for text, toxic in rows:
        words = text.lower().replace(".", "").split()
        counts[toxic].update(set(zip([None, *words], words)))
    assert sorted((row.toxic, row.ordinary) for row in found) == sorted((counts[True][pair], counts[False][pair]) for pair in counts[True] | counts[False])


def test_expressions_beyond_the_model_count_as_well(spark, corpus, monkeypatch):
    docs = spark.createDataFrame([row[:2] for row in [*corpus, *corpus[:30], (-1, None), (-2, "!")]], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in corpus if i % 4], "doc_id long, toxic int")
    whole = sorted(map(tuple, toxicity.scored(docs, labels).collect()))
    monkeypatch.setattr(toxicity, "MAX_EXPRESSIONS", 2)
    divided = sorted(map(tuple, toxicity.scored(docs, labels).collect()))
    assert [row[0] for row in divided] == [row[0] for row in whole]
    assert [row[1] for row in divided] == pytest.approx([row[1] for row in whole], abs=1e-6)
