"""Infilling examples against a plain replay with a regular expression, and their exact restoration."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from streamenrich.llm import infill

UNIT = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")
# Made-up texts: white space of all kinds, wide characters around block borders, marks inside the text.
TEXTS = [
    None, "", " ", "\n\t ", "a", " a", "a ", "a  b \n", "one two three four", "é ü 漢字\r\n😀 x", "half <P mark <", "has <S> inside",
    "x" * 9_000, "ä" * 4_095 + " b", "a" * 4_095 + " b c", "a" * 4_096 + " b c", " " * 5_000 + "z", "word " * 50_000, "😀 " * 3_000,
]


def replayed(doc_id, text, percent, suffix_first) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:start], units[start:end], units[end:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text
    if draws[3] % 100 < suffix_first:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent", [100, 40])
def test_examples_equal_a_replay(spark, percent):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS * 4)] + [(3, "a", "x"), (None, "no id at all", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = infill.rearranged(docs, 7, percent, 60).withColumn("restored", infill.restored(F.col("output"), F.col("form"))).collect()
    assert sorted(map(repr, (tuple(row)[:-1] for row in found))) == sorted(repr(replayed(*row[:2], percent, 60)) for row in rows)
    assert sorted(row.restored for row in found) == sorted(row[1] or "" for row in rows)


def test_no_documents(spark):
    assert infill.rearranged(spark.createDataFrame([], "doc_id long, text string"), 7, 50, 50).count() == 0
