"""Fill-in-the-middle examples: texts cut at word boundaries and put in another order.

A unit is a word with the white space before it, or white space at the end of
the text. Counts of units and characters are kept per block of ``BLOCK`` bytes
in a Fenwick tree; a descent by powers of two finds the block of each cut, and
only that block is searched for the boundary itself. Memory beside the text
stays small, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamenrich.llm.tables import whole_text

BLOCK = 1 << 12
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class CutFinder:
    """Finds where the first k units of a text end."""

    def __init__(self, text: str):
        self.data = np.frombuffer(text.encode(), np.uint8)
        blocks = -(-len(self.data) // BLOCK)
        self.tree = np.zeros((blocks + 1, 2), np.int64)
        for block in range(blocks):
            self.tree[block + 1] = len(self.unit_ends(block)), self.characters(block, BLOCK)
        self.units = int(self.tree[:, 0].sum())
        for at in range(1, blocks + 1):
            above = at + (at & -at)
            if above <= blocks:
                self.tree[above] += self.tree[at]

    def unit_ends(self, block: int) -> np.ndarray:
        """Where units end in a block, as bytes counted from its start."""
        part = self.data[block * BLOCK : (block + 1) * BLOCK + 1]
        last = len(part) <= BLOCK
        spaces = np.append(IS_SPACE[part], True) if last else IS_SPACE[part]
        ends = np.flatnonzero(~spaces[:-1] & spaces[1:]) + 1
        if last and len(part) and spaces[-2]:
            ends = np.append(ends, len(part))
        return ends

    def characters(self, block: int, size: int) -> int:
        """Characters that start in the first ``size`` bytes of a block."""
        part = self.data[block * BLOCK : block * BLOCK + min(size, BLOCK)]
        return int(np.count_nonzero((part & 0xC0) != 0x80))

    def characters_of(self, units: int) -> int:
        """How many characters the first ``units`` units hold."""
        if not units:
            return 0
        at, before = 0, np.zeros(2, np.int64)
        step = 1 << (len(self.tree) - 1).bit_length()
        while step := step >> 1:
            if at + step < len(self.tree) and before[0] + self.tree[at + step][0] < units:
                at += step
                before = before + self.tree[at]
        end = int(self.unit_ends(at)[units - 1 - before[0]])
        return int(before[1]) + self.characters(at, end)


def cuts(text: Column, one: Column, other: Column) -> Column:
    """``n`` units of a text, and the characters before and between the cuts after ``one`` and ``other`` mod n+1 units."""

    @F.pandas_udf("n long, prefix_chars long, middle_chars long")
    def find(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, ones, others in batches:
            rows = []
            for text, *at in zip(texts, ones, others):
                finder = CutFinder(text)
                start, end = (finder.characters_of(k) for k in sorted(k % (finder.units + 1) for k in at))
                rows.append((finder.units, start, end - start))
            yield pd.DataFrame(rows, columns=["n", "prefix_chars", "middle_chars"])

    return find(text, one, other)


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the document's id only; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def rearranged(docs: DataFrame, seed: int, percent: int, suffix_first_percent: int) -> DataFrame:
    """``docs`` (doc_id, text) as infilling examples: doc_id, n, form, prefix_chars, middle_chars, output.

    ``percent`` of the documents are rearranged, ``suffix_first_percent`` of
    those with the suffix first (``spm``), the others with the prefix first
    (``psm``). The rest stay ``plain``, and so do empty texts and texts that
    contain one of the marks. Null texts count as empty; rows of equal id and
    text get equal examples.
    """
    one, other, chosen, order = draws(F.col("doc_id"), seed)
    rows = docs.select("doc_id", whole_text("text").alias("text"))
    plain = (F.col("text") == "") | F.col("text").rlike(MARKS) | (chosen % 100 >= percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    found = rows.withColumn("form", form).withColumn("cuts", cuts(F.col("text"), one, other))
    start, size = (F.col(f"cuts.{name}").cast("int") for name in ("prefix_chars", "middle_chars"))
    parts = [F.substring("text", F.lit(1), start), F.substring("text", start + 1, size), F.substring("text", start + size + 1, F.length("text"))]
    prefix, middle, suffix = (F.concat(F.lit(mark), part) for mark, part in zip((PREFIX, MIDDLE, SUFFIX), parts))
    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
    moved = F.col("form") != "plain"
    return found.select(
        "doc_id", F.col("cuts.n").alias("n"), "form",
        F.when(moved, F.col("cuts.prefix_chars")).alias("prefix_chars"), F.when(moved, F.col("cuts.middle_chars")).alias("middle_chars"),
        output.otherwise(F.concat(suffix, prefix, middle)).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, MARKS, -1)
    first, second, middle = (F.element_at(parts, i) for i in (2, 3, 4))
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))
