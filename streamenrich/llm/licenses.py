"""Licence notices in documents, found by conditional compression and comparing words.

In documents that speak of licences, the words of every template are aligned
with those of the text, however its lines are wrapped. A notice may bring words
around it, but may lack or change hardly any of the template's, and none that
holds a number. Its lines are compressed alone and with the template as a raw
dictionary; where notices overlap, the one whose template saves most stands.
Other lines that speak of licences are reported with the closest template that
saves bytes, unconfirmed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamenrich.llm.tables import whole_text

# Common short notices of public licences.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "MIT": "Released under the MIT License",
    "MIT text": (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software"
    ),
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "BSD text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "all rights reserved": "All rights reserved",
}
MARK = r"(?i)licen[sc]|copyright|all\W+rights\W+reserved|hereby\W+granted|redistribution"
MOST_MISSING = 0.1
WORD = r"[\w.-]*\w"


def words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def alignment(text: np.ndarray, template: np.ndarray) -> np.ndarray:
    """Fewest words missing or added when the first i template words end at the text's word j: (i, j)."""
    steps = np.arange(len(text) + 1)
    costs = np.zeros((len(template) + 1, len(text) + 1), np.int64)
    for i, word in enumerate(template):
        row = costs[i] + 1
        row[1:] = np.where(text == word, np.minimum(row[1:], costs[i, :-1]), row[1:])
        costs[i + 1] = np.minimum.accumulate(row - steps) + steps
    return costs


def differences(costs: np.ndarray, text: np.ndarray, template: np.ndarray, end: int) -> tuple[int, list[int], list[int]]:
    """Where the alignment that ends at ``end`` starts, and the places of missing template words and added text words."""
    i, j, missing, added = len(template), end, [], []
    while i:
        if j and text[j - 1] == template[i - 1] and costs[i, j] == costs[i - 1, j - 1]:
            i, j = i - 1, j - 1
        elif costs[i, j] == costs[i - 1, j] + 1:
            i -= 1
            missing.append(i)
        else:
            j -= 1
            added.append(j)
    return j, missing[::-1], added[::-1]


class Matcher:
    def __init__(self, templates: dict[str, str] = TEMPLATES):
        self.words = {name: words(text) for name, text in templates.items()}
        self.numbers = {word: i for i, word in enumerate(sorted(set().union(*self.words.values())))}
        self.numbered = {name: self.number(found) for name, found in self.words.items()}
        self.longest = max(map(len, self.words.values()))
        self.alone = zstandard.ZstdCompressor(level=3)
        self.given = {
            name: zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for name, text in templates.items()
        }

    def number(self, found: list[str]) -> np.ndarray:
        return np.array([self.numbers.get(word, -1) for word in found], np.int64)

    def saved(self, text: str, name: str) -> int:
        data = text.encode()
        return len(self.alone.compress(data)) - len(self.given[name].compress(data))

    def compared(self, found: list[str], name: str, most: float | None = None) -> Iterator[tuple[int, int, list[str], list[str]]]:
        """Start, end, missing and added words of each place with at most ``most`` changes, or of the closest one."""
        text, template = self.number(found), self.numbered[name]
        if most is not None and np.isin(template, text, invert=True).sum() > most:
            return
        costs = alignment(text, template)
        fits = np.flatnonzero(costs[-1] <= (costs[-1].min() if most is None else most))
        # One notice fits at neighbouring ends; the first of the best is its own.
        places = np.split(fits, np.flatnonzero(np.diff(fits) > 1) + 1) if len(fits) else []
        for ends in places[:1] if most is None else places:
            end = int(ends[np.argmin(costs[-1, ends])])
            start, missing, added = differences(costs, text, template, end)
            yield start, end, [self.words[name][i] for i in missing], [found[j] for j in added]

    def notices(self, text: str) -> list[dict]:
        """Confirmed notices, and other lines that speak of licences."""
        lines = text.split("\n")
        by_line = [words(line) for line in lines]
        found = [word for line in by_line for word in line]
        line_of = np.repeat(np.arange(len(lines)), [len(line) for line in by_line])
        fitting = []
        for name, template in self.words.items():
            for start, end, missing, added in self.compared(found, name, MOST_MISSING * len(template)):
                if not any(c.isdigit() for word in missing for c in word):
                    first, last = int(line_of[start]), int(line_of[end - 1])
                    saved = self.saved("\n".join(lines[first : last + 1]), name)
                    fitting.append((-saved, len(missing) + len(added), -len(template), name, start, end, first, last, missing, added))
        taken, confirmed = np.zeros(len(found), bool), []
        for saved, _, _, name, start, end, first, last, missing, added in sorted(fitting):
            if not taken[start:end].any():
                taken[start:end] = True
                confirmed.append((start, first, last, {"license": name, "saved_bytes": -saved, "missing": missing, "added": added, "confirmed": True}))

        marked = np.zeros(len(lines), bool)
        breaks = np.cumsum([len(line) + 1 for line in lines]) - 1
        for mark in re.finditer(MARK, text):
            marked[np.searchsorted(breaks, mark.start()) : np.searchsorted(breaks, mark.end() - 1) + 1] = True
        for _, first, last, _ in confirmed:
            marked[first : last + 1] = True
        rows, waiting = [], sorted(confirmed, key=lambda notice: notice[0])[::-1]
        numbers = np.flatnonzero(marked)
        for block in np.split(numbers, np.flatnonzero(np.diff(numbers) > 1) + 1):
            if not len(block):
                continue
            free, end = int(block[0]), int(block[-1])
            if not waiting or waiting[-1][1] > end:
                rows.append({"first_line": free, "last_line": end, **self.closest(lines, by_line, free, end)})
            while waiting and waiting[-1][1] <= end:
                # Marked lines beside a notice, such as the owner's, belong to it.
                _, first, last, notice = waiting.pop()
                more = waiting and waiting[-1][1] <= end
                rows.append({"first_line": min(free, first), "last_line": last if more else end, **notice})
                free = last + 1
        return rows

    def closest(self, lines: list[str], by_line: list[list[str]], first: int, last: int) -> dict:
        """The template that the lines, with as many words around them as a template has, come closest to."""
        block = "\n".join(lines[first : last + 1])
        saved = {name: self.saved(block, name) for name in self.words}
        before = [word for line in by_line[max(0, first - self.longest) : first] for word in line][-self.longest :]
        after = [word for line in by_line[last + 1 : last + 1 + self.longest] for word in line][: self.longest]
        near = before + [word for line in by_line[first : last + 1] for word in line] + after
        judged = []
        for name in [name for name in saved if saved[name] > 0] or [max(saved, key=saved.get)]:
            _, _, missing, added = next(self.compared(near, name))
            judged.append((len(missing) + len(added), -saved[name], name, missing, added))
        _, _, name, missing, added = min(judged)
        return {"license": name, "saved_bytes": saved[name], "missing": missing, "added": added, "confirmed": False}


def scan(docs: DataFrame) -> DataFrame:
    """Licence notices of ``docs`` (doc_id, text): one row each, none for documents without any.

    Returns doc_id, first_line and last_line (from 0), license, saved_bytes,
    missing and added words, and confirmed. Null texts count as empty.
    """
    marked = docs.select("doc_id", whole_text("text").alias("text")).filter(F.col("text").rlike(MARK))

    @F.pandas_udf("array<struct<first_line: int, last_line: int, license: string, saved_bytes: int, missing: array<string>, added: array<string>, confirmed: boolean>>")
    def notices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher()
        for texts in batches:
            yield texts.map(matcher.notices)

    return marked.select("doc_id", F.inline(notices("text")))
