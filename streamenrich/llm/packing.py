"""Best-fit packing of documents into training sequences of several permitted lengths.

Pieces are placed from the longest to the shortest, each into the open bin
with the least room that takes it. Where none does, a bin opens. For every
permitted length it is tried out how far the pieces that are left would fill
it, and the length with the least cost for each token opens. In the end every
bin shrinks to the smallest permitted length that holds its contents.
Pieces are dealt evenly to packing groups of bounded size by a hash, so groups
pack side by side and a repeated task packs the same way.
"""

from __future__ import annotations

import base64
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamenrich.llm.bpe import PIECES

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
# What training on a sequence costs, in tokens: a fixed part, one for each token, and
# attention, which grows with the square and equals the rest at ATTENTION_LENGTH.
SEQUENCE_COST = 64
ATTENTION_LENGTH = 24_576
GROUP_ROWS = 20_000


def token_count(text: Column, ranks: str) -> Column:
    """How many tokens a text has; ``ranks`` is the text of a byte-level BPE rank file."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines())
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        encoding = tiktoken.Encoding("sequence lengths", pat_str=PIECES, mergeable_ranks=merges, special_tokens={})
        for texts in batches:
            yield texts.map(lambda text: len(encoding.encode_ordinary(text)))

    return count(text)


def cost(length: int) -> float:
    """What a sequence of ``length`` tokens costs to train on, full or not."""
    return SEQUENCE_COST + length + length * length / ATTENTION_LENGTH


def filled(room: int, ascending: list[int], left: int) -> int:
    """Tokens that best fit puts into ``room`` from the ``left`` shortest pieces, longest first."""
    free = room
    while free and (left := bisect_right(ascending, free, 0, left)) and ascending[left - 1]:
        left -= 1
        free -= ascending[left]
    return room - free


def pack(lengths: np.ndarray, permitted: tuple[int, ...] = SEQUENCE_LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For pieces no longer than the largest permitted length: bin, start within it, and the bin's length."""
    order = np.argsort(-lengths, kind="stable")
    ascending = np.sort(lengths).tolist()
    bins, starts = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used: list[int] = []
    room: list[tuple[int, int]] = []  # free tokens and bin, ascending
    for placed, piece in enumerate(order.tolist(), 1):
        length = int(lengths[piece])
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, chosen = room.pop(at)
        else:
            fitting = [one for one in permitted if one >= length]
            left = len(ascending) - placed
            free = min(fitting, key=lambda one: (cost(one) / max(1, length + filled(one - length, ascending, left)), one))
            chosen = len(used)
            used.append(0)
        bins[piece], starts[piece] = chosen, used[chosen]
        used[chosen] += length
        if free > length:
            insort(room, (free - length, chosen))
    final = np.array(permitted)[np.searchsorted(permitted, used)] if used else np.zeros(0, np.int64)
    return bins, starts, final[bins]


def packed(docs: DataFrame, permitted: tuple[int, ...] = SEQUENCE_LENGTHS) -> DataFrame:
    """Pack ``docs`` (doc_id, text_key, n_tokens) into sequences.

    Returns one row per piece: doc_id, piece_start and piece_tokens within the
    document, sequence_id, sequence_length and sequence_start within the
    sequence. A document longer than the largest length is cut into pieces of
    that length; one without tokens has a single empty piece. A null count
    counts as zero.
    """
    permitted = tuple(sorted(permitted))
    largest = permitted[-1]
    tokens = F.coalesce("n_tokens", F.lit(0)).cast("long")
    begins = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(tokens - 1, F.lit(0)), F.lit(largest).cast("long")))
    pieces = docs.select("doc_id", "text_key", tokens.alias("n_tokens"), begins.alias("piece_start"))
    pieces = pieces.withColumn("piece_tokens", F.least(F.col("n_tokens") - F.col("piece_start"), F.lit(largest))).drop("n_tokens")
    groups = 1 + pieces.count() // GROUP_ROWS
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "text_key", "piece_start"), F.lit(groups)))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["piece_tokens", "doc_id", "text_key", "piece_start"]).reset_index(drop=True)
        bins, starts, sizes = pack(rows["piece_tokens"].to_numpy(), permitted)
        names = rows["group"].astype(str) + "-" + pd.Series(bins).astype(str)
        return rows.assign(sequence_id=names, sequence_length=sizes, sequence_start=starts)[columns]

    columns = ["doc_id", "piece_start", "piece_tokens", "sequence_id", "sequence_length", "sequence_start"]
    # Ids pass as text: whole numbers in a column with nulls would become floats.
    kind = dict(docs.dtypes)["doc_id"]
    filled = dealt.withColumn("doc_id", F.col("doc_id").cast("string")).groupBy("group").applyInPandas(
        fill, "doc_id string, piece_start long, piece_tokens long, sequence_id string, sequence_length long, sequence_start long"
    )
    return filled.withColumn("doc_id", F.col("doc_id").cast(kind))
