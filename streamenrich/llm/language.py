"""Language identification by fusing evidence, each part weighed by what it has proved worth.

A text's letter triples give a likelihood for each language. Languages found
from the text alone, counted over all rows, tell how far the declared language
and the address suffix can be trusted, and which languages a host publishes.
A host's shares are smoothed towards those of its domain, and the domain's
towards those of the whole table. Bayes' rule joins the four.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamenrich.llm.tables import stored, text_key, whole_text

TRAINING_ROWS = 4_000  # of each language, about
TRIPLES = 1 << 14
TEXT_WEIGHT = 60  # letter triples that a whole text counts for, as neighbours are not independent
SMOOTHING = 20.0  # rows that a wider level counts for against a narrower one
LEAST_CHANCE = 0.5


def triples(text: str) -> np.ndarray:
    """The text's letter triples as numbers below ``TRIPLES``; without letters, none."""
    letters = "".join(c if c.isalpha() else " " for c in text.lower()) if not text.isascii() else text.lower()
    data = np.frombuffer(f" {letters} ".encode(), np.uint8).astype(np.int64)
    data = np.where((data < 128) & ((data < 97) | (data > 122)), 32, data)
    data = data[np.append(True, (data[1:] != 32) | (data[:-1] != 32))]
    if len(data) < 3:
        return np.zeros(0, np.int64)
    return (data[:-2] * 7919 + data[1:-1] * 311 + data[2:] * 17) % TRIPLES


def trained(rows: DataFrame) -> tuple[list[str], np.ndarray]:
    """Every declared language and the log-likelihood of each triple, from ``rows`` (doc_id, text, declared).

    Languages of up to ``TRAINING_ROWS`` rows are learnt from all of them, others from about as many, drawn by hash.
    """
    labelled = rows.filter("declared is not null and text <> ''").withColumn("number", F.xxhash64("doc_id", "text"))
    counts = labelled.groupBy("declared").agg(F.count("*").alias("rows"), F.min("number").alias("least"))
    last = F.when(F.col("rows") > TRAINING_ROWS, (TRAINING_ROWS / F.col("rows") * 2.0**64 - 2.0**63).cast("long")).otherwise(2**63 - 1)
    # The least number is always drawn, also where a language has many copies of few rows.
    counts = stored(counts.select("declared", "rows", F.greatest(last, "least").alias("last")), "language-rows")
    sample = labelled.join(F.broadcast(counts.drop("rows")), "declared").filter("number <= last").select("declared", "text")
    # Every task returns its own counts of all triples, so few tasks share the sample.
    drawn = counts.agg(F.sum(F.least("rows", F.lit(TRAINING_ROWS)))).first()[0] or 0
    sample = sample.repartition(1 + drawn // TRAINING_ROWS)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for declared, texts in batch.groupby("declared")["text"]:
                counts = sum(np.bincount(triples(text), minlength=TRIPLES) for text in texts)
                seen = np.flatnonzero(counts)
                yield pd.DataFrame({"declared": declared, "triple": seen, "n": counts[seen]})

    seen = sample.mapInPandas(count, "declared string, triple int, n long").groupBy("declared", "triple").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(seen["declared"].unique())
    table = np.full((TRIPLES, len(languages)), 0.5)
    table[seen["triple"], seen["declared"].map(languages.index).to_numpy(int)] += seen["n"]
    return languages, np.log(table / table.sum(0))


def likelihoods(text: Column, model: np.ndarray) -> Column:
    """Log-likelihood of a text under each language; null for a text without letters."""

    @F.pandas_udf("array<double>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def of(text: str) -> np.ndarray | None:
            found = triples(text)
            return model[found].mean(0) * min(len(found), TEXT_WEIGHT) if len(found) else None

        for texts in batches:
            yield pd.Series([of(text) for text in texts], dtype=object)

    return score(text)


def identified(rows: DataFrame) -> DataFrame:
    """The language of ``rows`` (doc_id, text, declared, suffix, host, domain).

    Returns doc_id, text_key, language, chance and kept. Rows whose text has no
    letters have no language and are not kept, nor are those whose best
    language has a chance below ``LEAST_CHANCE``. Null evidence counts as a
    value of its own. A table without declared languages identifies none.
    """
    rows = rows.withColumn("text", whole_text("text")).withColumn("declared", primary(F.col("declared")))
    languages, model = trained(rows.select("doc_id", "text", "declared"))
    if not languages:
        return rows.select("doc_id", text_key().alias("text_key"), F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("chance"), F.lit(False).alias("kept"))
    fields = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("declared", "suffix", "host", "domain")]
    scored = stored(rows.select("doc_id", text_key().alias("text_key"), *fields, likelihoods(F.col("text"), model).alias("text")), "language-scores")
    likeliest = F.array_position("text", F.array_max("text")).cast("int")
    votes = scored.filter("text is not null").withColumn("found", likeliest)
    counts = [F.count_if(F.col("found") == i + 1).alias(f"n{i}") for i in range(len(languages))]
    columns = F.array(*(F.col(f"n{i}").cast("double") for i in range(len(languages))))

    def shares(own: Column, wider: Column) -> Column:
        total = F.aggregate(own, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(own, wider, lambda n, share: (n + SMOOTHING * share) / (total + SMOOTHING))

    def by(*keys: str) -> DataFrame:
        return votes.groupBy(*keys).agg(*counts).select(*keys, columns.alias("own"))

    overall = by().first().own
    overall = [(n + 1) / (sum(overall) + len(overall)) for n in overall]
    table = F.array(*map(F.lit, overall))
    domains = by("domain").select("domain", shares(F.col("own"), table).alias("wider"))
    hosts = by("host", "domain").join(domains, "domain").select("host", "domain", shares(F.col("own"), F.col("wider")).alias("prior"))
    # How often each value of a field goes with each language, against how often it occurs at all.
    weighed = scored.join(stored(hosts, "host-languages"), ["host", "domain"], "left").withColumn("prior", F.coalesce("prior", table))
    for field in ("declared", "suffix"):
        lift = F.transform(shares(F.col("own"), table), lambda share: share)
        lift = F.zip_with(lift, table, lambda share, usual: F.log(share / usual)).alias(f"{field}_weight")
        weighed = weighed.join(stored(by(field).select(field, lift), f"{field}-weights"), field, "left")
    none = F.array(*[F.lit(0.0)] * len(languages))
    odds = F.zip_with("text", F.transform("prior", lambda share: F.log(share)), lambda a, b: a + b)
    for field in ("declared", "suffix"):
        odds = F.zip_with(odds, F.coalesce(f"{field}_weight", none), lambda a, b: a + b)
    weighed = weighed.select("doc_id", "text_key", odds.alias("odds")).withColumn("top", F.array_max("odds"))
    total = F.aggregate(F.transform("odds", lambda x: F.exp(x - F.col("top"))), F.lit(0.0), lambda a, b: a + b)
    language = F.element_at(F.array(*map(F.lit, languages)), F.array_position("odds", F.col("top")).cast("int"))
    chance = F.coalesce(1 / total, F.lit(0.0))
    found = weighed.select("doc_id", "text_key", F.when(F.col("odds").isNotNull(), language).alias("language"), chance.alias("chance"))
    return found.withColumn("kept", F.col("language").isNotNull() & (F.col("chance") >= LEAST_CHANCE))


def primary(tag: Column) -> Column:
    """The language of a tag such as ``pt-BR``, in lower case; null if it is empty."""
    return F.nullif(F.lower(F.regexp_extract(tag, "^ *([A-Za-z]*)", 1)), F.lit(""))


def of_documents(docs: DataFrame) -> DataFrame:
    """Evidence of ``docs`` (doc_id, text, lang, source): the source stands for host and domain."""
    return docs.select("doc_id", "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"), F.col("source").alias("domain"))


def of_pages(pages: DataFrame, host: Column) -> DataFrame:
    """Evidence of ``pages`` (page_id, html) on ``host``: text without markup, its lang attribute, suffix and domain."""
    hidden = F.regexp_replace("html", r"(?is)<(script|style|nav|footer)\b.*?</\1>", " ")
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([A-Za-z-]+)", 1)
    return pages.select(
        F.col("page_id").alias("doc_id"), F.regexp_replace(hidden, "<[^>]*>", " ").alias("text"), declared.alias("declared"),
        F.regexp_extract(host, r"\.([a-z]+)$", 1).alias("suffix"), host.alias("host"), F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
    )
