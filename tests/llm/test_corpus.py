"""Neighbours, packing, languages, licences and the pipeline on small tables."""

from __future__ import annotations

import os
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from streamenrich.llm import language, licenses, packing, queries


def _exact(ids, vectors, asked, count):
    found = []
    for query in asked:
        scores = sorted((-sum(float(a) * float(b) for a, b in zip(vectors[query], vector)), i) for i, vector in zip(ids, vectors.values()) if i != query)
        found += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:count])]
    return found


def test_packing_wastes_little_and_overlaps_nothing():
    lengths = (np.random.default_rng(0).lognormal(6, 1.2, 5000).astype(int) + 1).clip(1, 8192)
    bins, starts, sizes = packing.pack(lengths)
    ends = {}
    for i in np.lexsort((starts, bins)):
        assert starts[i] == ends.get(bins[i], 0)
        ends[bins[i]] = starts[i] + lengths[i]
        assert ends[bins[i]] <= sizes[i] and sizes[i] in packing.SEQUENCE_LENGTHS
    capacity = sum({b: s for b, s in zip(bins, sizes)}.values())
    assert lengths.sum() > 0.98 * capacity


def _least_cost(lengths, sums=()):
    """The cheapest way to share out the pieces, by trying all."""
    if not lengths:
        return sum(packing.cost(min(size for size in packing.SEQUENCE_LENGTHS if size >= used)) for used in sums)
    first, rest = lengths[0], lengths[1:]
    ways = [(*sums[:i], sums[i] + first, *sums[i + 1 :]) for i in range(len(sums)) if sums[i] + first <= packing.SEQUENCE_LENGTHS[-1]]
    return min(_least_cost(rest, way) for way in [*ways, (*sums, first)])


def test_packing_is_near_the_least_cost():
    rng = np.random.default_rng(5)
    ratios = []
    for _ in range(60):
        lengths = rng.integers(1, 3_000, 6)
        bins, _, sizes = packing.pack(lengths)
        ratios.append(sum(map(packing.cost, dict(zip(bins.tolist(), sizes.tolist())).values())) / _least_cost(lengths.tolist()))
    assert min(ratios) > 0.9999 and np.mean(ratios) < 1.05 and max(ratios) < 1.3


def test_packing_opens_the_size_that_pieces_fill():
    sizes = lambda lengths: set(packing.pack(np.array(lengths))[2].tolist())
    assert sizes([1_000] * 500) == {1024}
    assert sizes([1_500, 540] * 200) == {2048}
    assert 8192 in sizes([1_150] * 700)  # seven fill it; fewer would leave much of a shorter one empty
    mixed = np.random.default_rng(1).lognormal(6, 1.2, 5_000).astype(int).clip(1, 8192)
    assert sizes(mixed) >= {1024, 2048, 4096, 8192}


def test_packing_covers_every_token(spark):
    rows = [(1, 0, 20_000), (1, 0, 20_000), (2, 1, 0), (3, 2, None), (None, 3, 8192), (4, 4, 8193), (2**60, 5, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text_key long, n_tokens long").withColumn("group", F.lit("clash"))
    got = packing.packed(docs).groupBy("doc_id").agg(F.sum("piece_tokens").alias("n"), F.count("*").alias("pieces")).collect()
    assert {tuple(r) for r in got} == {(1, 40_000, 6), (2, 0, 1), (3, 0, 1), (None, 8192, 1), (4, 8193, 2), (2**60, 7, 1)}
    assert packing.packed(docs.limit(0)).count() == 0


def test_languages_of_held_out_rows(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).filter("text <> ''")
    hidden = docs.withColumn("lang", F.when(F.xxhash64("doc_id") % 2 == 0, F.col("lang")))
    found = language.identified(language.of_documents(hidden)).join(docs, "doc_id").filter(F.xxhash64("doc_id") % 2 != 0)
    right, kept, rows = found.agg(F.count_if(F.col("language") == F.col("lang")), F.count_if("kept"), F.count("*")).first()
    assert right > 0.97 * rows and kept > 0.99 * rows


def test_language_evidence_decides_short_texts(spark, data_root):
    # Made-up pages: the same words on two sites that publish in different languages.
    pages = [(i, "the house and the garden of the king with a river", "en", "net", "a.x.net", "x.net") for i in range(60)]
    pages += [(i, "das haus und der garten des königs mit einem fluss", "de", "net", "b.y.net", "y.net") for i in range(60, 120)]
    pages += [(200, "mn", None, "net", "a.x.net", "x.net"), (201, "mn", None, "net", "b.y.net", "y.net"), (202, "123 !", "en", None, None, None), (203, None, None, None, None, None)]
    rows = spark.createDataFrame(pages, "doc_id long, text string, declared string, suffix string, host string, domain string")
    got = {row.doc_id: row for row in language.identified(rows).collect()}
    assert (got[200].language, got[201].language, got[202].language, got[203].kept) == ("en", "de", None, False)
    assert language.identified(rows.limit(0)).count() == 0


def test_rare_languages_are_known(spark):
    # Made-up texts: two rows of one language among very many of another.
    common = spark.range(60_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("the house and the garden of the king "), "id").alias("text"), F.lit("en").alias("lang"))
    rare = spark.createDataFrame([(-1, "talo ja kuninkaan puutarha joen rannalla", "fi"), (-2, "kuninkaan talo on joen rannalla", "fi")], common.schema)
    docs = common.union(rare).withColumn("source", F.lit("web"))
    got = language.identified(language.of_documents(docs)).groupBy("language").count().collect()
    assert {row.language: row["count"] for row in got} == {"en": 60_000, "fi": 2}


def test_license_blocks(spark):
    # Made-up documents around real notice wordings.
    mit = licenses.TEMPLATES["MIT text"]
    texts = ["prose\nLicensed under the Apache License, Version 2.0.\nmore", "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.",
             f"Copyright 2020 A. Person\n{mit}.", "Licensed under the Apache License, Version 1.1.", "a licence to fish in the river", None, "", "x" * 100_000 + "\nReleased under the MIT License."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("license", F.lit("clash"))
    got = {row.doc_id: (row.license, row.confirmed, row.first_line) for row in licenses.scan(docs).collect()}
    assert {i: row for i, row in got.items() if row[1]} == {
        0: ("Apache-2.0", True, 1), 1: ("GPL-3.0", True, 0), 2: ("CC-BY-NC-4.0", True, 0), 3: ("MIT text", True, 0), 8: ("MIT", True, 1)}
    assert set(got) == {0, 1, 2, 3, 4, 5, 8}
    assert licenses.scan(docs.limit(0)).count() == 0


def test_wrapped_and_neighbouring_licenses(spark):
    # Made-up documents around real notice wordings.
    wrapped = {name: "\n".join(" * " + line for line in textwrap.wrap(licenses.TEMPLATES[name], 76)) for name in ("MIT text", "BSD text", "Apache-2.0 header")}
    texts = [f"/*\n{text}\n */\ncode" for text in wrapped.values()]
    texts += ["Licensed under CC BY 4.0.\nReleased under the MIT License.\nAll rights\nreserved.", "prose " * 5_000 + "\n" + wrapped["BSD text"], wrapped["MIT text"].replace("free of charge", "for a fee of 3")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((row.doc_id, row.first_line, row.last_line, row.license) for row in licenses.scan(docs).collect() if row.confirmed)
    ends = [text.count("\n") + 1 for text in wrapped.values()]
    assert got[:3] == [(i, 1, end, name) for i, (name, end) in enumerate(zip(wrapped, ends))]
    assert got[3:] == [(3, 0, 0, "CC-BY-4.0"), (3, 1, 1, "MIT"), (3, 2, 3, "all rights reserved"), (4, 1, ends[1], "BSD text")]


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_pipeline_keeps_columns_and_packs_what_is_left(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "pipeline-test")
        assert docs.columns == columns
        assert 0.7 * rows < docs.count() <= rows, name
        rows = docs.count()
    assert docs.filter(F.col("text").rlike("@mail[0-9]")).isEmpty()
    assert docs.filter("text is null or text = ''").isEmpty()
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_documents_delivered_twice_stay_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).withColumn("rows", F.lit("clash"))
    nameless = docs.limit(1).select(*(F.lit(None).cast("long").alias(c) if c == "doc_id" else F.lit("text of no id").alias(c) if c == "text" else c for c in docs.columns))
    once = docs.union(nameless)
    stages = dict(corpus_pipeline.STAGES)
    for name in ("exact copies", "near copies"):
        want = corpus_pipeline.stored(stages[name](spark, once, folder), "pipeline-test")
        got = corpus_pipeline.stored(stages[name](spark, once.union(once), folder), "pipeline-test")
        assert got.columns == docs.columns
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
        assert stages[name](spark, docs.limit(0), folder).count() == 0
