"""URL rules and personal data against plain Python statements of the same rules."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from streamenrich.llm import personal_data, queries, url_filter

URLS = [
    None, "", "no scheme/example.org/es/", "http://example.org/es/1", "http://EXAMPLE.org/en/12?x=/es/", "https://a.b.example.org/en/2",
    "https://notexample.org/es/", "http://x.com/fr/", "http://x.com/FR/", "http://x.com/de/9#y", "http://com/de/", "http://x.com", "http://x.com?/de/",
    "http://x.net/de/", "http://", "://org/", "http://org./", "a://b.org/p://c.com/de/", "http://é.com/de/ü", "http://" + "a." * 300 + "org/" + "z" * 5000,
]


def _judged(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest).group()
    path = re.match("[^?#]*", rest[len(host):]).group()
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in queries.URL_RULES if (("." + host).endswith("." + r.partition("/")[0]) and path.startswith(r[r.index("/"):]))]
    rule = max(fits, key=len, default=None)
    return host, path, rule, queries.URL_RULES.get(rule, "allow")


def test_url_verdicts(spark):
    rows = [*enumerate(URLS), *enumerate(URLS)]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("host", F.lit("clash")).withColumn("keys", F.lit(1))
    got = sorted(tuple(row) for row in url_filter.judge(pages, queries.URL_RULES).collect())
    assert [(row[0], row[1:]) for row in got] == [(i, _judged(url)) for i, url in sorted(rows, key=lambda row: row[0])]
    assert url_filter.judge(pages.limit(0), queries.URL_RULES).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(30_000).select((F.col("id") % 7 == 0).alias("listed"), F.xxhash64("id").alias("one"), F.xxhash64("id", "id").alias("two"))
    cascade = url_filter.build(keys.filter("listed").drop("listed"), keys.filter("not listed").drop("listed"))
    rows = keys.toPandas()
    assert len(cascade) > 2
    assert (url_filter.contains(cascade, *url_filter._hashes(rows)) == rows["listed"]).all()


# Made-up personal data, whole and broken.
TEXTS = [
    None, "", "write to a.b+c@mail.example.com now", "a@b.c@d.e", "a@b.c%x@d.e", "x@y", "@x.y", "é1@ü.com é@a.b", "1.2.3.4.5.6.7.8", "300.1.1.1 01.002.0003.4",
    "4111 1111 1111 1111 and 4111-1111-1111-1112", "41111111111111111111111111", "4111 1111  1111 1111", "+1 (555) 555-0199.", "+1+1 555 555 0199 ", "+12 3",
    "+49 4111 1111 1111 1111 1", "call (555) 555-0199 or 555-555-0123", "joe (at) example.org", "😀 4111111111111111 +15555550199 9.9.9.9 a@b.co",
    "1" * 30_000, "a" * 30_000, "a@b" + ".c" * 9_000, "+1" + " " * 20_000, "7" * 13 + "." * 20 + "1.1.1",
]


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _base(text):
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and _luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    found = []
    for rank, (kind, (pattern, valid)) in enumerate(rules.items()):
        if kind == "email" and "@" not in text or kind == "ip" and text.count(".") < 3:
            continue
        found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if valid(m.group())]
    return ",".join(span for *_, span in sorted(found))


@pytest.fixture(scope="module")
def found(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("base", F.lit("clash"))
    rows = personal_data.find(docs)
    masked = docs.join(rows.drop("base"), "doc_id").select("doc_id", personal_data.masked(F.coalesce("text", F.lit("")), F.col("spans")).alias("masked"))
    rows = rows.select("doc_id", personal_data.as_text(F.col("base")).alias("base"), personal_data.as_text(F.col("spans")).alias("spans"))
    return {row.doc_id: row for row in rows.join(masked, "doc_id").collect()}


def test_strict_forms_equal_plain_patterns(found):
    assert {i: row.base for i, row in found.items()} == {i: _base(text or "") for i, text in enumerate(TEXTS)}


def test_base_spans_stay_and_good_candidates_join_them(found):
    for row in found.values():
        assert set(filter(None, row.base.split(","))) <= set(row.spans.split(","))
    assert found[17].spans == "phone:5:19,phone:23:35"


def test_cards_and_addresses_beside_other_numbers(spark):
    # Made-up card numbers and addresses.
    texts = {
        "card 4111 1111 1111 1111 12/27": "card <card> 12/27", "card 4111 1111 1111 1111 123": "card <card> 123", "pay 12 5500-0000-0000-0004 now": "pay 12 <card> now",
        "4111 1111 1111 1111 5500 0000 0000 0004": "<card> <card>", "contact 2024.192.168.1.10": "contact 2024.<ip>", "order 41111111111111111111111111": None, "1 " * 5_000: None,
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.join(personal_data.find(docs), "doc_id").select("text", F.size("base").alias("base"), personal_data.masked(F.col("text"), F.col("spans")).alias("masked"))
    got = {row.text: (row.base, row.masked) for row in rows.collect()}
    assert got == {text: (0, masked or text) for text, masked in texts.items()}


def test_masking_hides_every_span(found):
    assert found[2].masked == "write to <email> now"
    assert found[19].masked == "😀 <card> <phone> <email>"  # the phone form reaches over the address after it
    assert found[0].masked == "" and found[20].masked == TEXTS[20]


def test_no_personal_data(spark):
    docs = spark.createDataFrame([(1, "nothing here")], "doc_id long, text string")
    assert [tuple(row)[2:] for row in personal_data.find(docs).collect()] == [([], [])]
    assert personal_data.find(docs.limit(0)).count() == 0
