"""UTF-8 repair: each maximal invalid subsequence becomes one U+FFFD, as
Python's decoder does; properly encoded U+FFFD is kept and not counted."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamenrich.functions import text

# Made-up byte strings covering truncation, overlong forms, surrogates and stray bytes.
SAMPLES = [
    b"plain",
    b"a\xc3(b",
    b"a\xe2\x82b",
    b"a\xf0\x80\x80b",
    b"\xed\xa0\x80x",
    b"\xff\xfe",
    b"ok \xef\xbf\xbd kept",
    b"\xef\xbf\xbd\xc3",
    b"\xf4\x90\x80\x80",
    b"\xc0\xaf",
    "é😀".encode(),
]


def test_repair_matches_python(spark):
    df = spark.createDataFrame([(bytearray(s),) for s in SAMPLES], "b binary")
    rows = df.select(
        text.payload_text(F.col("b")).alias("t"),
        text.replaced_sequences(F.col("b")).alias("n"),
        text.is_valid_utf8(F.col("b")).alias("ok"),
    ).collect()
    for raw, row in zip(SAMPLES, rows):
        want = raw.decode("utf-8", errors="replace")
        assert row["t"] == want, raw
        assert row["n"] == want.count("�") - raw.count(b"\xef\xbf\xbd"), raw
        try:
            raw.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert row["ok"] == valid, raw
