"""Decoders against the plain-Python statement of the rules, on every landed
message of the small tables and of the odd table, plus hand-made edge cases."""

from __future__ import annotations

import os

import brute
import pytest

from streamenrich.operators import decode
from streamenrich.sources import landed


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _check_closed(rows, brute_fn, required, text_fields, payload):
    mismatches = []
    for r in rows:
        err, values, forms = brute_fn(r[payload])
        got = (r["error"],) + tuple(r[k] for k in required + text_fields)
        want = (err,) + (tuple(values[k] for k in required + text_fields) if values else (None,) * (len(required) + len(text_fields)))
        if got != want:
            mismatches.append((bytes(r[payload]) if r[payload] is not None else None, got, want))
        elif forms:
            for k in required:
                if r[f"{k}_form"] != forms[k]:
                    mismatches.append((bytes(r[payload]), k, r[f"{k}_form"], forms[k]))
    return mismatches


def test_update_decoder_matches_rules(spark, tables_dir):
    topic = landed.topic_updates(spark, tables_dir)
    rows = decode.decode_updates(topic).select("value", "error", "number", "guid", "number_form").collect()
    bad = _check_closed(rows, brute.decode_update, ["number"], ["guid"], "value")
    assert not bad, bad[:10]


def test_request_decoder_matches_rules(spark, tables_dir):
    deliveries = landed.request_deliveries(spark, tables_dir)
    rows = (
        decode.decode_requests(deliveries)
        .select("body", "error", "num1", "num2", "corr_id", "timestamp", "num1_form", "num2_form")
        .collect()
    )
    bad = _check_closed(rows, brute.decode_request, ["num1", "num2"], ["corr_id", "timestamp"], "body")
    assert not bad, bad[:10]


def test_sum_decoder_matches_rules(spark, tables_dir):
    deliveries = landed.sum_deliveries(spark, tables_dir)
    rows = decode.decode_sum_requests(deliveries).select("body", "error", "num1", "num2", "corr_id").collect()
    bad = []
    for r in rows:
        err, values = brute.decode_sum(r["body"])
        want = (err,) + ((values["num1"], values["num2"], values["corr_id"]) if values else (None, None, None))
        got = (r["error"], r["num1"], r["num2"], r["corr_id"])
        if got != want:
            bad.append((bytes(r["body"]), got, want))
    assert not bad, bad[:10]


# Made-up bodies covering each rule of the enrich request decoder.
REQUEST_CASES = [
    (b'{"num1":1,"num2":2,"corr_id":"a"}', None),
    (b'  {"num1":1,"num2":2} trailing text', None),
    (b'{"num1":"1","num2":1.9}', None),
    (b'{"num1":1e2,"num2":-1.9}', None),
    (b'{"num1":1,"num1":5,"num2":0}', None),
    (b'{"num1":1,"num2":2,"corr_id":7,"timestamp":true}', None),
    (b'{"num1":1,"num2":2', "malformed"),
    (b"{'num1':1,'num2':2}", "malformed"),
    (b"", "malformed"),
    (b"null", "malformed"),
    (b'[{"num1":1,"num2":2}]', "malformed"),
    (b'{"num1":1,"num2":2,"corr_id":"a\x01"}', "malformed"),
    (b'{"num1":1,"num2":2,"x":1}', "unknown_field"),
    (b'{"NUM1":1,"num2":2}', "unknown_field"),
    (b'{"num1":null,"num2":2}', "missing_required"),
    (b'{"num2":2}', "missing_required"),
    (b'{"num1":true,"num2":2}', "bad_type"),
    (b'{"num1":"1.5","num2":2}', "bad_type"),
    (b'{"num1":1,"num2":2,"corr_id":{"a":1}}', "bad_type"),
    (b'{"num1":9223372036854775808,"num2":2}', "out_of_range"),
    (b'{"num1":"99999999999999999999","num2":2}', "out_of_range"),
    (b'{"num1":1E400,"num2":2}', "out_of_range"),
    (b'{"num1":1,"num2":2,"corr_id":"\xc3("}', None),
]


def test_request_decoder_edge_cases(spark):
    df = spark.createDataFrame([(i, bytearray(b)) for i, (b, _) in enumerate(REQUEST_CASES)], "id int, body binary")
    got = {r["id"]: r["error"] for r in decode.decode_requests(df).select("id", "error").collect()}
    for i, (body, want) in enumerate(REQUEST_CASES):
        assert got[i] == want, (body, got[i], want)
        assert brute.decode_request(body)[0] == want, body


def test_sum_decoder_edge_cases(spark):
    cases = [
        (b'{"num1":2147483647,"num2":1,"trace":{"a":[1]}}', None),
        (b'{"num1":1,"num2":2,"corr_id":7}', "bad_type"),
        (b'{"num1":"1","num2":2}', "bad_type"),
        (b'{"num1":1.0,"num2":2}', "bad_type"),
        (b'{"num1":2147483648,"num2":2}', "out_of_range"),
        (b'{"NUM1":1,"num2":2}', "missing_required"),
        (b"{}", "missing_required"),
    ]
    df = spark.createDataFrame([(i, bytearray(b)) for i, (b, _) in enumerate(cases)], "id int, body binary")
    got = {r["id"]: r["error"] for r in decode.decode_sum_requests(df).select("id", "error").collect()}
    for i, (body, want) in enumerate(cases):
        assert got[i] == want, (body, got[i], want)
        assert brute.decode_sum(body)[0] == want, body


# Number tokens whose value or wording a floating-point reading would change.
NUMBER_TOKENS = [
    "1.0", "1.50", "1e2", "1E+2", "-0", "-0.0", "0.001e3", "19e-1", "-1.99", "9223372036854775807", "9223372036854775808",
    "9223372036854775807.9", "9223372036854775808e0", "-9223372036854775808e0", "9007199254740993e0", "922337203685477580.7e1",
    "99999999999999999999.0", "9" * 43, "0." + "1" * 43, "1e-9999999999999", "0e99999", "1e0000000000000000001", "1E400",
]


def test_number_tokens_keep_their_wording_and_exact_value(spark):
    # Made-up messages: strings beside the token hold digits, quotes and backslashes.
    closed = [f'{{"timestamp":"a\\\\\\"1.5","num1":{token},"num2":"7","corr_id":{token}}} 1.5"'.encode() for token in NUMBER_TOKENS]
    closed += [b'{"num1":"12\\n","num2":1}', b'{"num1":2.50,"num1":3,"num2":-0,"corr_id":"' + b'\\"1' * 20_000 + b'"}']
    df = spark.createDataFrame([(bytearray(body),) for body in closed], "body binary")
    columns = ["num1", "num2"], ["corr_id", "timestamp"]
    rows = decode.decode_requests(df).select("body", "error", *columns[0], *columns[1], "num1_form", "num2_form").collect()
    bad = _check_closed(rows, brute.decode_request, *columns, "body")
    assert not bad, bad
    df = spark.createDataFrame([(bytearray(f'{{"num1":{token},"num2":1,"x":{{"num1":2.5}}}}'.encode()),) for token in NUMBER_TOKENS], "body binary")
    for row in decode.decode_sum_requests(df).select("body", "error").collect():
        assert row["error"] == brute.decode_sum(row["body"])[0], bytes(row["body"])


def test_decoding_stays_in_the_jvm(spark, sf001):
    plan = decode.decode_requests(landed.request_deliveries(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_fail_policy_stops_on_an_invalid_message(spark):
    ok = spark.createDataFrame([(1, bytearray(b'{"num1":1,"num2":2}'))], "id int, body binary")
    assert decode.validated(decode.decode_requests(ok), "fail", ["id"]).count() == 1
    bad = spark.createDataFrame([(1, bytearray(b'{"num1":1,"num2":2}')), (2, bytearray(b'{"num1":1'))], "id int, body binary")
    flagged = decode.validated(decode.decode_requests(bad), "flag")
    assert sorted((r["id"], r["error"]) for r in flagged.collect()) == [(1, None), (2, "malformed")]
    with pytest.raises(Exception, match="invalid message: malformed id=2"):
        decode.validated(decode.decode_requests(bad), "fail", ["id"]).select("id").collect()
