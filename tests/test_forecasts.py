"""What-if reports (expiry, mended decoders, compaction) and the field inventory against plain replays."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import timedelta

import brute
import pytest
from test_reports import World, rows

from streamenrich.plans import enrich, expiry, fields, requarantine, state
from streamenrich.sources import landed

MICROSECOND = timedelta(microseconds=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, spark, data_root):
    tables_dir = os.path.join(data_root, request.param)
    return tables_dir, World(spark, tables_dir)


def first_records(spark, tables_dir):
    first = {}
    for r in landed.topic_updates(spark, tables_dir).collect():
        rid = r["kafka_partition"], r["kafka_offset"]
        if rid not in first or r["arrived_at"] < first[rid]["arrived_at"]:
            first[rid] = r
    return first


def test_expiry(spark, world):
    tables_dir, w = world
    want = []
    for hours in expiry.TTL_HOURS:
        ttl = timedelta(hours=hours)
        answered = [(r["at"] - w.answers[r["id"]]["update_at"]) <= ttl for r in w.requests if w.answers[r["id"]]["hit"]]
        changes = Counter()
        for updates in w.by_key.values():
            until = None
            for u in updates:
                if until is None or u["at"] > until:
                    changes[u["at"]] += 1
                    if until is not None:
                        changes[until + MICROSECOND] -= 1
                until = u["at"] + ttl
            changes[until + MICROSECOND] -= 1
        held = peak = 0
        for at in sorted(changes):
            held += changes[at]
            peak = max(peak, held)
        want.append((hours, sum(answered), len(answered) - sum(answered), peak))
    assert rows(expiry.state_ttl_impact(spark, tables_dir), "ttl_hours", "hits", "lost_hits", "peak_keys") == want


def test_peak_keys_in_slices(spark, world):
    tables_dir, w = world
    columns = "number bigint, arrived_at timestamp, kafka_partition int, kafka_offset bigint"
    updates = spark.createDataFrame([(u["number"], u["at"], u["p"], u["o"]) for u in w.updates], columns)
    whole, sliced = (rows(expiry.peak_keys(updates, (1, 24), split_rows=n), "ttl_hours", "peak_keys") for n in (10**9, 200))
    assert whole == sliced and len(whole) == 2


def test_expiry_of_nothing(spark):
    none = spark.createDataFrame([], "number bigint, arrived_at timestamp, kafka_partition int, kafka_offset bigint, guid string, produced_at timestamp")
    requests = spark.createDataFrame([], "delivery_id bigint, arrived_at timestamp, redelivered boolean, num1 bigint, num2 bigint, corr_id string")
    found = expiry.surviving_hits(enrich.answer(none, requests), expiry.TTL_HOURS)
    assert rows(found, "ttl_hours", "hits", "lost_hits") == [(hours, 0, 0) for hours in expiry.TTL_HOURS]
    assert expiry.peak_keys(none, (1,)).count() == 0


def mended(raw, integers, texts, bits):
    """Lenient decoding that ignores unknown fields, in plain Python."""
    found = brute.first_object(brute.body_text(raw))
    if found is None:
        return "malformed", None
    error, values, _ = brute.checked({name: value for name, value in found.items() if name in integers + texts}, integers, texts)
    if error is None and any(not -(2 ** (bits - 1)) <= values[name] < 2 ** (bits - 1) for name in integers):
        return "out_of_range", None
    return error, values


def test_quarantine_replay(spark, world):
    tables_dir, w = world
    want, recovered, waiting = [], [], []
    for (p, o), r in first_records(spark, tables_dir).items():
        old = brute.decode_update(r["value"])[0]
        if old:
            new, values = mended(r["value"], ["number"], ["guid"], 64)
            want.append(("update", None, p, o, old, new, None))
            if new is None:
                recovered.append((r["arrived_at"], p, o, values["number"], values["guid"]))
    for r in landed.request_deliveries(spark, tables_dir).collect():
        old = brute.decode_request(r["body"])[0]
        if old:
            new, values = mended(r["body"], ["num1", "num2"], ["corr_id", "timestamp"], 64)
            waiting.append((r["delivery_id"], old, new))
            if new is None:
                waiting[-1] += ((r["arrived_at"], r["delivery_id"], values["num1"], values["num2"], values["corr_id"]),)
    updates = [(u["at"], u["p"], u["o"], u["number"], u["guid"]) for u in w.updates] + recovered
    replies = brute.enrich(updates, [row[3] for row in waiting if len(row) > 3])
    want += [("request", row[0], None, None, row[1], row[2], replies[row[0]][2] if row[2] is None else None) for row in waiting]
    for r in landed.sum_deliveries(spark, tables_dir).collect():
        old = brute.decode_sum(r["body"])[0]
        if old:
            new, values = mended(r["body"], ["num1", "num2"], ["corr_id"], 32)
            value = None if new else brute.sum_reply(values["corr_id"], brute.wrap(values["num1"] + values["num2"], 32))
            want.append(("sum", r["delivery_id"], None, None, old, new, value))
    got = [tuple(row) for row in requarantine.quarantine_replay(spark, tables_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert any(row[5] is None for row in got) and any(row[5] for row in got)


def test_field_inventory(spark, world):
    tables_dir, _ = world
    kinds = {"integer": "number", "fraction": "number", "exponent": "number"}
    bodies = [("update", r["arrived_at"], r["value"]) for r in first_records(spark, tables_dir).values()]
    bodies += [("request", r["arrived_at"], r["body"]) for r in landed.request_deliveries(spark, tables_dir).collect()]
    bodies += [("sum", r["arrived_at"], r["body"]) for r in landed.sum_deliveries(spark, tables_dir).collect()]
    seen = defaultdict(list)
    for source, at, raw in bodies:
        for name, value in (brute.first_object(brute.body_text(raw)) or {}).items():
            kind = brute.kind_of(value, True)
            seen[source, name, kinds.get(kind, kind)].append(at)
    formats = {"update": ["number", "guid"], "request": ["num1", "num2", "corr_id", "timestamp"]}
    want = sorted((*key, key[1] in formats.get(key[0], formats["request"]), len(at), min(at), max(at)) for key, at in seen.items())
    columns = ["source", "field", "json_type", "known", "messages", "first_arrived_at", "last_arrived_at"]
    assert rows(fields.message_field_inventory(spark, tables_dir), *columns) == want


def test_field_names_with_escapes_and_repeats(spark):
    # Made-up bodies: an escaped name, a repeated field, a name in another case, an object that is cut off.
    bodies = [b'{"n\\u0075m1": 1, "num1 ": true, "Num1": null}', b'{"a": 1, "a": [2]}', b'{"a": 1', b"[1]", b"{}", None, b'{"a": {"b": 1}} rest']
    df = spark.createDataFrame([(None, bytearray(b) if b is not None else None) for b in bodies], "arrived_at timestamp, body binary")
    assert rows(fields.field_types(df, "body"), "field", "json_type") == [
        ("Num1", "null"), ("a", "array"), ("a", "object"), ("num1", "number"), ("num1 ", "boolean")
    ]


def test_compaction(spark, world):
    tables_dir, w = world
    kept = {}
    for (p, o), r in first_records(spark, tables_dir).items():
        key = None if r["record_key"] is None else bytes(r["record_key"])
        if key is not None and (p, key) not in kept or key is not None and kept[p, key]["kafka_offset"] < o:
            kept[p, key] = r
    ids = {(r["kafka_partition"], r["kafka_offset"]) for r in kept.values() if r["value"] is not None}
    full = {number: updates[-1]["guid"] for number, updates in w.by_key.items()}
    left = {u["number"]: u["guid"] for u in w.updates if (u["p"], u["o"]) in ids}
    want = [(n, g, left.get(n), n not in left) for n, g in full.items() if n not in left or left[n] != g]
    got = [tuple(row) for row in state.topic_compaction_impact(spark, tables_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and got
