"""Streaming jobs on small made-up inputs: stream equals batch, restarts keep
state and never repeat a reply, replays change nothing, misses keep no state."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from streamenrich import schemas
from streamenrich.plans import enrich, ingest
from streamenrich.plans import sum as sum_jobs
from streamenrich.sources import landed
from streamenrich.streaming import enrich as enrich_stream
from streamenrich.streaming import sum as sum_stream
from streamenrich.streaming import tables as stream_tables

T0 = datetime(2026, 3, 2, 0, 0, 0)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def update(p, o, t, number, guid, raw=None):
    body = raw if raw is not None else json.dumps({"number": number, "guid": guid}).encode()
    return (p, o, None, bytearray(body) if body is not None else None, at(t), at(t))


def request(did, t, num1, num2, corr_id, raw=None, redelivered=False):
    body = raw if raw is not None else json.dumps({"num1": num1, "num2": num2, "corr_id": corr_id}).encode()
    return (did, at(t), "ctag-1", redelivered, None, bytearray(body))


# Made-up messages: a miss, hits, an overwrite, a stored null, a replayed old
# record, a tie, a tombstone, a malformed request and an overflowing sum.
UPDATES = [
    [update(0, 10, 2, 7, "g1"), update(1, 5, 3, 8, "h1")],
    [update(0, 11, 4, 7, "g2"), update(0, 10, 4.5, 7, "g1"), update(1, 6, 6, 8, None)],
    [update(0, 12, 8, 7, "g3"), (0, 13, None, None, at(8.5), at(8.5))],
]
REQUESTS = [
    [request(1, 1, 7, 3, "a"), request(2, 2.5, 7, 1, "b"), request(3, 3, 8, 0, "c")],
    [request(4, 5, 7, 2, "d"), request(5, 6.5, 8, 4, "e"), request(6, 7, 7, 2, "f", raw=b'{"num1":7'), request(7, 7, 9, 1, "g")],
    [request(8, 8, 7, 9223372036854775807, "h"), request(9, 9, 7, 1, "d", redelivered=True), request(10, 9, 9, 0, None)],
]


def _land(spark, folder, rows, schema, index):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"b{index:03d}"))


def _stream(spark, folder, name):
    return landed.stream_table(spark, os.path.join(folder, "*"), name)


def _batch_replies(spark, updates, requests):
    topic = spark.createDataFrame([r for b in updates for r in b], schemas.TOPIC_UPDATES)
    deliveries = spark.createDataFrame([r for b in requests for r in b], schemas.REQUEST_DELIVERIES)
    ups = ingest.decoded_updates(topic).where(F.col("status") == "valid").select(*enrich.UPDATE_COLUMNS)
    reqs = ingest.decoded_requests(deliveries).where(F.col("status") == "valid").select(*enrich.REQUEST_COLUMNS)
    return {r["delivery_id"]: r["value"] for r in enrich.answer(ups, reqs).collect()}


def _stream_replies(spark, out):
    rows = spark.read.parquet(os.path.join(out, "replies", "batch=*")).collect()
    ids = [r["delivery_id"] for r in rows]
    assert len(ids) == len(set(ids)), "a reply was written twice"
    return {r["delivery_id"]: r["value"] for r in rows}


def _run(spark, work, batches):
    topic_dir, req_dir = os.path.join(work, "topic"), os.path.join(work, "requests")
    for i in batches:
        _land(spark, topic_dir, UPDATES[i], schemas.TOPIC_UPDATES, i)
        _land(spark, req_dir, REQUESTS[i], schemas.REQUEST_DELIVERIES, i)
    enrich_stream.run_until_done(
        spark,
        _stream(spark, topic_dir, "topic_updates"),
        _stream(spark, req_dir, "request_deliveries"),
        os.path.join(work, "out"),
        os.path.join(work, "checkpoint"),
    )


def test_enrich_stream_equals_batch_across_a_restart(spark):
    work = tempfile.mkdtemp(prefix="enrich-stream-")
    _run(spark, work, [0, 1])
    _run(spark, work, [2])
    got = _stream_replies(spark, os.path.join(work, "out"))
    assert got == _batch_replies(spark, UPDATES, REQUESTS)
    # The replayed copy of offset 10 arrived after "g2" and must not revive "g1".
    assert json.loads(got[4])["guid"] == "g2"
    assert json.loads(got[5])["guid"] is None
    assert json.loads(got[1])["guid"] == ""
    assert json.loads(got[8])["result"] == -9223372036854775808 + 6
    audit = spark.read.parquet(os.path.join(work, "out", "audit", "batch=*"))
    kinds = {r["kind"]: r["n"] for r in audit.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert kinds == {"update": 5, "search": 9, "response": 6}
    quarantine = spark.read.parquet(os.path.join(work, "out", "quarantine", "batch=*")).collect()
    assert sorted(r["error"] for r in quarantine) == ["malformed", "malformed"]


def test_messages_of_one_file_are_decoded_by_many_tasks(spark):
    work = tempfile.mkdtemp(prefix="enrich-one-file-")
    topic_dir, req_dir = os.path.join(work, "topic"), os.path.join(work, "requests")
    _land(spark, topic_dir, [update(0, i, i, i, "g") for i in range(100)], schemas.TOPIC_UPDATES, 0)
    _land(spark, req_dir, [request(i, i, i, 1, "x") for i in range(100)], schemas.REQUEST_DELIVERIES, 0)
    topic, deliveries = _stream(spark, topic_dir, "topic_updates"), _stream(spark, req_dir, "request_deliveries")
    enrich_stream.run_until_done(spark, topic, deliveries, os.path.join(work, "out"), os.path.join(work, "checkpoint"))
    enrich.run_part(spark, spark.read.parquet(f"{topic_dir}/*"), spark.read.parquet(f"{req_dir}/*"), os.path.join(work, "part"))
    for folder in ("out/messages/batch=0/side=0", "out/messages/batch=0/side=1", "part/updates", "part/requests"):
        files = spark.read.parquet(os.path.join(work, folder)).inputFiles()
        assert len(files) == spark.sparkContext.defaultParallelism, folder


def test_keys_that_only_miss_keep_no_state(spark):
    work = tempfile.mkdtemp(prefix="enrich-miss-")
    topic_dir, req_dir = os.path.join(work, "topic"), os.path.join(work, "requests")
    _land(spark, topic_dir, [], schemas.TOPIC_UPDATES, 0)
    _land(spark, req_dir, [request(1, 1, 42, 1, "x"), request(2, 2, 43, 1, "y")], schemas.REQUEST_DELIVERIES, 0)
    enrich_stream.run_until_done(
        spark,
        _stream(spark, topic_dir, "topic_updates"),
        _stream(spark, req_dir, "request_deliveries"),
        os.path.join(work, "out"),
        os.path.join(work, "checkpoint"),
    )
    assert all(json.loads(v)["guid"] == "" for v in _stream_replies(spark, os.path.join(work, "out")).values())
    assert enrich_stream.saved_state(spark, os.path.join(work, "checkpoint"))[0].count() == 0


def test_strict_stream_answers_up_to_the_first_invalid_message(spark):
    work = tempfile.mkdtemp(prefix="enrich-strict-")
    for i in range(3):
        _land(spark, os.path.join(work, "topic"), UPDATES[i], schemas.TOPIC_UPDATES, i)
        _land(spark, os.path.join(work, "requests"), REQUESTS[i], schemas.REQUEST_DELIVERIES, i)
    for _ in range(2):  # a restart stops at the same message and repeats no reply
        with pytest.raises(StreamingQueryException, match="first invalid request message.*malformed"):
            enrich_stream.run_until_done(
                spark,
                _stream(spark, os.path.join(work, "topic"), "topic_updates"),
                _stream(spark, os.path.join(work, "requests"), "request_deliveries"),
                os.path.join(work, "out"),
                os.path.join(work, "checkpoint"),
                fail_fast=True,
            )
    got = _stream_replies(spark, os.path.join(work, "out"))
    assert sorted(got) == [1, 2, 3, 4, 5]


def test_sum_stream_restart_neither_loses_nor_repeats(spark):
    work = tempfile.mkdtemp(prefix="sum-stream-")
    folder = os.path.join(work, "landing")
    bodies = [
        [b'{"num1":2147483647,"num2":1,"corr_id":"a"}', b'{"num1":1,"num2":2,"x":{"y":[1]}}'],
        [b'{"num1":"1","num2":2}', b'{"num1":-5,"num2":5,"corr_id":"\xc3("}'],
    ]
    rows = [[(i * 10 + j, at(i * 10 + j), False, bytearray(b)) for j, b in enumerate(batch)] for i, batch in enumerate(bodies)]
    for i in range(2):
        _land(spark, folder, rows[i], schemas.SUM_DELIVERIES, i)
        query = sum_stream.start(
            landed.stream_table(spark, os.path.join(folder, "*"), "sum_deliveries"),
            os.path.join(work, "out"),
            os.path.join(work, "checkpoint"),
        )
        query.awaitTermination()
    got = spark.read.parquet(os.path.join(work, "out", "replies", "batch=*")).collect()
    all_rows = spark.createDataFrame([r for b in rows for r in b], schemas.SUM_DELIVERIES)
    want = sum_jobs.answer(ingest.decoded_sum_requests(all_rows).where(F.col("status") == "valid")).collect()
    assert sorted(tuple(r) for r in got) == sorted(tuple(r) for r in want)
    assert {r["value"] for r in got} == {'{"corr_id":"a","result":-2147483648}', '{"corr_id":null,"result":3}', '{"corr_id":"�(","result":0}'}
    metrics = spark.read.parquet(os.path.join(work, "out", "metrics", "batch=*")).collect()
    assert sorted((m["rows"], m["replies"]) for m in metrics) == [(2, 1), (2, 2)]


def test_upsert_stream_ignores_replays(spark):
    work = tempfile.mkdtemp(prefix="upsert-stream-")
    folder = os.path.join(work, "topic")
    for i, batch in enumerate(UPDATES):
        _land(spark, folder, batch, schemas.TOPIC_UPDATES, i)
        # A restart on the same checkpoint keeps the state.
        topic = _stream(spark, folder, "topic_updates")
        stream_tables.start_upsert_latest(topic, os.path.join(work, "state"), os.path.join(work, "checkpoint")).awaitTermination()
    table = stream_tables.latest_values(spark, os.path.join(work, "state"))
    assert sorted(tuple(r) for r in table.collect()) == [(7, "g3", at(8)), (8, None, at(6))]
