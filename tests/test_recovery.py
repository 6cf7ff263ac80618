"""Late topic records, lost replies, queue delay, and moving between services and jobs, against plain replays."""

from __future__ import annotations

import json
import math
import os
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import brute
import pytest
from pyspark.sql import functions as F
from test_reports import World, rows

from streamenrich import session
from streamenrich.operators import ranks
from streamenrich.plans import enrich, monitoring, recovery, state
from streamenrich.plans import sum as sum_jobs
from streamenrich.sources import landed
from streamenrich.streaming import replay

CUTOVER = datetime(2026, 3, 5)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def world(request, spark, data_root):
    tables_dir = os.path.join(data_root, request.param)
    return tables_dir, World(spark, tables_dir)


@pytest.mark.parametrize("bucket", [1, 7, 1000])
def test_nearest_ranks(spark, bucket):
    draw = random.Random(bucket)
    values = {"a": [draw.randrange(-50, 50) for _ in range(101)], "b": [5] * 30, "c": [3], "d": [None]}
    df = spark.createDataFrame([(g, v) for g, all_ in values.items() for v in all_], "g string, v bigint")
    got = rows(ranks.nearest_ranks(df, "g", "v", {"low": 0.5, "high": 0.99}, bucket), "g", "low", "high")
    assert got == [(g, *(sorted(v)[math.ceil(len(v) * q) - 1] for q in (0.5, 0.99))) for g, v in values.items() if g != "d"]


def test_late_records_correct_a_run(spark, world):
    tables_dir, _ = world
    topic, deliveries = landed.topic_updates(spark, tables_dir), landed.request_deliveries(spark, tables_dir)
    late = F.to_date("arrived_at") == F.lit("2026-03-04").cast("date")
    work = session.work_dir(spark, "correction-test")
    first = enrich.run_part(spark, topic.where(~late), deliveries, work + "/first")
    whole = enrich.run_part(spark, topic, deliveries, work + "/whole")
    corrected = recovery.correct(spark, first, topic.where(late), work + "/corrected")

    def table(run, name, *columns):
        return rows(spark.read.parquet(os.path.join(run, name)), *columns)

    replies = [dict(table(run, "replies", "delivery_id", "value")) for run in (first, whole, corrected)]
    assert replies[2] == replies[1]
    changed = [(i, value, replies[1][i]) for i, value in sorted(replies[0].items()) if value != replies[1][i]]
    assert table(corrected, "changes", "delivery_id", "old_value", "new_value") == changed and changed
    by_number = lambda run: {r.number: (r.guid, r.updated_at) for r in spark.read.parquet(run + "/state").collect()}
    assert by_number(corrected) == by_number(whole) != by_number(first)


def test_missing_replies_are_counted_by_text(spark):
    expected = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), ("c",), ("A",)], "value string")
    log = spark.createDataFrame([("a",), ("b",), ("x",)], "value string")
    missing = recovery.missing_replies(expected, log)
    assert rows(missing, "value", "expected", "logged") == [("A", 1, 0), ("a", 3, 1), ("c", 1, 0)]
    backfill = recovery.messages(missing)
    assert Counter(r.value for r in backfill.collect()) == {"A": 1, "a": 2, "c": 1}
    assert recovery.missing_replies(expected, log.union(backfill)).count() == 0


def client_time(text):
    if text is None:
        return None
    if re.fullmatch("[0-9]{13}", text):
        return datetime(1970, 1, 1) + timedelta(milliseconds=int(text))
    for pattern, form in ((r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:]{8}\.[0-9]{3}Z", "%Y-%m-%dT%H:%M:%S.%fZ"), (r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9:]{8}", "%Y-%m-%d %H:%M:%S")):
        if re.fullmatch(pattern, text):
            try:
                return datetime.strptime(text, form)
            except ValueError:
                return None
    return None


def test_client_times(spark):
    texts = ["2026-03-02T01:02:03.004Z", "2026-03-02 01:02:03", "1772413323004", "2026-02-30 01:02:03", "0000-01-01 00:00:00", "0001-01-01 00:00:00",
             " 2026-03-02 01:02:03", "2026-03-02 01:02:03\n", "2026-03-02T01:02:03Z", "2026-03-02 24:00:00", "177241332300", "٢026-03-02 01:02:03", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.unix_micros(monitoring.client_time(F.col("t"))).alias("us"))
    micros = lambda at: None if at is None else (at - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    assert [r.us for r in df.collect()] == [micros(client_time(t)) for t in texts]


def test_request_queue_delay(spark, world):
    tables_dir, w = world
    hours = defaultdict(list)
    for r in w.requests:
        sent = client_time(r["timestamp"])
        hours[r["at"].replace(minute=0, second=0, microsecond=0)].append(None if sent is None else (r["at"] - sent) // timedelta(microseconds=1))
    want = []
    for hour, delays in sorted(hours.items()):
        dated = sorted(d for d in delays if d is not None)
        picked = [dated[math.ceil(len(dated) * q) - 1] if dated else None for q in (0.5, 0.99)]
        want.append((hour, len(delays), len(dated), *picked, dated[-1] if dated else None, sum(d > 3_600_000_000 for d in dated)))
    got = monitoring.request_queue_delay(spark, tables_dir)
    assert got.columns == ["hour", "requests", "dated", "p50_us", "p99_us", "max_us", "stale"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == want


def test_service_upgrade_check(spark, world):
    tables_dir, _ = world
    want = {}
    for r in landed.sum_deliveries(spark, tables_dir).collect():
        old_error, old = brute.decode_sum(r["body"])
        new_error, new, _ = brute.decode_request(r["body"])
        result = None if new_error else brute.wrap(new["num1"] + new["num2"], 64)
        old_result = None if old_error else brute.wrap(old["num1"] + old["num2"], 32)
        if (old_error is None) != (new_error is None) or (old_error is None and old_result != result):
            want[r["delivery_id"]] = (old_error, new_error, old_result, result)
    got = sum_jobs.service_upgrade_check(spark, tables_dir).collect()
    assert {r.delivery_id: tuple(r)[1:] for r in got} == want and len(got) == len(want) > 0


def test_rebuilt_topic(spark, world):
    tables_dir, w = world
    want = {k: guid for k, (guid, _) in w.snapshot.items()} | {k: v[-1]["guid"] for k, v in w.by_key.items()}
    got = state.state_topic_rebuild(spark, tables_dir).collect()
    assert len(got) == len(want)
    for r in got:
        assert brute.decode_update(r.value.encode())[1] == {"number": int(r.record_key), "guid": want[int(r.record_key)]}
        assert list(json.loads(r.value)) == ["number", "guid"]


def test_exported_stream_state(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    last = {}
    for u in World(spark, tables_dir).updates:
        if u["at"] < CUTOVER:
            last[u["number"]] = (u["guid"], u["at"])
    got = replay.stream_state_export(spark, tables_dir)
    assert {r.number: (r.guid, r.saved_at) for r in got.collect()} == last and got.count() == len(last)


def test_stream_takes_over_from_a_batch_run(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    got = rows(replay.enrich_stream_warm_start(spark, tables_dir), "delivery_id", "value")
    assert got == rows(enrich.enrich_warm_start(spark, tables_dir), "delivery_id", "value")


def test_reply_delays(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    started = datetime.now(timezone.utc).replace(tzinfo=None)
    got = sorted(replay.reply_latency_stream(spark, tables_dir).collect())
    ended = datetime.now(timezone.utc).replace(tzinfo=None)
    days = defaultdict(list)
    for r in World(spark, tables_dir).requests:
        days[r["at"].date()].append(r["at"])
    assert [r.batch_day for r in got] == sorted(days)
    written = [r.written_at for r in got]
    assert [started, *written, ended] == sorted([started, *written, ended])
    for r in got:
        delays = sorted((r.written_at - at) // timedelta(microseconds=1) for at in days[r.batch_day])
        assert (r.replies, r.first_arrived_at, r.last_arrived_at) == (len(delays), min(days[r.batch_day]), max(days[r.batch_day]))
        assert (r.min_delay_us, r.p50_delay_us, r.max_delay_us) == (delays[0], delays[math.ceil(len(delays) / 2) - 1], delays[-1])
