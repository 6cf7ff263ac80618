"""The enrich lookup against a dictionary replay of the same messages."""

from __future__ import annotations

import os
from datetime import datetime

import brute
import pytest

from streamenrich import session
from streamenrich.plans import enrich, failfast
from streamenrich.sources import landed


def _brute_replies(spark, tables_dir, warm=False):
    topic = landed.topic_updates(spark, tables_dir).collect()
    first = {}
    for r in topic:
        rid = (r["kafka_partition"], r["kafka_offset"])
        if rid not in first or r["arrived_at"] < first[rid]["arrived_at"]:
            first[rid] = r
    updates = []
    for (p, o), r in first.items():
        err, values, _ = brute.decode_update(r["value"])
        if err is None:
            updates.append((r["arrived_at"], p, o, values["number"], values["guid"]))
    if warm:
        epoch = datetime(1, 1, 1)
        for s in landed.state_snapshot(spark, tables_dir).collect():
            updates.append((epoch, -1, -1, s["number"], s["guid"]))
    requests = []
    for r in landed.request_deliveries(spark, tables_dir).collect():
        err, values, _ = brute.decode_request(r["body"])
        if err is None:
            requests.append((r["arrived_at"], r["delivery_id"], values["num1"], values["num2"], values["corr_id"]))
    return brute.enrich(updates, requests)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_enrich_batch_matches_replay(spark, tables_dir):
    want = {k: v[2] for k, v in _brute_replies(spark, tables_dir).items()}
    got = {r["delivery_id"]: r["value"] for r in enrich.enrich_job_batch(spark, tables_dir).collect()}
    assert len(got) == len(want)
    bad = [(k, got.get(k), v) for k, v in want.items() if got.get(k) != v]
    assert not bad, bad[:5]


def test_warm_start_matches_replay(spark, tables_dir):
    want = {k: v[2] for k, v in _brute_replies(spark, tables_dir, warm=True).items()}
    got = {r["delivery_id"]: r["value"] for r in enrich.enrich_warm_start(spark, tables_dir).collect()}
    bad = [(k, got.get(k), v) for k, v in want.items() if got.get(k) != v]
    assert len(got) == len(want) and not bad, bad[:5]


@pytest.mark.parametrize("split_rows", [3, 40])
def test_split_keys_give_the_same_answers(spark, tables_dir, split_rows):
    inputs = enrich.load_inputs(spark, tables_dir, session.work_dir(spark, "split"))
    whole = enrich.answer(inputs.updates, inputs.requests, by_produced=True)
    split = enrich.answer(inputs.updates, inputs.requests, by_produced=True, split_rows=split_rows)
    cols = ["delivery_id", "value", "hit", "update_arrived_at", "produced_guid", "produced_hit"]
    a = sorted(tuple(r) for r in whole.select(*cols).collect())
    b = sorted(tuple(r) for r in split.select(*cols).collect())
    assert a == b


def test_split_keys_with_initial_state(spark, tables_dir):
    inputs = enrich.load_inputs(spark, tables_dir, session.work_dir(spark, "split-warm"))
    initial = enrich.snapshot_as_initial(landed.state_snapshot(spark, tables_dir))
    whole = enrich.answer(inputs.updates, inputs.requests, initial=initial)
    split = enrich.answer(inputs.updates, inputs.requests, initial=initial, split_rows=5)
    a = sorted(tuple(r) for r in whole.select("delivery_id", "value").collect())
    b = sorted(tuple(r) for r in split.select("delivery_id", "value").collect())
    assert a == b


def test_golden_timeline(spark):
    """Miss, hit, overwrite, stored null, duplicate request, key is num1, tie goes to the update."""

    def t(second):
        return datetime(2026, 3, 2, 0, 0, second)

    updates = spark.createDataFrame(
        [(0, 2, t(2), t(2), 7, "g1"), (0, 4, t(4), t(4), 7, "g2"), (0, 8, t(8), t(8), 7, None), (1, 10, t(10), t(10), 8, "g3")],
        "kafka_partition int, kafka_offset bigint, arrived_at timestamp, produced_at timestamp, number bigint, guid string",
    )
    requests = spark.createDataFrame(
        [
            (1, t(1), False, 7, 3, "a"),
            (3, t(3), False, 7, 5, "b"),
            (5, t(5), False, 7, -7, "c"),
            (6, t(6), True, 7, -7, "c"),
            (7, t(7), False, 8, 7, "d"),
            (9, t(9), False, 7, 1, "e"),
            (10, t(10), False, 8, 2, None),
            (11, t(11), False, 9223372036854775807, 1, "o"),
        ],
        "delivery_id bigint, arrived_at timestamp, redelivered boolean, num1 bigint, num2 bigint, corr_id string",
    )
    got = {r["delivery_id"]: r["value"] for r in enrich.answer(updates, requests).collect()}
    assert got == {
        1: '{"result":10,"number":7,"corr_id":"a","guid":""}',
        3: '{"result":12,"number":7,"corr_id":"b","guid":"g1"}',
        5: '{"result":0,"number":7,"corr_id":"c","guid":"g2"}',
        6: '{"result":0,"number":7,"corr_id":"c","guid":"g2"}',
        7: '{"result":15,"number":8,"corr_id":"d","guid":""}',
        9: '{"result":8,"number":7,"corr_id":"e","guid":null}',
        10: '{"result":10,"number":8,"corr_id":null,"guid":"g3"}',
        11: '{"result":-9223372036854775808,"number":9223372036854775807,"corr_id":"o","guid":""}',
    }


def test_fail_fast_raises_naming_the_first_invalid_message(spark, tables_dir):
    with pytest.raises(failfast.JobStopped) as stopped:
        enrich.run_fail_fast(spark, tables_dir, session.work_dir(spark, "fail-fast"))
    message = stopped.value.message
    assert message["error"] in ("malformed", "unknown_field", "missing_required", "bad_type", "out_of_range")
    assert stopped.value.source in ("update", "request")
    replies = spark.read.parquet(stopped.value.replies_path)
    assert replies.count() == enrich.enrich_job_fail_fast(spark, tables_dir).count()
