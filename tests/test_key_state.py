"""The key state: merges insert and overwrite (null included), and changes of micro-batches reduce to it."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from streamenrich.operators import key_state

UPDATES = "kafka_partition int, kafka_offset bigint, arrived_at timestamp, number bigint, guid string"
STATE = "number bigint, guid string, updated_at timestamp"


def t(second):
    return datetime(2026, 3, 2, 0, 0, second)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_inserts_overwrites_and_is_idempotent(spark):
    state = spark.createDataFrame([(1, "a", t(0)), (2, "b", t(0)), (3, None, t(0))], STATE)
    updates = spark.createDataFrame(
        [(0, 1, t(5), 2, "b2"), (0, 2, t(6), 2, None), (1, 1, t(7), 4, "d"), (1, 2, t(7), 4, "d2")], UPDATES
    )
    latest = key_state.latest_per_key(updates)
    want = [(1, "a", t(0)), (2, None, t(6)), (3, None, t(0)), (4, "d2", t(7))]
    once = key_state.merge(state, latest)
    assert rows(once) == want and rows(key_state.merge(once, latest)) == want


def test_an_older_update_merged_later_changes_nothing(spark):
    state = spark.createDataFrame([(1, "new", t(9))], STATE)
    late = spark.createDataFrame([(0, 1, t(3), 1, "old"), (0, 3, t(3), 2, "other")], UPDATES)
    assert rows(key_state.merge(state, key_state.latest_per_key(late))) == [(1, "new", t(9)), (2, "other", t(3))]


def test_changes_of_micro_batches(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="state-"), "keys")
    assert rows(key_state.held(spark, folder)) == []
    batches = {key_state.START: [(1, "a", t(0)), (2, "b", t(0))], 0: [(2, None, t(4)), (3, "c", t(3))], 1: [(1, "z", t(5)), (3, "c2", t(3))]}
    for number, changed in batches.items():
        key_state.write_changes(spark.createDataFrame(changed, STATE), folder, number)
    key_state.write_changes(spark.createDataFrame([(9, "repeated attempt", t(9))], STATE), folder, 1)
    assert rows(key_state.held(spark, folder)) == [(1, "z", t(5)), (2, None, t(4)), (3, "c2", t(3))]
    assert rows(key_state.held(spark, folder, before=1)) == [(1, "a", t(0)), (2, None, t(4)), (3, "c", t(3))]
    asked = spark.createDataFrame([(1,), (7,)], "number bigint")
    assert rows(key_state.held(spark, folder, before=0, keys=asked)) == [(1, "a", t(0))]
