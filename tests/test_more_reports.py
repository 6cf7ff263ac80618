"""The remaining reports against plain-Python statements over the same rows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import brute
import pytest

from streamenrich.plans import reports, state
from streamenrich.sources import landed


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    topic = landed.topic_updates(spark, d).collect()
    first = {}
    for r in topic:
        rid = (r["kafka_partition"], r["kafka_offset"])
        if rid not in first or r["arrived_at"] < first[rid]["arrived_at"]:
            first[rid] = r
    requests = landed.request_deliveries(spark, d).collect()
    sums = landed.sum_deliveries(spark, d).collect()
    return d, first, requests, sums


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def srt(items):
    return sorted(items, key=repr)


def _valid_utf8(raw) -> bool:
    try:
        bytes(raw).decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def _repairs(raw) -> int:
    raw = bytes(raw)
    return raw.decode("utf-8", errors="replace").count("�") - raw.count(b"\xef\xbf\xbd")


def test_key_set_reports(spark, tables):
    d, first, requests, sums = tables
    updates = defaultdict(list)
    for (p, o), r in first.items():
        err, v, _ = brute.decode_update(r["value"])
        if err is None:
            updates[v["number"]].append((r["arrived_at"], p, o, v["guid"]))
    requested = defaultdict(list)
    for r in requests:
        err, v, _ = brute.decode_request(r["body"])
        if err is None:
            requested[v["num1"]].append(r["arrived_at"])
    never_requested = srt((k, len(u), max(u)[3], max(u)[0]) for k, u in updates.items() if k not in requested)
    assert rows(state.keys_never_requested(spark, d), "number", "updates", "last_guid", "last_arrived_at") == never_requested
    never_updated = srt((k, len(t), min(t), max(t)) for k, t in requested.items() if k not in updates)
    got = rows(state.keys_never_updated(spark, d), "number", "requests", "first_arrived_at", "last_arrived_at")
    assert got == never_updated
    by_guid = defaultdict(list)
    for k, us in updates.items():
        for at, _, _, g in us:
            if g:
                by_guid[g].append((k, at))
    shared = srt((g, len({k for k, _ in v}), len(v), min(at for _, at in v)) for g, v in by_guid.items() if len({k for k, _ in v}) > 1)
    assert rows(state.guid_shared_by_keys(spark, d), "guid", "numbers", "updates", "first_arrived_at") == shared
    snapshot = {s["number"]: s["guid"] for s in landed.state_snapshot(spark, d).collect()}
    diff = []
    for k, us in updates.items():
        new = max(us)[3]
        if k not in snapshot:
            diff.append((k, "added", None, new))
        elif snapshot[k] != new:
            diff.append((k, "changed", snapshot[k], new))
    assert rows(state.state_diff(spark, d), "number", "change", "old_guid", "new_guid") == srt(diff)
    first_day = {k: min(us)[0].date() for k, us in updates.items()}
    per_day = Counter(at.date() for us in updates.values() for at, *_ in us)
    new_keys = Counter(first_day.values())
    total, growth = 0, []
    for day in sorted(per_day):
        total += new_keys.get(day, 0)
        growth.append((day, per_day[day], new_keys.get(day, 0), total))
    assert rows(state.state_growth_by_day(spark, d), "day", "updates", "new_keys", "keys_total") == growth
