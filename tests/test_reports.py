"""Reports and state jobs against plain-Python replays of the same messages."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import brute
import pytest

from streamenrich.plans import enrich, monitoring, reports, state
from streamenrich.sources import landed


class World:
    """Valid distinct updates and valid requests, decoded in Python, and a replay of them."""

    def __init__(self, spark, tables_dir):
        first = {}
        for r in landed.topic_updates(spark, tables_dir).collect():
            rid = (r["kafka_partition"], r["kafka_offset"])
            if rid not in first or r["arrived_at"] < first[rid]["arrived_at"]:
                first[rid] = r
        self.updates = []
        for (p, o), r in first.items():
            err, values, _ = brute.decode_update(r["value"])
            if err is None:
                self.updates.append(
                    dict(p=p, o=o, at=r["arrived_at"], produced=r["produced_at"], number=values["number"], guid=values["guid"])
                )
        self.updates.sort(key=lambda u: (u["at"], u["p"], u["o"]))
        self.requests = []
        for r in landed.request_deliveries(spark, tables_dir).collect():
            err, values, _ = brute.decode_request(r["body"])
            if err is None:
                self.requests.append(dict(id=r["delivery_id"], at=r["arrived_at"], redelivered=r["redelivered"], **values))
        self.snapshot = {s["number"]: (s["guid"], s["saved_at"]) for s in landed.state_snapshot(spark, tables_dir).collect()}
        self._replay()

    def _replay(self):
        by_key = defaultdict(list)
        for u in self.updates:
            by_key[u["number"]].append(u)
        self.by_key = by_key
        self.answers = {}
        for r in self.requests:
            before = [u for u in by_key.get(r["num1"], []) if u["at"] <= r["at"]]
            last = before[-1] if before else None
            best = max(before, key=lambda u: (u["produced"], u["p"], u["o"])) if before else None
            self.answers[r["id"]] = dict(
                hit=last is not None,
                guid=last["guid"] if last else "",
                update_at=last["at"] if last else None,
                produced_guid=best["guid"] if best else "",
                tied=sum(1 for u in by_key.get(r["num1"], []) if u["at"] == r["at"]),
            )


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, spark, data_root):
    tables_dir = os.path.join(data_root, request.param)
    return tables_dir, World(spark, tables_dir)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_hit_miss_by_key(spark, world):
    tables_dir, w = world
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in w.requests:
        a = w.answers[r["id"]]
        acc = want[r["num1"]]
        acc[0] += 1
        acc[1 if a["hit"] else 2] += 1
        acc[3] += a["hit"] and a["guid"] is None
    got = rows(reports.hit_miss_by_key(spark, tables_dir), "number", "requests", "hits", "misses", "null_hits")
    assert got == sorted((k, *v) for k, v in want.items())


def test_staleness_and_disagreements(spark, world):
    tables_dir, w = world
    stale = sorted(
        (r["id"], r["num1"], w.answers[r["id"]]["update_at"], int((r["at"] - w.answers[r["id"]]["update_at"]).total_seconds() * 1e6 + 0.5))
        for r in w.requests
        if w.answers[r["id"]]["hit"]
    )
    got = rows(reports.lookup_staleness(spark, tables_dir), "delivery_id", "number", "update_arrived_at", "age_us")
    assert [g[:3] for g in got] == [s[:3] for s in stale]
    final = {k: v[-1]["guid"] for k, v in w.by_key.items()}
    later = sorted(
        (r["id"], w.answers[r["id"]]["guid"], final.get(r["num1"], ""))
        for r in w.requests
        if w.answers[r["id"]]["guid"] != final.get(r["num1"], "")
    )
    assert rows(reports.later_update_disagreement(spark, tables_dir), "delivery_id", "served_guid", "final_guid") == later
    produced = sorted(r["id"] for r in w.requests if w.answers[r["id"]]["guid"] != w.answers[r["id"]]["produced_guid"])
    assert [r[0] for r in rows(reports.produce_order_disagreement(spark, tables_dir), "delivery_id")] == produced
    ties = sorted((r["id"], w.answers[r["id"]]["tied"]) for r in w.requests if w.answers[r["id"]]["tied"])
    assert rows(reports.arrival_ties(spark, tables_dir), "delivery_id", "tied_updates") == ties


def test_cold_and_warm(spark, world):
    tables_dir, w = world
    cold = []
    warm_diff = []
    for r in w.requests:
        a = w.answers[r["id"]]
        if a["hit"]:
            continue
        later = [u["at"] for u in w.by_key.get(r["num1"], [])]
        in_snap = r["num1"] in w.snapshot
        if later or in_snap:
            cold.append((r["id"], min(later) if later else None, in_snap))
        if in_snap and w.snapshot[r["num1"]][0] != "":
            warm_diff.append((r["id"], "", w.snapshot[r["num1"]][0]))
    got = rows(reports.cold_start_misses(spark, tables_dir), "delivery_id", "first_update_after", "in_snapshot")
    assert got == sorted(cold)
    got = rows(reports.warm_vs_cold_diff(spark, tables_dir), "delivery_id", "cold_guid", "warm_guid")
    assert got == sorted(warm_diff, key=lambda t: t[0])


def test_state_jobs(spark, world):
    tables_dir, w = world
    latest = {k: (v[-1]["guid"], v[-1]["at"], len(v)) for k, v in w.by_key.items()}
    got = rows(state.upsert_latest(spark, tables_dir), "number", "guid", "updated_at", "updates")
    assert got == sorted((k, *v) for k, v in latest.items())
    merged = {k: (g, at) for k, (g, at) in w.snapshot.items()}
    merged.update({k: (v[0], v[1]) for k, v in latest.items()})
    assert rows(state.state_table_upsert(spark, tables_dir), "number", "guid", "updated_at") == sorted(
        (k, *v) for k, v in merged.items()
    )
    instant = datetime(2026, 3, 5, 12, tzinfo=timezone.utc).replace(tzinfo=None)
    as_of = {k: (g, at) for k, (g, at) in w.snapshot.items()}
    for k, v in w.by_key.items():
        before = [u for u in v if u["at"] < instant]
        if before:
            as_of[k] = (before[-1]["guid"], before[-1]["at"])
    assert rows(state.state_as_of(spark, tables_dir), "number", "guid", "set_at") == sorted((k, *v) for k, v in as_of.items())
    history = []
    for k, v in w.by_key.items():
        for i, u in enumerate(v):
            history.append((k, i + 1, u["guid"], u["at"], v[i + 1]["at"] if i + 1 < len(v) else None))
    assert rows(state.guid_history(spark, tables_dir), "number", "version", "guid", "valid_from", "valid_to") == sorted(
        history, key=lambda t: (t[0], t[1])
    )
    nulls = sorted(
        (k, v[-1]["at"], v[-2]["guid"] if len(v) > 1 else None) for k, v in w.by_key.items() if v[-1]["guid"] is None
    )
    assert rows(state.null_guid_keys(spark, tables_dir), "number", "nulled_at", "previous_guid") == nulls


def test_daily_rollforward_law(spark, world):
    tables_dir, w = world
    changes = state.daily_state_rollforward(spark, tables_dir).collect()
    table = {}
    for c in sorted(changes, key=lambda c: c["day"]):
        table[c["number"]] = c["guid"]
    assert table == {k: v[-1]["guid"] for k, v in w.by_key.items()}
    per_day = Counter((u["at"].date(), u["number"]) for u in w.updates)
    assert {(c["day"], c["number"]): c["updates"] for c in changes} == dict(per_day)


def test_approximate_reports_hold_their_bounds(spark, world):
    tables_dir, w = world
    n = len(w.requests)
    counts = Counter(r["num1"] for r in w.requests)
    got = {r["number"]: r["requests_est"] for r in monitoring.hot_keys_approx(spark, tables_dir).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.009 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.001 * n
    top = rows(monitoring.hot_keys_topk(spark, tables_dir), "rank", "number", "requests")
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert top == [(i + 1, k, c) for i, (k, c) in enumerate(want)]
    est = monitoring.distinct_keys_approx(spark, tables_dir).first()
    upd, req = set(w.by_key), set(counts)
    for value, exact in ((est["keys_updated"], len(upd)), (est["keys_requested"], len(req)), (est["keys_both"], len(upd & req))):
        assert abs(value - exact) <= 0.05 * exact
    lags = sorted((u["at"] - u["produced"]) // timedelta(microseconds=1) for u in w.updates)
    for r in monitoring.lag_quantiles_approx(spark, tables_dir).collect():
        rank = sum(1 for x in lags if x <= r["lag_us"])
        assert abs(rank - r["q"] * len(lags)) <= 0.01 * len(lags)


def test_hourly_lag_percentiles(spark, world):
    tables_dir, w = world
    per_hour = defaultdict(list)
    for u in w.updates:
        lag = (u["at"] - u["produced"]) // timedelta(microseconds=1)
        per_hour[u["at"].replace(minute=0, second=0, microsecond=0)].append(lag)
    want = []
    for hour, lags in per_hour.items():
        lags.sort()

        def nearest(q):
            k = -(-len(lags) * q // 1)
            return lags[max(int(k), 1) - 1]

        want.append((hour, len(lags), nearest(0.5), nearest(0.99), lags[-1], sum(1 for x in lags if x > 3_600_000_000)))
    got = rows(monitoring.update_arrival_lag(spark, tables_dir), "hour", "records", "p50_us", "p99_us", "max_us", "late_records")
    assert got == sorted(want)


def test_timeline_and_time_buckets(spark, world):
    tables_dir, w = world
    events = defaultdict(list)
    for u in w.updates:
        events[u["number"]].append(((u["at"], 0, u["p"], u["o"]), (0, u["p"], u["o"], None)))
    for r in w.requests:
        events[r["num1"]].append(((r["at"], 1, r["id"], 0), (1, None, None, r["id"])))
    want = []
    for key, evs in events.items():
        for pos, (_, (side, p, o, did)) in enumerate(sorted(evs, key=lambda e: e[0]), start=1):
            want.append((key, pos, side, p, o, did))
    got = rows(reports.key_timeline(spark, tables_dir), "number", "position", "side", "kafka_partition", "kafka_offset", "delivery_id")
    assert got == sorted(want)
    per_hour = defaultdict(lambda: [0, 0])
    for r in w.requests:
        h = per_hour[r["at"].replace(minute=0, second=0, microsecond=0)]
        h[0] += 1
        h[1] += not w.answers[r["id"]]["hit"]
    got = rows(reports.miss_rate_by_hour(spark, tables_dir), "hour", "requests", "misses", "miss_rate")
    assert got == sorted((h, n, m, m / n) for h, (n, m) in per_hour.items())
    per_minute = defaultdict(lambda: [0, 0, 0])
    for r in landed.request_deliveries(spark, tables_dir).collect():
        per_minute[r["arrived_at"].replace(second=0, microsecond=0)][0] += 1
    for r in w.requests:
        m = per_minute[r["at"].replace(second=0, microsecond=0)]
        m[1] += 1
        m[2] += not w.answers[r["id"]]["hit"]
    got = rows(reports.requests_per_minute(spark, tables_dir), "minute", "deliveries", "valid", "misses")
    assert got == sorted((k, *v) for k, v in per_minute.items())
