"""Property test: the keyed as-of lookup equals a dictionary replay for random
interleavings of updates and requests, with ties, stored nulls and hot keys
split into slices."""

from __future__ import annotations

from datetime import datetime, timedelta

import brute
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from streamenrich.plans import enrich

T0 = datetime(2026, 3, 2)

update_st = st.tuples(
    st.integers(0, 40),  # arrival second
    st.integers(0, 2),  # partition
    st.integers(0, 5),  # key
    st.one_of(st.none(), st.sampled_from(["g1", "g2", "", "G1", "ü"])),  # guid, null included
)
request_st = st.tuples(
    st.integers(0, 40),  # arrival second
    st.integers(0, 5),  # key
    st.integers(-(2**63), 2**63 - 1),  # num2
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    updates=st.lists(update_st, max_size=25),
    requests=st.lists(request_st, min_size=1, max_size=25),
    split_rows=st.sampled_from([1, 3, 1000]),
)
def test_lookup_equals_replay(spark, updates, requests, split_rows):
    urows, offsets = [], {}
    for second, part, key, guid in updates:
        offsets[part] = offsets.get(part, 0) + 1
        at = T0 + timedelta(seconds=second)
        urows.append((part, offsets[part], at, at, key, guid))
    rrows = [(i, T0 + timedelta(seconds=s), False, key, n2, f"c{i}") for i, (s, key, n2) in enumerate(requests)]
    u = spark.createDataFrame(
        urows,
        "kafka_partition int, kafka_offset bigint, arrived_at timestamp, produced_at timestamp, number bigint, guid string",
    )
    r = spark.createDataFrame(
        rrows, "delivery_id bigint, arrived_at timestamp, redelivered boolean, num1 bigint, num2 bigint, corr_id string"
    )
    got = {row["delivery_id"]: row["value"] for row in enrich.answer(u, r, split_rows=split_rows).collect()}
    want = brute.enrich(
        [(at, p, o, k, g) for p, o, at, _, k, g in urows],
        [(at, did, k, n2, cid) for did, at, _, k, n2, cid in rrows],
    )
    assert got == {k: v[2] for k, v in want.items()}
