"""The bucketed as-of join against a plain loop, on random interleavings."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from decanter.operators.asof import asof_join, plan_buckets

BASE = dt.datetime(2026, 3, 2)
keys = st.sampled_from(["a", "b", "Wine", "wine", ""])
times = st.integers(0, 5000)


def _loop(left, right):
    out = {}
    for lid, lk, lt in left:
        best = None
        for rid, rk, rt, ro in right:
            if rk == lk and rt <= lt and (best is None or (rt, ro) > (best[1], best[2])):
                best = (rid, rt, ro)
        if best:
            out[lid] = best[0]
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(keys, times), max_size=40), st.lists(st.tuples(keys, times, st.integers(0, 3)), max_size=12),
       st.sampled_from([None, 1, 7, 60, 100000]), st.sampled_from([0, 500_000]))
def test_asof_matches_loop(spark, left, right, bucket, budget):
    lrows = [(i, k, t) for i, (k, t) in enumerate(left)]
    rrows = [(100 + i, k, t, o) for i, (k, t, o) in enumerate(right)]
    ldf = spark.createDataFrame([(i, k, BASE + dt.timedelta(seconds=t)) for i, k, t in lrows] or [(0, "z", BASE)],
                                "id long, key string, t timestamp")
    if not lrows:
        ldf = ldf.limit(0)
    rdf = spark.createDataFrame([(i, k, BASE + dt.timedelta(seconds=t), o) for i, k, t, o in rrows] or [(0, "z", BASE, 0)],
                                "rid long, key string, rt timestamp, ro int")
    if not rrows:
        rdf = rdf.limit(0)
    got = {r["id"]: r["rid"] for r in asof_join(ldf, rdf, by="key", left_time="t", right_time="rt",
                                                 right_order=["ro", "rid"], bucket_seconds=bucket, broadcast_rows=budget).collect()}
    want = _loop(lrows, [(i, k, t, (o, i)) for i, k, t, o in rrows])
    assert got == want


def test_a_hot_key_beyond_the_budget_keeps_few_candidates(spark):
    """Each record meets about one of the hot key's 2,000 versions, not all of them."""
    at = lambda s: BASE + dt.timedelta(seconds=s)
    rights = [(i, "hot", at(30 * i), 0) for i in range(2000)] + [(5000 + i, f"k{i}", at(i), 0) for i in range(50)]
    lefts = [(i, "hot", at(31 * i)) for i in range(1900)] + [(3000, "k7", at(6)), (3001, "k7", at(60_000)), (3002, "none", at(9))]
    ldf = spark.createDataFrame(lefts, "id long, key string, t timestamp")
    rdf = spark.createDataFrame(rights, "rid long, key string, rt timestamp, ro int")
    plan = plan_buckets(rdf, ["key"], "rt", broadcast_rows=0)
    assert not plan.broadcast
    widths = {r["key"]: r["_w"] for r in plan.widths.collect()}
    assert widths.keys() == {"hot"} and widths["hot"] <= 30_000_000
    options = dict(by="key", left_time="t", right_time="rt", right_order=["ro", "rid"], broadcast_rows=0)
    got = {r["id"]: r["rid"] for r in asof_join(ldf, rdf, **options).collect()}
    assert got == {**{i: 31 * i // 30 for i in range(1900)}, 3001: 5007}
    assert {r["id"] for r in asof_join(ldf, rdf, how="left_anti", **options).collect()} == {3000, 3002}


@pytest.mark.parametrize("budget", [5000, 3500])
def test_many_keys_beside_a_hot_one_still_broadcast(spark, budget):
    """The bucket table grows with the versions, not with keys times buckets, so the left side is never exchanged."""
    at = lambda s: BASE + dt.timedelta(seconds=s)
    rights = [(i, "hot", at(30 * i), 0) for i in range(2000)] + [(5000 + i, f"k{i}", at(i), 0) for i in range(50)]
    ldf = spark.createDataFrame([(i, "hot", at(31 * i)) for i in range(1900)] + [(3000, "k7", at(60_000))],
                                "id long, key string, t timestamp")
    rdf = spark.createDataFrame(rights, "rid long, key string, rt timestamp, ro int")
    plan = plan_buckets(rdf, ["key"], "rt", broadcast_rows=budget)
    assert plan.broadcast and plan.bound_rows <= budget
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = asof_join(ldf, rdf, by="key", left_time="t", right_time="rt", right_order=["ro", "rid"], plan=plan)
        probe = joined._jdf.queryExecution().optimizedPlan().toString()
        got = {r["id"]: r["rid"] for r in joined.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    assert got == {**{i: 31 * i // 30 for i in range(1900)}, 3000: 5007}
    first_joins = [line for line in probe.split("\n") if "Join " in line][:2]
    assert len(first_joins) == 2 and all("strategy=broadcast" in line for line in first_joins)
