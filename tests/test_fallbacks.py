"""The paths taken beyond the broadcast bounds give the same results as the broadcast paths."""

import math
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from decanter.operators import registry, scoring
from decanter.operators.asof import asof_join
from decanter.operators.scoring import score_with_models
from decanter.plans import service

BY_MODEL = re.compile(r"hashpartitioning\(model_sha256#\d+, _salt#")  # the exchange of records by model


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _scores(df):
    return {(r["partition"], r["offset"]): (r["model_offset"], None if r["score"] is None or math.isnan(r["score"])
                                            else round(r["score"], 9)) for r in df.collect()}


def test_shuffled_asof_and_cogrouped_scoring(spark, odd):
    val = service.validated(spark, odd)
    recs = service.records(spark, odd)
    versions = service.version_table(val)
    payloads = registry.model_payloads(val)
    kw = dict(by="data_type", left_time="ts", right_time="model_ts", right_order=["model_partition", "model_offset"])
    fast = _scores(score_with_models(asof_join(recs, versions, **kw), payloads))
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        slow_join = asof_join(recs, versions, broadcast_rows=0, **kw)
        slow_df = score_with_models(slow_join, payloads, broadcast_bytes=0)
        slow = _scores(slow_df)
        plan = slow_df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and BY_MODEL.search(plan)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert fast == slow and len(fast) > 0


def test_cogrouped_scores_over_many_partitions(spark, small):
    """Records and models of one key meet although nothing merges small partitions."""
    fast = service.score_asof(spark, small)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        val = service.validated(spark, small)
        assigned = asof_join(service.records(spark, small), service.version_table(val), by="data_type", left_time="ts",
                             right_time="model_ts", right_order=["model_partition", "model_offset"])
        slow = _scores(score_with_models(assigned, registry.model_payloads(val), broadcast_bytes=0))
    finally:
        spark.conf.unset(key)
    assert slow == _scores(fast)


def test_a_model_without_bytes_is_an_error(spark, small):
    val = service.validated(spark, small)
    assigned = service.assign_current(service.records(spark, small), val)
    none = registry.model_payloads(val).limit(0)
    with pytest.raises(Exception, match="no model bytes"):
        score_with_models(assigned, none, broadcast_bytes=-1).collect()


def test_cogrouped_probabilities(spark, small):
    val = service.validated(spark, small)
    assigned = service.assign_current(service.records(spark, small), val).filter("classifier")
    payloads = registry.model_payloads(val)
    fast = {(r["partition"], r["offset"]): r["probabilities"]
            for r in score_with_models(assigned, payloads, with_proba=True).collect()}
    slow = {(r["partition"], r["offset"]): r["probabilities"]
            for r in score_with_models(assigned, payloads, with_proba=True, broadcast_bytes=0).collect()}
    assert fast.keys() == slow.keys()
    for k in fast:
        assert (fast[k] is None and slow[k] is None) or all(abs(x - y) < 1e-12 for x, y in zip(fast[k], slow[k]))


def test_salted_models_without_exchange_of_records(spark, small, monkeypatch):
    """Models with many records, and rows without a model, are split; no join sorts the records for that."""
    monkeypatch.setattr(scoring, "ROWS_PER_GROUP", 500)
    val = service.validated(spark, small)
    recs = service.records(spark, small).join(F.broadcast(service.current_table(val)), "data_type", "left")
    payloads = registry.model_payloads(val)
    key = "spark.sql.autoBroadcastJoinThreshold"
    saved = spark.conf.get(key)
    spark.conf.set(key, "-1")  # as for tables of many models
    try:
        slow = score_with_models(recs, payloads, broadcast_bytes=0)
        assert "SortMergeJoin" not in slow._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, saved)
    assert recs.filter("model_sha256 is null").count() > 500
    assert _scores(slow) == _scores(score_with_models(recs, payloads))


def test_many_small_models_meet_sorted_records(spark, small, monkeypatch):
    """With more models than a worker keeps loaded, records come sorted by model, also if all bytes fit a broadcast."""
    fast = _scores(service.score_asof(spark, small))
    monkeypatch.setattr(scoring, "BROADCAST_MODELS", 3)
    slow = service.score_asof(spark, small)
    assert BY_MODEL.search(_plan(slow))
    assert _scores(slow) == fast


def test_landed_lines_bring_only_their_own_model(spark, small, monkeypatch):
    monkeypatch.setattr(scoring, "BROADCAST_MODELS", 1)
    assert not BY_MODEL.search(_plan(service.score_landed_lines(spark, small)))


def test_workers_copy_only_the_models_that_records_use():
    """Thousands of models may travel in one batch; their bytes stay in it until a record needs them."""
    class Constant:
        family, fields, classifier, labels = "constant", [], False, None

        def __init__(self, data):
            self.value = float(data[:1])

        def predict(self, x):
            return [self.value] * len(x), None
    n = 1000
    models = pa.RecordBatch.from_pydict({  # made-up bytes for the test
        "x": [0.0] * n + [1.0], "model_sha256": [f"{i:04}" for i in range(n)] + [f"{n - 1:04}"], "model_type": [9] * (n + 1),
        "_salt": [0] * (n + 1), "_model": [b"%d" % (i % 10) + bytes(50_000) for i in range(n)] + [None]})
    more = pa.RecordBatch.from_pydict({"x": [2.0], "model_sha256": [f"{n - 1:04}"], "model_type": [9], "_salt": [0],
                                       "_model": pa.array([None], pa.binary())})
    run = scoring._batch_scorer(None, ["x"], "model_sha256", "model_type", False, {9: Constant}, False, None)
    tracemalloc.start()
    try:
        scores = [batch.column("score").to_pylist() for batch in run(iter([models, more]))]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert scores == [[9.0], [9.0]]
    assert peak < 5_000_000


def test_only_models_in_force_travel_to_the_records(spark, small, monkeypatch):
    brought = []

    def scored(df, payloads, **options):
        brought.append({r["model_sha256"] for r in payloads.collect()})
        return score_with_models(df, payloads, **options)
    monkeypatch.setattr(service, "score_with_models", scored)
    service.score_by_model(spark, small)
    current = service.current_table(service.validated(spark, small)).collect()
    assert brought == [{r["model_sha256"] for r in current}]
