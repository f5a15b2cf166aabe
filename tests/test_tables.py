"""Table-level laws of the registry, reports and encoders on the given tables."""

import math

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from decanter.plans import landing as landing_jobs
from decanter.plans import queries, reports, service
from decanter.sources import messages


def test_current_model_is_last_version(spark, small):
    versions = queries.model_versions(spark, small)
    last = {(r["data_type"], r["partition"], r["offset"]) for r in versions.filter(F.col("valid_to").isNull()).collect()}
    cur = {(r["data_type"], r["partition"], r["offset"]) for r in queries.current_models(spark, small).collect()}
    assert last == cur


def test_distinct_keys_exact_when_few(spark, small):
    recs = service.records(spark, small)
    exact = {r["day"]: r["n"] for r in recs.groupBy(F.date_trunc("day", "ts").alias("day"))
             .agg(F.count_distinct("data_type").alias("n")).collect()}
    approx = {r["day"]: r["keys"] for r in reports.distinct_keys_approx(spark, small).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert approx[day] == n if n < 100 else abs(approx[day] - n) <= 0.05 * n


def test_argmax_against_loop(spark, small):
    rows = pq.read_table(f"{small}/embeddings.parquet").to_pylist()
    want = {}
    for r in rows:
        v = r["embedding"]
        if not v:
            want[r["vec_id"]] = None
            continue
        best, idx = v[0], 0
        for i, x in enumerate(v[1:], start=1):
            if not (isinstance(best, float) and math.isnan(best)) and not math.isnan(x) and x > best:
                best, idx = x, i
        want[r["vec_id"]] = float(idx)
    got = {r["vec_id"]: r["idx"] for r in queries.argmax_class(spark, small).collect()}
    assert got == want


def test_encode_round_trip(spark, odd):
    raw = spark.read.parquet(f"{odd}/record_messages.parquet")
    recs = messages.decode_records(raw)
    enc = landing_jobs.encode_records(spark, odd).withColumnRenamed("value", "value")
    again = messages.decode_records(enc.select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"), "partition", "offset",
        F.current_timestamp().alias("timestamp")))
    cols = ["partition", "offset", "data_type"] + messages.FEATURES

    def norm(rows):
        return {tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows}
    assert norm(recs.select(*cols).collect()) == norm(again.select(*cols).collect())
    ups = messages.decode_models(spark.read.parquet(f"{odd}/model_messages.parquet"))
    enc_m = landing_jobs.encode_models(spark, odd)
    back = messages.decode_models(enc_m.select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"), "partition", "offset",
        F.current_timestamp().alias("timestamp")))
    mcols = ["partition", "offset", "name", "description", "data_type", "model_type", "data", "location"]
    assert {tuple(r) for r in ups.select(*mcols).collect()} == {tuple(r) for r in back.select(*mcols).collect()}


def test_probabilities_sum_to_one(spark, small):
    probs = service.class_probabilities(spark, small)
    sums = probs.groupBy("partition", "offset").agg(F.sum("probability").alias("s")).filter(F.col("s").isNotNull())
    assert sums.filter(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0
    assert sums.count() > 0


def test_rejections_and_validation_cover_updates(spark, small):
    val = queries.validate_models(spark, small)
    rej = queries.model_rejections_table(spark, small)
    bad = messages.malformed_models(spark.read.parquet(f"{small}/model_messages.parquet")).count()
    assert rej.count() == val.filter(F.col("status") != "ok").count() + bad


def test_linear_fit_solves_least_squares(spark, small):
    from decanter.plans.training import labeled_lines
    lines = labeled_lines(service.record_lines(spark, small)).select(*messages.FEATURES, "quality").toPandas()
    x = np.column_stack([np.ones(len(lines))] + [lines[c].to_numpy() for c in messages.FEATURES])
    want = np.linalg.lstsq(x, lines["quality"].to_numpy(), rcond=None)[0]
    from decanter.plans.training import fit_linear_quality
    got = {r["term"]: r["coefficient"] for r in fit_linear_quality(spark, small).collect()}
    assert np.allclose([got["intercept"]] + [got[k] for k in list(got)[1:]], want, rtol=1e-6, atol=1e-6)


def test_exported_classifiers_reproduce_spark_ml(spark, small):
    from decanter.plans.training import fit_forest_quality, fit_tree_quality
    for job in (fit_tree_quality, fit_forest_quality):
        row = job(spark, small).first()
        assert row["agreement"] == 1.0


def test_gamma_fit_solves_score_equations(spark, small):
    from decanter.plans.training import fit_glm_quality, labeled_lines
    lines = labeled_lines(service.record_lines(spark, small)).select(*messages.FEATURES, "quality").toPandas()
    x = np.column_stack([np.ones(len(lines))] + [lines[c].to_numpy() for c in messages.FEATURES])
    y = lines["quality"].to_numpy()
    coef = [r["coefficient"] for r in fit_glm_quality(spark, small).collect()]
    mu = x @ np.array(coef)
    assert mu.min() > 0
    score = ((y - mu) / mu ** 2) @ x
    assert np.abs(score).max() < 1e-6 * len(y)


def test_model_versions_against_sorted_keys(spark, small):
    rows = [r.asDict() for r in queries.validate_models(spark, small).filter("status = 'ok'").collect()]
    want = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r["data_type"], []).append(r)
    for key, vs in by_key.items():
        vs.sort(key=lambda r: (r["ts"], r["partition"], r["offset"]))
        for i, r in enumerate(vs):
            want[(r["partition"], r["offset"])] = vs[i + 1]["ts"] if i + 1 < len(vs) else None
    got = {(r["partition"], r["offset"]): r["valid_to"] for r in queries.model_versions(spark, small).collect()}
    assert got == want
