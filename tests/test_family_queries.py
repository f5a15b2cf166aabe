"""The queries of each model family, value by value, and the columns that small models become."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import plain_models
from decanter.functions import columns
from decanter.functions.models import load_model
from decanter.operators import registry, scoring
from decanter.plans import queries, service
from models_for_tests import LIN_A, TREE_A

QUERIES = {"linear": service.score_linear, "glm": service.score_glm, "tree_regression": service.score_tree_regression,
           "tree_classification": service.score_tree_classification, "forest": service.score_forest,
           "mlp": service.score_mlp, "graph": service.score_tensor_graph}


@pytest.fixture(scope="module")
def expected(spark, small):
    """Every record of a key with a current model: kind -> {(partition, offset): (key, model's place, score)}."""
    val = service.validated(spark, small)
    models = {}
    for r in registry.current_models(val).join(registry.model_payloads(val), ["model_sha256", "model_type"]).collect():
        if r.model_type == 1:
            parts = plain_models.document(bytes(r.data))
            models[r.data_type] = parts[0], r.partition, r.offset, lambda x, parts=parts: plain_models.score(*parts, x)
        else:
            nodes = plain_models.graph(bytes(r.data))
            models[r.data_type] = "graph", r.partition, r.offset, lambda x, nodes=nodes: plain_models.graph_score(nodes, x)
    out = {kind: {} for kind in QUERIES}
    for r in service.records(spark, small).filter(F.col("data_type").isin(list(models))).collect():
        kind, partition, offset, score = models[r.data_type]
        out[kind][r.partition, r.offset] = r.data_type, partition, offset, score(r.asDict())
    return out


@pytest.mark.parametrize("kind", QUERIES)
def test_scores_of_a_family(spark, small, expected, kind):
    got = {(r.partition, r.offset): (r.data_type, r.model_partition, r.model_offset, r.score)
           for r in QUERIES[kind](spark, small).collect()}
    want = expected[kind]
    assert want and got.keys() == want.keys()
    close = [got[key][:3] == own[:3] and got[key][3] == (own[3] if own[3] is None else pytest.approx(own[3], rel=1e-9))
             for key, own in want.items()]
    # In single precision, another order of additions may turn an all but tied pair of outputs.
    assert close.count(False) <= (len(close) // 500 if kind == "graph" else 0)


def test_few_small_models_score_without_python(spark):
    """The same doubles as from the NumPy scorers, in a plan that has no Python node."""
    rows = [(float(i % 7) / 10, 0.3 * (i % 5), float("nan") if i % 11 == 0 else 8.0 + i % 6, 3 + i % 3 / 4, name)
            for i in range(300) for name in ("line", "tree", "none")]
    zeros = [F.lit(0.0).alias(c) for c in scoring.FEATURES if c not in ("volatile_acidity", "sulphates", "alcohol", "ph")]
    recs = spark.createDataFrame(rows, "volatile_acidity double, sulphates double, alcohol double, ph double, "
                                       "model_sha256 string").select("*", *zeros, F.lit(1).alias("model_type"))
    models = spark.createDataFrame([("line", 1, bytearray(LIN_A)), ("tree", 1, bytearray(TREE_A))],
                                   "model_sha256 string, model_type int, data binary")
    scored = scoring.score_with_models(recs, models)
    known = recs.filter("model_sha256 != 'none'")
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "InArrow" not in plan and "Python" not in plan
    same = scoring.score_with_models(known, models, timed=True).drop("scoring_ms")
    want = sorted(map(str, same.collect()))
    assert sorted(map(str, scored.filter("model_sha256 != 'none'").collect())) == want
    assert scored.filter("model_sha256 = 'none' and score is not null").count() == 0


def test_expressions_equal_the_scorers_on_real_models(spark, small):
    val = service.validated(spark, small)
    recs = service.records(spark, small).limit(300).cache()
    checked = 0
    for r in registry.model_payloads(val).filter("model_type = 1").limit(60).collect():
        model = load_model(1, bytes(r.data))
        if (columns.size(model) or 1000) <= scoring.EXPRESSION_NODES:
            one = spark.createDataFrame([(r.model_sha256, 1, r.data)], "model_sha256 string, model_type int, data binary")
            rows = recs.withColumn("model_sha256", F.lit(r.model_sha256)).withColumn("model_type", F.lit(1))
            both = scoring.score_with_models(rows, one, timed=True).withColumn("own", columns.score(model))
            assert both.filter(~F.col("own").eqNullSafe(F.col("score"))).count() == 0
            checked += 1
    assert checked > 5


def test_malformed_messages_and_inline_models(spark, small):
    """Every message is decoded or set aside, never both; inline models are those with bytes."""
    raw = {(r.partition, r.offset): r.value for r in service.raw_records(spark, small).select(
        "partition", "offset", "value").distinct().collect()}
    good = {(r.partition, r.offset) for r in queries.decode_records(spark, small).collect()}
    bad = {(r.partition, r.offset): (r.value, r.reason) for r in queries.malformed_records(spark, small).collect()}
    assert not good & bad.keys() and good | bad.keys() == raw.keys()
    assert all(value == raw[key] and reason for key, (value, reason) in bad.items())
    updates = {(r.partition, r.offset): r.data for r in queries.decode_models(spark, small).collect()}
    inline = {(r.partition, r.offset) for r in queries.filter_inline_models(spark, small).collect()}
    assert inline == {key for key, data in updates.items() if data is not None}


def test_vectors_envelopes_and_labels(spark, small):
    recs = {(r.partition, r.offset): r for r in service.records(spark, small).collect()}
    for r in queries.assemble_tensor(spark, small).collect():
        own = recs[r.partition, r.offset]
        want = [np.float32(own[c]) for c in plain_models.COLUMNS]
        assert all(a == b or (a != a and b != b) for a, b in zip(r.features, want, strict=True))
    kinds = {r.kind: r["count"] for r in queries.union_streams(spark, small).groupBy("kind").count().collect()}
    assert kinds == {1: len(recs), 0: queries.decode_models(spark, small).count()}
    val = service.validated(spark, small)
    declared = {}
    for r in registry.valid_updates(val).filter("model_type = 1").collect():
        kind, _, labels = plain_models.document(bytes(r.data))
        if kind in ("forest", "mlp", "tree_classification"):
            declared |= {(r.partition, r.offset, i): (label, float(label)) for i, label in enumerate(labels, 1)}
    assert {(r.partition, r.offset, r.position): (r.label, r.value)
            for r in service.target_to_double(spark, small).collect()} == declared
