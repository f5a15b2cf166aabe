"""Score a table in which different rows use different models and formats.

Each row names its model by ``model_sha256`` (and ``model_type``).  Scoring runs
in Arrow batches: inside a batch, rows are grouped by model and each model
scores its rows as one NumPy matrix, so the Python cost is per batch and model,
never per row.  A model is parsed once per Python worker and kept in a cache.

A few small linear models and trees become Spark expressions instead, chosen by the row's
model, and then no row leaves the JVM (``EXPRESSION_NODES``).

Otherwise model bytes reach the executors in one of two ways:

* when there are no more models than a worker keeps loaded, and their bytes fit
  ``BROADCAST_BYTES`` (checked first), as a broadcast variable, so records are never
  shuffled;
* otherwise records are exchanged and sorted by model, and the model's bytes travel
  ahead of its records.  Each task then loads one model after the other and holds one
  batch of records, however many models and records there are.  Models with more than
  ``ROWS_PER_GROUP`` records are spread over several tasks by a salt.
"""

from __future__ import annotations

import time
from collections import OrderedDict

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decanter.functions import columns
from decanter.functions.models import WORKER_CACHE, ModelCache, is_classifier, score_matrix
from decanter.functions.wire import RECORD_FEATURES

FEATURES = list(RECORD_FEATURES)
BROADCAST_BYTES = 128 * 1024 * 1024  # distinct model bytes we accept to broadcast
BROADCAST_MODELS = WORKER_CACHE.capacity  # with more, workers would load models again for every batch
ROWS_PER_GROUP = 500_000
EXPRESSION_NODES = 500  # terms and tree nodes that we accept in one expression

# Class probabilities in the order of the model's declared labels.
PROBA_TYPE = T.ArrayType(T.DoubleType())


def _feature_matrix(batch, features):
    cols = []
    for c in features:
        arr = batch.column(c)
        cols.append(arr.to_numpy(zero_copy_only=False).astype(np.float64))
    return np.column_stack(cols) if cols else np.zeros((batch.num_rows, 0))


def _score_rows(x, shas, types, lookup, with_proba, formats=None, spent=None, cache=WORKER_CACHE, ordinary=None):
    """Scores, class probabilities, and scores with one feature made ordinary.

    ``spent`` takes each row's share of its model's time, in ms.
    """
    n = x.shape[0]
    score = np.full(n, np.nan)
    proba = [None] * n if with_proba else None
    changed = np.full((n, len(ordinary)), np.nan) if ordinary is not None else None
    codes, uniques = pd.factorize(pd.Series(shas, dtype=object), use_na_sentinel=True)
    if len(uniques) == 0:
        return score, proba, changed
    order = np.argsort(codes, kind="stable")
    bounds = np.searchsorted(codes[order], np.arange(len(uniques) + 1))
    for k, sha in enumerate(uniques):
        rows = order[bounds[k]:bounds[k + 1]]
        began = time.perf_counter()
        model = cache.get(sha, int(types[rows[0]]), lambda s=sha: lookup(s), formats)
        s, _, p = score_matrix(model, x[rows], with_proba and is_classifier(model))
        score[rows] = s
        if spent is not None:
            spent[rows] = (time.perf_counter() - began) * 1000 / len(rows)
        if with_proba and p is not None:
            for r, row in zip(rows, p):
                proba[r] = None if np.isnan(row).any() else row.tolist()
        for j in model.fields if ordinary is not None else []:
            other = x[rows]
            other[:, j] = ordinary[j]
            changed[rows, j] = score_matrix(model, other)[0]
    return score, proba, changed


def _models_in(batch, sha_col, held):
    """Looks up the bytes of models that came with a batch or are ``held`` from the one before.

    Bytes are copied only for a model that is asked for: a batch may bring thousands of models.
    """
    data = batch.column("_model")
    places = np.flatnonzero(data.is_valid().to_numpy(zero_copy_only=False))
    at = dict(zip(batch.column(sha_col).take(pa.array(places)).to_pylist(), places.tolist()))
    return lambda sha: data[at[sha]].as_py() if sha in at else held.get(sha)


def _batch_scorer(bc, features, sha_col, type_col, with_proba, formats, timed, ordinary):
    """Scores Arrow batches with the models of a broadcast, or with those that travel ahead of their records."""
    def run(batches):
        find, cache = (bc.value.get, WORKER_CACHE) if bc else ({}.get, ModelCache(1))
        held = {}

        def lookup(sha):
            data = find(sha)
            if data is None:
                raise ValueError(f"no model bytes for {sha}")
            return data
        for batch in batches:
            if not batch.num_rows:
                continue
            if not bc:
                last = batch.column(sha_col)[-1].as_py()
                find = _models_in(batch, sha_col, held)
                held = {last: find(last)}
                batch = batch.drop_columns(["_salt", "_model"]).filter(batch.column("_model").is_null())
            x = _feature_matrix(batch, features)
            shas = batch.column(sha_col).to_pylist()
            types = batch.column(type_col).to_pylist()
            spent = np.zeros(len(x)) if timed else None
            score, proba, changed = _score_rows(x, shas, types, lookup, with_proba, formats, spent, cache, ordinary)
            cols = list(batch.columns) + [pa.array(score, pa.float64(), mask=np.isnan(score))]
            names = list(batch.schema.names) + ["score"]
            if with_proba:
                cols.append(pa.array(proba, type=pa.list_(pa.float64())))
                names.append("probabilities")
            if timed:
                cols.append(pa.array(spent))
                names.append("scoring_ms")
            if ordinary is not None:
                flat = changed.ravel()
                cols.append(pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, len(ordinary), dtype=np.int32),
                                                     pa.array(flat, mask=np.isnan(flat))))
                names.append("ordinary_scores")
            yield pa.RecordBatch.from_arrays(cols, names=names)
    return run


def score_with_models(
    df: DataFrame,
    payloads: DataFrame,
    *,
    features: list[str] | None = None,
    sha_col: str = "model_sha256",
    type_col: str = "model_type",
    with_proba: bool = False,
    broadcast_bytes: int = BROADCAST_BYTES,
    formats: dict | None = None,
    timed: bool = False,
    ordinary: list[float] | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add ``score`` (and ``probabilities`` for classifiers) to each row of ``df``.

    With ``timed``, ``scoring_ms`` is the row's share of the time that its model took.
    With ``ordinary``, a value for each feature, ``ordinary_scores`` has for each feature that
    the model reads the score had that feature this value.  ``counted`` may be a frame with the
    same rows' models that costs less to compute than ``df``; it may have rows more than once.

    ``payloads`` holds ``model_sha256, model_type, data`` of the models that
    rows may name (by ``sha_col``).  A row whose model reads a NaN or infinite feature, or whose
    tree reaches no prediction, gets a null score.
    """
    features = features or FEATURES
    extra = [T.StructField("score", T.DoubleType())]
    if with_proba:
        extra.append(T.StructField("probabilities", PROBA_TYPE))
    if timed:
        extra.append(T.StructField("scoring_ms", T.DoubleType()))
    if ordinary is not None:
        extra.append(T.StructField("ordinary_scores", T.ArrayType(T.DoubleType())))
    out_schema = T.StructType(list(df.schema.fields) + extra)
    # One small job lists the models and their sizes, stopping past the count bound.
    sizes = payloads.select("model_sha256", F.length("data").alias("n")).limit(
        max(BROADCAST_MODELS, EXPRESSION_NODES) + 1).collect()
    if not (with_proba or timed or ordinary) and features == FEATURES:
        score = _as_expression(payloads, sizes, sha_col, formats)
        if score is not None:
            return df.withColumn("score", score)
    bc = None
    if len(sizes) <= BROADCAST_MODELS and sum(r["n"] for r in sizes) <= broadcast_bytes:
        bc = _model_broadcast(df.sparkSession, payloads, frozenset(r["model_sha256"] for r in sizes))
    else:
        df = _sorted_by_model(df, df if counted is None else counted, payloads, sha_col)
    return df.mapInArrow(
        _batch_scorer(bc, features, sha_col, type_col, with_proba, formats, timed, ordinary), out_schema)


def _as_expression(payloads: DataFrame, sizes: list, sha_col: str, formats: dict | None):
    """The score as an expression over the row's model, if all models together are small enough; else None."""
    if not sizes or len(sizes) > EXPRESSION_NODES or sum(r["n"] for r in sizes) > EXPRESSION_NODES * 1000:
        return None
    models = {r["model_sha256"]: WORKER_CACHE.get(r["model_sha256"], r["model_type"], bytes(r["data"]), formats)
              for r in payloads.select("model_sha256", "model_type", "data").collect()}
    nodes = [columns.size(model) for model in models.values()]
    if None in nodes or sum(nodes) > EXPRESSION_NODES:
        return None
    out = F
    for sha, model in models.items():
        out = out.when(F.col(sha_col) == sha, columns.score(model))
    return out.otherwise(F.lit(None).cast("double"))


_BROADCASTS: OrderedDict = OrderedDict()
_KEEP_BROADCASTS = 4


def _model_broadcast(spark, payloads: DataFrame, shas: frozenset):
    """A broadcast of ``{model_sha256: bytes}``, shared by calls with the same models.

    The bytes are collected only when no broadcast of that set of hashes exists.
    Older broadcasts are released from the executors, so a long-running stream
    does not pile them up.
    """
    app = spark.sparkContext.applicationId
    key = (app, shas)
    bc = _BROADCASTS.get(key)
    if bc is None:
        table = {r["model_sha256"]: bytes(r["data"]) for r in payloads.select("model_sha256", "data").collect()}
        bc = spark.sparkContext.broadcast(table)
        _BROADCASTS[key] = bc
        while len(_BROADCASTS) > _KEEP_BROADCASTS:
            (old_app, _), old = _BROADCASTS.popitem(last=False)
            if old_app == app:
                old.unpersist()
    else:
        _BROADCASTS.move_to_end(key)
    return bc


def _sorted_by_model(df: DataFrame, counted: DataFrame, payloads: DataFrame, sha_col: str) -> DataFrame:
    """Rows sorted by model within each partition, after a row with the model's bytes in ``_model``."""
    # Only models with many records need salts.  They are few, so no records are exchanged to find theirs.
    hot = (counted.groupBy(F.col(sha_col).alias("_sha")).agg(F.count(F.lit(1)).alias("_n"))
           .filter(F.col("_n") > ROWS_PER_GROUP)
           .select("_sha", F.ceil(F.col("_n") / F.lit(ROWS_PER_GROUP)).cast("long").alias("_salts")))

    def with_salts(rows: DataFrame) -> DataFrame:
        """``_salts`` per row; rows without a model count as those of one."""
        found = rows.join(F.broadcast(hot), F.col(sha_col).eqNullSafe(F.col("_sha")), "left").drop("_sha")
        return found.withColumn("_salts", F.coalesce("_salts", F.lit(1).cast("long")))

    salted = with_salts(df).withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.col("_salts"))).drop("_salts")
    models = (with_salts(payloads.select(F.col("model_sha256").alias(sha_col), F.col("data").alias("_model")))
              .withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_salts") - 1))).drop("_salts"))
    together = salted.withColumn("_model", F.lit(None).cast("binary")).unionByName(models, allowMissingColumns=True)
    return together.repartition(sha_col, "_salt").sortWithinPartitions(sha_col, "_salt", F.col("_model").isNull())


def argmax_index(col: str):
    """Zero-based index of the first maximum of an array column, as a double (JVM side).

    Scans from index 0 holding the best so far; an element replaces it only when
    strictly greater.  So the first of equal maxima wins, NaN at index 0 keeps
    index 0, and a later NaN never wins (Spark orders NaN above all numbers, so
    a plain ``array_max`` would be wrong).  Null or empty arrays give null.
    """
    arr = F.col(col)
    init = F.struct(F.lit(0).alias("i"), F.lit(0).alias("best"), arr[0].cast("double").alias("v"))

    def step(acc, x):
        i = acc["i"] + 1
        better = (~F.isnan(x.cast("double"))) & (~F.isnan(acc["v"])) & (x.cast("double") > acc["v"])
        return F.struct(i.alias("i"),
                        F.when(better, i).otherwise(acc["best"]).alias("best"),
                        F.when(better, x.cast("double")).otherwise(acc["v"]).alias("v"))

    folded = F.aggregate(F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0))), init, step)
    return F.when(arr.isNull() | (F.size(arr) == 0), F.lit(None).cast("double")).otherwise(
        folded["best"].cast("double"))


def assemble_tensor(records: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Add ``features``: the eleven features in field order as float32, rounded to nearest."""
    features = features or FEATURES
    return records.withColumn("features", F.array(*[F.col(c).cast("float") for c in features]))
