"""Model registry: which updates are admitted, and which model is in force.

Validation parses each *distinct payload* once (by SHA-256 and format), in a
distributed ``mapInArrow`` over the payload table, and joins the decision back
to every update that carried those bytes.  Republished models therefore cost
nothing extra.  The registry views are small relative to the record stream:
one row per update, or per routing key.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decanter.functions.models import admit
from decanter.sources.messages import few_models

_ADMISSION = T.StructType([
    T.StructField("model_type", T.IntegerType()),
    T.StructField("model_sha256", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("classifier", T.BooleanType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("fields", T.ArrayType(T.StringType())),
])


def _admit_payloads(formats):
    def run(batches):
        for batch in few_models(batches):
            kinds, data = batch.column("model_type"), batch.column("data")
            decisions = [admit(kind.as_py(), payload.as_py(), formats) for kind, payload in zip(kinds, data)]
            info = [v[3] or {} for v in decisions]
            yield pa.RecordBatch.from_arrays([
                kinds,
                batch.column("model_sha256"),
                pa.array([v[0] for v in decisions], pa.string()),
                pa.array([v[1] for v in decisions], pa.string()),
                pa.array([v[2] for v in decisions], pa.string()),
                pa.array([i.get("classifier") for i in info], pa.bool_()),
                pa.array([i.get("labels") for i in info], pa.list_(pa.string())),
                pa.array([i.get("fields") for i in info], pa.list_(pa.string())),
            ], names=_ADMISSION.fieldNames())
    return run


def filter_inline_models(updates: DataFrame) -> DataFrame:
    """Updates that carry model bytes inline (empty bytes included)."""
    return updates.filter(F.col("data").isNotNull())


def known_types(formats: dict | None = None) -> list[int]:
    return sorted({0, 1} | set(formats or {}))


def payload_admissions(updates: DataFrame, formats: dict | None = None) -> DataFrame:
    """Status of each distinct (format, payload) among inline updates of known format."""
    payloads = (updates
                .filter(F.col("data").isNotNull() & F.col("model_type").isin(*known_types(formats)))
                .select("model_type", F.sha2("data", 256).alias("model_sha256"), "data")
                .distinct())
    # Parsing a model is CPU heavy: spread the distinct payloads over all cores.
    # A fixed partition count keeps adaptive execution from merging them into
    # one task just because the payload table is small in bytes.
    cores = updates.sparkSession.sparkContext.defaultParallelism
    payloads = payloads.repartition(cores, F.col("model_sha256"))
    return payloads.mapInArrow(_admit_payloads(formats), _ADMISSION)


def validate_models(updates: DataFrame, formats: dict | None = None) -> DataFrame:
    """Every decoded update with ``status``, ``family``, ``reason`` and ``model_sha256``.

    ``not_inline`` when there are no bytes, ``unknown_type`` when the format is
    neither 0 (graph) nor 1 (PMML) nor a plugged-in format, else ``ok`` or
    ``load_failed`` from loading.
    """
    decisions = payload_admissions(updates, formats)
    known = known_types(formats)
    tagged = updates.withColumn(
        "model_sha256", F.when(F.col("data").isNotNull(), F.sha2("data", 256))
    )
    joined = tagged.join(decisions, ["model_type", "model_sha256"], "left")
    status = (F.when(F.col("data").isNull(), F.lit("not_inline"))
              .when(~F.col("model_type").isin(*known), F.lit("unknown_type"))
              .otherwise(F.col("status")))
    reason = (F.when(F.col("data").isNull(), F.lit("no inline model bytes"))
              .when(~F.col("model_type").isin(*known), F.concat(F.lit("unknown model type "), F.col("model_type").cast("string")))
              .otherwise(F.col("reason")))
    return (joined.withColumn("status", status)
            .withColumn("reason", reason)
            .withColumn("family", F.when(F.col("status") == "ok", F.col("family"))))


def valid_updates(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("status") == "ok")


def current_models(validated: DataFrame) -> DataFrame:
    """Per routing key, the valid update with the greatest (ts, partition, offset).

    A pre-aggregation per key: ``max_by`` combines map-side, so only one row per
    key and task crosses the shuffle whatever the skew of keys.
    """
    order = F.struct("ts", "partition", "offset")
    best = F.max_by(
        F.struct("partition", "offset", "ts", "name", "model_type", "family", "model_sha256", "classifier"), order
    )
    return (valid_updates(validated).groupBy("data_type").agg(best.alias("m"))
            .select("data_type", "m.*"))


def model_versions(validated: DataFrame) -> DataFrame:
    """Each valid update with ``valid_from`` (its ts) and ``valid_to`` (next valid ts of its key).

    The next update is found per key and time bucket, so a routing key with a
    large share of all updates is still spread over many tasks.
    """
    from decanter.operators.asof import plan_buckets, with_next_time
    valid = valid_updates(validated)
    plan = plan_buckets(valid, ["data_type"], "ts")
    return (with_next_time(valid, ["data_type"], "ts", ["partition", "offset"], plan.width_us)
            .withColumn("valid_from", F.col("ts")))


def model_payloads(validated: DataFrame) -> DataFrame:
    """Distinct valid model payloads: ``model_sha256, model_type, data``."""
    return (valid_updates(validated)
            .select("model_sha256", "model_type", "data")
            .distinct())


def union_streams(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Records (kind 1) and model updates (kind 0) as one envelope stream; a bag union."""
    recs = records.select(F.lit(1).cast("tinyint").alias("kind"), "partition", "offset", "ts", "data_type")
    mods = updates.select(F.lit(0).cast("tinyint").alias("kind"), "partition", "offset", "ts", "data_type")
    return mods.unionByName(recs)
