"""Questions about models on live records: what a candidate would change, what a withdrawn
model did, and what each feature contributes to a score.

Each job gives every record the models it needs by broadcast joins and scores it in place;
records are not exchanged, but for sums per routing key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.functions.pmml import FEATURE_FIELDS, column_name
from decanter.operators import registry
from decanter.operators.asof import asof_join
from decanter.operators.scoring import FEATURES, score_with_models
from decanter.plans import service as S
from decanter.plans.landing import read_records_csv
from decanter.plans.promotion import verified
from decanter.session import fresh_dir, model_topic
from decanter.sources import messages
from decanter.sources.topics import read_topic, write_messages


def _named(models: DataFrame, prefix: str) -> DataFrame:
    """One row per routing key: the place, hash and format of its model, with a prefix."""
    return models.select("data_type", *[F.col(c).alias(f"{prefix}_{c}") for c in
                                        ("partition", "offset", "model_sha256", "model_type")])


def try_candidates(recs: DataFrame, current: DataFrame, candidates: DataFrame) -> DataFrame:
    """Score each record with its key's candidate and with its current model, and compare per key.

    ``current`` and ``candidates`` are validated updates; of each, the newest sound one of a
    key counts.  Scores are equal if they differ by 1e-9 of the larger one at most.
    """
    keys = _named(registry.current_models(candidates), "candidate").join(
        _named(registry.current_models(current), "current"), "data_type", "left").cache()
    payloads = registry.model_payloads(current).unionByName(registry.model_payloads(candidates)).dropDuplicates(
        ["model_sha256", "model_type"])
    assigned = S.join_by_key(recs, keys)
    rows = score_with_models(assigned, payloads, sha_col="candidate_model_sha256", type_col="candidate_model_type"
                             ).withColumnRenamed("score", "new").drop("candidate_model_sha256", "candidate_model_type")
    rows = score_with_models(rows, payloads, sha_col="current_model_sha256", type_col="current_model_type", counted=assigned)
    change = F.abs(F.col("new") - F.col("score"))
    changed = change > 1e-9 * F.greatest(F.abs("new"), F.abs("score"))
    places = ["candidate_partition", "candidate_offset", "current_partition", "current_offset"]
    return rows.groupBy("data_type", *places).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("new").isNull()).alias("candidate_nulls"),
        F.count(change).alias("compared"), F.count_if(changed).alias("changed"),
        F.avg(change).alias("mean_change"), F.max(change).alias("max_change"))


def trial_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What promoting the candidates of a tables folder would change, per routing key."""
    candidates = verified(messages.decode_models(read_topic(spark, S.table_path(tables_dir, "model_candidates")))).cache()
    return try_candidates(S.records(spark, tables_dir), S.validated(spark, tables_dir), candidates)


def withdrawal(recs: DataFrame, updates: DataFrame, data_type: str) -> tuple[DataFrame, DataFrame]:
    """What taking back the current model of ``data_type`` changes: scores, and models in force.

    All valid updates with its format and bytes are withdrawn, whatever their key and name.
    The first result has a row for each record that they scored, with the score that the
    remaining models give; the second the models that keys fall back to.
    """
    valid = registry.valid_updates(updates)
    current = registry.current_models(updates)
    bad = current.filter(F.col("data_type") == data_type).select("model_sha256", "model_type")
    kinds = ["model_sha256", "model_type"]
    taken = valid.join(F.broadcast(bad), kinds, "left_semi")  # bad has one row at most
    left = valid.join(F.broadcast(bad), kinds, "left_anti").cache()
    payloads = registry.model_payloads(updates)
    scored = S.assign_asof(recs, updates).drop("valid_to", "family", "model_ts").join(F.broadcast(bad), kinds, "left_semi")
    scored = score_with_models(scored, payloads.join(F.broadcast(bad), kinds, "left_semi")).withColumnsRenamed(
        {"model_partition": "withdrawn_partition", "model_offset": "withdrawn_offset", "score": "withdrawn_score"}).drop(
        *kinds, "model_name")
    again = asof_join(scored, S.version_table(left), by="data_type", left_time="ts", right_time="model_ts",
                      right_order=["model_partition", "model_offset"], how="left")
    rows = score_with_models(again, payloads).select(
        "partition", "offset", "ts", "data_type", "withdrawn_partition", "withdrawn_offset", "withdrawn_score",
        "model_partition", "model_offset", "score", "model_name")
    hit = current.join(taken.select("partition", "offset"), ["partition", "offset"], "left_semi").select("data_type")
    successors = registry.current_models(left).join(hit, "data_type", "left_semi").select("partition", "offset")
    return rows, left.join(successors, ["partition", "offset"])


def withdraw(spark: SparkSession, recs: DataFrame, updates: DataFrame, data_type: str, scores: str, topic: str) -> DataFrame:
    """Carry out a withdrawal: correct the scores table, and publish the models in force again.

    ``scores`` is a folder of as-of scores.  Rows that no other model can score are
    removed from it.  The corrected table is complete before it replaces the old one.
    """
    rows, successors = withdrawal(recs, updates, data_type)
    staged = fresh_dir(spark, "withdrawal")
    S.write_table(rows, f"{staged}/changes")
    rows = spark.read.parquet(f"{staged}/changes")
    held = spark.read.parquet(scores)
    fixed = rows.filter("model_offset is not null").select(*held.columns)
    S.write_table(held.join(rows, ["partition", "offset"], "left_anti").select(*held.columns).unionByName(fixed),
                  f"{staged}/scores")
    S.write_table(spark.read.parquet(f"{staged}/scores"), scores)
    write_messages(messages.encode_models(successors.withColumn("key", F.encode("data_type", "UTF-8")), keep=["key"]),
                   "wine-models", path=topic)
    return rows.drop("model_name")


def withdraw_model(spark: SparkSession, tables_dir: str, data_type: str = "wine", scores: str | None = None,
                   topic: str | None = None) -> DataFrame:
    """Take back the current model of ``data_type``; without a scores folder, the as-of scores are written first."""
    if scores is None:
        scores = fresh_dir(spark, "scores")
        S.write_scores(spark, tables_dir, scores)
    return withdraw(spark, S.records(spark, tables_dir), S.validated(spark, tables_dir), data_type, scores,
                    topic or model_topic(spark))


def ordinary_values(lines: DataFrame) -> dict[str, float]:
    """Per feature the lower median of the landed records; empty without any."""
    row = lines.agg(*[F.expr(f"percentile_disc(0.5) within group (order by {c})").alias(c) for c in FEATURES]).first()
    return {name: value for name, value in row.asDict().items() if value is not None}


_COLUMNS = {name: column_name(name) for name in FEATURE_FIELDS}


def explain(assigned: DataFrame, payloads: DataFrame, fields: DataFrame, ordinary: dict[str, float]) -> DataFrame:
    """For each record with a score and feature that its model reads: the score had that feature been ordinary.

    ``assigned`` has the records with their models, and ``fields`` the PMML names that each
    model reads.  A record meets its model once, for all its scores, and gets a row for each
    feature only after that.
    """
    if not ordinary:
        assigned = assigned.limit(0)
    scored = score_with_models(assigned, payloads, ordinary=[ordinary.get(c, float("nan")) for c in FEATURES])
    values = F.create_map(*[x for name, column in _COLUMNS.items() for x in (
        F.lit(name), F.struct(F.lit(column).alias("feature"), F.col(column).alias("value"),
                              F.lit(ordinary.get(column)).cast("double").alias("ordinary_value"),
                              F.col("ordinary_scores")[FEATURES.index(column)].alias("ordinary_score")))])
    rows = scored.filter("score is not null").join(fields, ["model_partition", "model_offset"]).select(
        "partition", "offset", "score", F.explode("fields").alias("_field"), values.alias("_values"))
    return rows.withColumn("_own", F.element_at("_values", F.col("_field"))).select("partition", "offset", "score", "_own.*")


def explain_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explain every score of a tables folder by one feature at a time."""
    val = S.validated(spark, tables_dir)
    fields = S.model_info(val).select("model_partition", "model_offset", "fields")
    if val.count() <= S.CURRENT_BROADCAST_ROWS:
        fields = F.broadcast(fields)
    assigned = S.assign_asof(S.records(spark, tables_dir), val).select(
        "partition", "offset", *FEATURES, "model_partition", "model_offset", "model_sha256", "model_type")
    return explain(assigned, registry.model_payloads(val), fields, ordinary_values(read_records_csv(spark, tables_dir))).select(
        "partition", "offset", "feature", "value", "ordinary_value", "score", "ordinary_score")
