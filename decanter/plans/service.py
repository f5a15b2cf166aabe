"""Batch jobs of the scoring service over the topic dumps of a tables folder.

Every job takes the folder that holds the service's tables
(``record_messages``, ``model_messages``, ``record_lines``, ``model_files``) and
returns a lazy DataFrame.  The record stream is the large input: it is read
once, decoded in Arrow batches and shuffled once, to merge redelivered copies
by message id; joining it to its models and scoring it add no shuffle while the
model side fits its checked broadcast bounds.  The model stream is small; its
decoded and validated form is cached because several steps read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.operators import registry
from decanter.operators.asof import asof_join
from decanter.operators.scoring import FEATURES, score_with_models
from decanter.sources import messages
from decanter.sources.topics import read_topic

SCORE_COLUMNS = ["partition", "offset", "ts", "data_type", "model_partition", "model_offset", "model_name", "score"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, table_path(tables_dir, "record_messages"))


def raw_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, table_path(tables_dir, "model_messages"))


def records(spark: SparkSession, tables_dir: str, with_key: bool = False) -> DataFrame:
    return messages.decode_records(raw_records(spark, tables_dir), with_key=with_key)


def record_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time and routing key of every delivered record, copies included: enough to see which models have many records."""
    return messages.decode_record_messages(raw_records(spark, tables_dir)).filter(F.col("error").isNull()).select(
        "ts", "data_type")


def updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.decode_models(raw_models(spark, tables_dir))


def validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded model updates with their admission status (small; cached)."""
    return registry.validate_models(updates(spark, tables_dir)).cache()


def version_table(validated_updates: DataFrame) -> DataFrame:
    """Valid updates as the right side of the as-of join: only what scoring needs
    (no model bytes, labels or field lists), so the broadcast bucket table stays narrow."""
    return registry.valid_updates(validated_updates).select(
        "data_type",
        F.col("partition").alias("model_partition"),
        F.col("offset").alias("model_offset"),
        F.col("ts").alias("model_ts"),
        F.col("name").alias("model_name"),
        "model_type",
        "family",
        "model_sha256",
    )


def model_info(validated_updates: DataFrame) -> DataFrame:
    """Labels and read fields of each valid update, keyed by its message position."""
    return registry.valid_updates(validated_updates).select(
        F.col("partition").alias("model_partition"), F.col("offset").alias("model_offset"),
        "classifier", "labels", "fields")


def assign_asof(recs: DataFrame, validated_updates: DataFrame, how: str = "inner") -> DataFrame:
    """Each record with the valid update in force for its key at its ts."""
    return asof_join(
        recs, version_table(validated_updates),
        by="data_type", left_time="ts", right_time="model_ts",
        right_order=["model_partition", "model_offset"], how=how,
    )


CURRENT_BROADCAST_ROWS = 1_000_000  # routing keys we accept to broadcast with their current model


def current_table(validated_updates: DataFrame, with_info: bool = False) -> DataFrame:
    """One row per routing key: its current model, named as the as-of side is."""
    cur = registry.current_models(validated_updates).select(
        "data_type",
        F.col("partition").alias("model_partition"),
        F.col("offset").alias("model_offset"),
        F.col("name").alias("model_name"),
        "model_type",
        "family",
        "model_sha256",
        "classifier",
    )
    if with_info:
        cur = cur.join(model_info(validated_updates).drop("classifier"), ["model_partition", "model_offset"])
    return cur


def assign_current(recs: DataFrame, validated_updates: DataFrame, with_info: bool = False) -> DataFrame:
    """Each record of a key that has a current model, with that model.

    The current-model table has one row per key.  It is counted first (from the
    cached registry) and broadcast when within ``CURRENT_BROADCAST_ROWS``, so the
    records are not shuffled; beyond that, a shuffle join on the key.
    """
    return join_by_key(recs, current_table(validated_updates, with_info))


def join_by_key(recs: DataFrame, per_key: DataFrame) -> DataFrame:
    """Records with the row of their routing key; a table of few keys is broadcast."""
    if per_key.count() <= CURRENT_BROADCAST_ROWS:
        per_key = F.broadcast(per_key)
    return recs.join(per_key, "data_type")


def score_records_asof(recs: DataFrame, model_updates: DataFrame, *, order: list[str]) -> DataFrame:
    """Score any record table as of its records' times against any table of model updates.

    ``recs`` has ``ts``, ``data_type`` and the eleven features (other columns are
    kept); ``model_updates`` has ``ts, data_type, name, model_type, data,
    location`` and the ``order`` columns that break ties between equal times.
    Each output row gains ``model_<order column>``, ``model_name`` and ``score``.
    """
    val = registry.validate_models(model_updates).cache()
    versions = registry.valid_updates(val).select(
        "data_type", F.col("ts").alias("model_ts"), F.col("name").alias("model_name"), "model_type",
        "model_sha256", *[F.col(c).alias(f"model_{c}") for c in order])
    assigned = asof_join(recs, versions, by="data_type", left_time="ts", right_time="model_ts",
                         right_order=[f"model_{c}" for c in order])
    return score_with_models(assigned, registry.model_payloads(val))


def scored_asof(spark: SparkSession, tables_dir: str, with_proba: bool = False) -> DataFrame:
    val = validated(spark, tables_dir)
    assigned = assign_asof(records(spark, tables_dir), val).drop("model_ts", "valid_to", "family")
    return score_with_models(assigned, registry.model_payloads(val), with_proba=with_proba,
                             counted=assign_asof(record_times(spark, tables_dir), val))


def score_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every record with the model in force for its routing key at its time."""
    return scored_asof(spark, tables_dir).select(*SCORE_COLUMNS)


def unscored_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that met no valid model for their key at their time (never scored later)."""
    val = validated(spark, tables_dir)
    return assign_asof(records(spark, tables_dir), val, how="left_anti").select("partition", "offset", "ts", "data_type")


def scored_current(spark: SparkSession, tables_dir: str, which=None) -> DataFrame:
    """Records scored by their key's current model, if it meets the condition ``which``."""
    val = validated(spark, tables_dir)
    current = current_table(val)
    if which is not None:
        current = current.filter(which)
    payloads = registry.model_payloads(val).join(current, ["model_sha256", "model_type"], "left_semi")
    return score_with_models(join_by_key(records(spark, tables_dir), current), payloads,
                             counted=join_by_key(record_times(spark, tables_dir), current))


def score_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rescore every record of a key that has a current model with that model."""
    return scored_current(spark, tables_dir).select(
        "partition", "offset", "data_type", "model_partition", "model_offset", "family", "score")


def _score_family(spark, tables_dir, predicate) -> DataFrame:
    return scored_current(spark, tables_dir, predicate).select(
        "partition", "offset", "data_type", "model_partition", "model_offset", "score")


def score_linear(spark, tables_dir):
    """Records of keys whose current model is a linear regression, scored by it."""
    return _score_family(spark, tables_dir, F.col("family") == "regression")


def score_glm(spark, tables_dir):
    """Records of keys whose current model is a generalized linear model, scored by it."""
    return _score_family(spark, tables_dir, F.col("family") == "general_regression")


def score_forest(spark, tables_dir):
    """Records of keys whose current model is a random forest, scored by it."""
    return _score_family(spark, tables_dir, F.col("family") == "mining")


def score_mlp(spark, tables_dir):
    """Records of keys whose current model is a neural network, scored by it."""
    return _score_family(spark, tables_dir, F.col("family") == "neural_network")


def score_tensor_graph(spark, tables_dir):
    """Records of keys whose current model is a frozen dense graph, scored by it."""
    return _score_family(spark, tables_dir, F.col("family") == "graph")


def score_tree_regression(spark, tables_dir):
    """Records of keys whose current model is a regression tree, scored by it."""
    return _score_family(spark, tables_dir, (F.col("family") == "tree") & ~F.col("classifier"))


def score_tree_classification(spark, tables_dir):
    """Records of keys whose current model is a classification tree, scored by it."""
    return _score_family(spark, tables_dir, (F.col("family") == "tree") & F.col("classifier"))


def shadow_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scored record with the score its key's current model would give it.

    One pass: records get their as-of model and their key's current model, and
    the two scorings run back to back on the same rows.
    """
    val = validated(spark, tables_dir)
    asof = assign_asof(records(spark, tables_dir), val).select(
        "partition", "offset", "data_type", *FEATURES,
        F.col("model_offset").alias("asof_offset"),
        F.col("model_partition").alias("asof_partition"),
        "model_sha256", "model_type")
    cur = current_table(val).select(
        "data_type",
        F.col("model_partition").alias("current_partition"),
        F.col("model_offset").alias("current_offset"),
        F.col("model_sha256").alias("current_sha256"),
        F.col("model_type").alias("current_type"))
    payloads = registry.model_payloads(val)
    rows = join_by_key(asof, cur)
    first = score_with_models(rows, payloads).withColumnRenamed("score", "asof_score").drop("model_sha256", "model_type")
    both = score_with_models(first, payloads, sha_col="current_sha256", type_col="current_type", counted=rows)
    same = (F.col("asof_partition") == F.col("current_partition")) & (F.col("asof_offset") == F.col("current_offset"))
    return both.select(
        "partition", "offset", "data_type", "asof_offset", "current_offset",
        same.alias("same_model"), "asof_score", F.col("score").alias("current_score"),
        (F.col("score") - F.col("asof_score")).alias("diff"))


def class_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared class probability of each record scored by a classifier (current model).

    Probabilities are null when a feature the model reads is NaN or infinite.
    """
    val = validated(spark, tables_dir)
    assigned = assign_current(records(spark, tables_dir), val, with_info=True).filter(F.col("classifier")).drop("fields")
    scored = score_with_models(assigned, registry.model_payloads(val), with_proba=True)
    probs = F.coalesce(F.col("probabilities"), F.array_repeat(F.lit(None).cast("double"), F.size("labels")))
    return (scored.select("partition", "offset", F.posexplode(F.col("labels")).alias("i", "label"), probs.alias("p"))
            .select("partition", "offset", "label", F.get(F.col("p"), F.col("i")).alias("probability")))


# Record column of each PMML feature name: spaces become underscores, pH is ph.
def _feature_map():
    from decanter.functions.pmml import FEATURE_FIELDS, column_name
    return FEATURE_FIELDS, {f: column_name(f) for f in FEATURE_FIELDS}


def bind_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each record scored by a PMML model, the fields the model reads bound to values."""
    fields, names = _feature_map()
    val = validated(spark, tables_dir)
    assigned = (assign_asof(records(spark, tables_dir), val).filter(F.col("model_type") == 1)
                .join(model_info(val), ["model_partition", "model_offset"]))
    by_field = F.create_map(*[x for f in fields for x in (F.lit(f), F.col(names[f]))])
    col_of = F.create_map(*[x for f in fields for x in (F.lit(f), F.lit(names[f]))])
    return (assigned.select("partition", "offset", by_field.alias("_v"), F.explode("fields").alias("field"))
            .select("partition", "offset", "field",
                    F.element_at(col_of, F.col("field")).alias("column_name"),
                    F.element_at(F.col("_v"), F.col("field")).alias("value")))


def target_to_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid classifier's declared class labels and the numbers they stand for."""
    val = registry.valid_updates(validated(spark, tables_dir)).filter(F.col("classifier"))
    return (val.select("partition", "offset", F.posexplode("labels").alias("pos", "label"))
            .select("partition", "offset", (F.col("pos") + 1).cast("int").alias("position"), "label",
                    F.trim("label").try_cast("double").alias("value")))


def score_lines(lines: DataFrame, validated_updates: DataFrame, data_type: str = "wine") -> DataFrame:
    """Accepted landing lines scored with the current model of ``data_type``."""
    from decanter.sources.landing import read_records_csv
    recs = read_records_csv(lines, data_type)
    # One row at most, as all lines have the same key.
    current = current_table(validated_updates.filter(F.col("data_type") == data_type))
    payload = registry.model_payloads(validated_updates).join(F.broadcast(current), ["model_sha256", "model_type"], "left_semi")
    return score_with_models(recs.join(F.broadcast(current), "data_type"), payload)


def record_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "record_lines"))


def score_landed_lines(spark: SparkSession, tables_dir: str, data_type: str = "wine") -> DataFrame:
    """Landing lines scored in batch with the model now in force for ``data_type``."""
    scored = score_lines(record_lines(spark, tables_dir), validated(spark, tables_dir), data_type)
    return scored.select("path", "line_no", "model_partition", "model_offset", "score")


def evaluate_models(spark: SparkSession, tables_dir: str, data_type: str = "wine") -> DataFrame:
    """How well the current model of ``data_type`` predicts graded quality on labeled lines."""
    scored = score_lines(record_lines(spark, tables_dir), validated(spark, tables_dir), data_type)
    labeled = scored.filter(F.col("quality").isNotNull())
    err = F.col("score") - F.col("quality")
    exact = F.when(F.col("score").isNotNull(), (F.col("score") == F.col("quality")).cast("double"))
    return (labeled.groupBy("data_type", F.col("model_partition").alias("partition"),
                            F.col("model_offset").alias("offset"), "family")
            .agg(F.count("score").alias("n"),
                 F.sqrt(F.avg(err * err)).alias("rmse"),
                 F.avg(F.abs(err)).alias("mae"),
                 F.avg(exact).alias("exact_share")))


def model_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model message not accepted: malformed, or decoded but refused, with a reason."""
    bad = messages.malformed_models(raw_models(spark, tables_dir)).select(
        "partition", "offset", "ts",
        F.lit(None).cast("string").alias("data_type"), F.lit(None).cast("string").alias("name"),
        F.lit("malformed").alias("status"), "reason")
    refused = validated(spark, tables_dir).filter(F.col("status") != "ok").select(
        "partition", "offset", "ts", "data_type", "name", "status", "reason")
    return bad.unionByName(refused)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing what a previous run wrote there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_scores(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Write the as-of scores to ``target`` (a rerun replaces them) and read them back."""
    write_table(score_asof(spark, tables_dir), target)
    return spark.read.parquet(target)


def write_rejections(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Write the reject table of the model topic to ``target`` and read it back."""
    write_table(model_rejections(spark, tables_dir), target)
    return spark.read.parquet(target)


def live_vs_replay_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records a live stream scores with another model than a replay by timestamps does.

    Live, a message is seen when it arrives: no earlier than the latest
    timestamp already delivered in its topic partition (the running maximum in
    offset order).  The live model of a record is the valid update that arrived
    last before it (the service keeps no history, so a late update still
    replaces the model and a late record gets whatever is current); the replay
    model is the as-of model by timestamps.  One row per record where the two
    differ, including records only one of them scores, with both models and the
    record's and its live model's lateness.
    """
    from decanter.plans.reports import prior_max_timestamps

    recs = records(spark, tables_dir)
    val = validated(spark, tables_dir)

    def arrival(raw: DataFrame) -> DataFrame:
        scanned = prior_max_timestamps(raw)
        return scanned.select("partition", "offset",
                              F.greatest("timestamp", F.coalesce("max_prior_ts", "timestamp")).alias("arrival_ts"))

    rec_arr = recs.select("partition", "offset", "ts", "data_type").join(
        arrival(raw_records(spark, tables_dir)), ["partition", "offset"])
    mod_arr = registry.valid_updates(val).join(arrival(raw_models(spark, tables_dir)), ["partition", "offset"])
    live_versions = mod_arr.select(
        "data_type",
        F.col("partition").alias("live_partition"), F.col("offset").alias("live_offset"),
        F.col("arrival_ts").alias("live_arrival"), F.col("ts").alias("live_model_ts"))
    live = asof_join(rec_arr, live_versions, by="data_type", left_time="arrival_ts", right_time="live_arrival",
                     right_order=["live_partition", "live_offset"], how="left").drop("valid_to")
    # The same rows meet their replay model next.
    both = assign_asof(live, val, how="left").withColumnsRenamed(
        {"model_partition": "replay_partition", "model_offset": "replay_offset"})
    differs = ~((F.col("live_partition").eqNullSafe(F.col("replay_partition")))
                & (F.col("live_offset").eqNullSafe(F.col("replay_offset"))))
    return both.filter(differs).select(
        "partition", "offset", "ts", "data_type", "arrival_ts",
        "live_partition", "live_offset", "replay_partition", "replay_offset",
        ((F.unix_micros("arrival_ts") - F.unix_micros("ts")) / 1000).cast("long").alias("record_delay_ms"),
        ((F.unix_micros("live_arrival") - F.unix_micros("live_model_ts")) / 1000).cast("long").alias("model_delay_ms"))


def score_custom(spark: SparkSession, tables_dir: str, formats: dict | None = None) -> DataFrame:
    """Score records with a user's own model format plugged in beside PMML and graphs.

    ``formats`` maps format numbers to loaders (by default the bounded quality
    regression of ``decanter.functions.custom`` as format 7).  Updates in those
    formats are admitted through their loader, may become a key's current model,
    and score that key's records.  Output as ``score_by_model``, for the records
    whose current model is in a plugged-in format.
    """
    from decanter.functions.custom import EXAMPLE_FORMATS
    formats = formats or EXAMPLE_FORMATS
    val = registry.validate_models(updates(spark, tables_dir), formats).cache()
    assigned = assign_current(records(spark, tables_dir), val).filter(F.col("model_type").isin(*formats))
    scored = score_with_models(assigned, registry.model_payloads(val), formats=formats)
    return scored.select("partition", "offset", "data_type", "model_partition", "model_offset", "family", "score")
