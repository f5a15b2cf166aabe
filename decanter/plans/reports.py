"""Monitoring and reporting jobs over the topics and the scores.

All of them are DataFrame aggregates with map-side partial aggregation.  Where
an order within a topic partition matters (lateness), each partition is cut into
offset chunks that are processed in parallel, with the running maximum of the
earlier chunks carried in, so one topic partition never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decanter.operators import registry
from decanter.plans import service as S
from decanter.sources.messages import FEATURES
from decanter.sources.topics import MESSAGE_ID

OFFSET_CHUNK = 1 << 18  # offsets per chunk for per-partition scans


def _both_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.raw_records(spark, tables_dir).unionByName(S.raw_models(spark, tables_dir))


def count_messages_batch(raw: DataFrame) -> DataFrame:
    """Per topic: distinct messages, null values, and value bytes over distinct messages."""
    distinct = raw.select(*MESSAGE_ID, "value").dropDuplicates(MESSAGE_ID)
    return distinct.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("long").alias("value_bytes"),
    )


def partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range, distinct message count, gaps and time range per topic partition."""
    raw = _both_topics(spark, tables_dir).select(*MESSAGE_ID, "timestamp")
    return (raw.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("messages"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"))
        .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages"))
        .select("topic", "partition", "min_offset", "max_offset", "messages", "missing", "min_ts", "max_ts"))


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once on either topic, with their number of copies."""
    raw = _both_topics(spark, tables_dir).select(*MESSAGE_ID)
    return (raw.groupBy(*MESSAGE_ID).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def prior_max_timestamps(raw: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Each distinct message with ``max_prior_ts``: the latest timestamp at a lower
    offset of its topic partition (null for the first message).

    Each partition is cut into offset chunks; a chunk's carry-in is the maximum
    timestamp of all earlier chunks (a small prefix scan over chunk maxima), and
    the scan inside a chunk is a window over that chunk only.
    """
    # One shuffle by (topic, partition, chunk) serves the de-duplication (copies are
    # identical, so their timestamp is the max) and the scan inside each chunk.
    ids = (raw.select("topic", "partition", "offset", "timestamp")
           .withColumn("_chunk", F.floor(F.col("offset") / F.lit(chunk))))
    msgs = (ids.repartition("topic", "partition", "_chunk")
            .groupBy("topic", "partition", "_chunk", "offset").agg(F.max("timestamp").alias("timestamp")))
    # Copies do not change a maximum, so chunk maxima come straight from the scan with
    # map-side partial aggregation: one row per chunk and task crosses the shuffle.
    chunk_max = ids.groupBy("topic", "partition", "_chunk").agg(F.max("timestamp").alias("_cmax"))
    prior = Window.partitionBy("topic", "partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.withColumn("_carry", F.max("_cmax").over(prior)).drop("_cmax")
    inner = (Window.partitionBy("topic", "partition", "_chunk").orderBy("offset")
             .rowsBetween(Window.unboundedPreceding, -1))
    scanned = (msgs.withColumn("_inner", F.max("timestamp").over(inner))
               .join(carry, ["topic", "partition", "_chunk"], "left"))
    return (scanned.withColumn("max_prior_ts", F.greatest(F.col("_inner"), F.col("_carry")))
            .drop("_inner", "_carry", "_chunk"))


def late_messages(raw: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Messages whose timestamp is older than one at a lower offset of their partition."""
    return (prior_max_timestamps(raw, chunk)
            .filter(F.col("max_prior_ts") > F.col("timestamp"))
            .select("partition", "offset", F.col("timestamp").alias("ts"), "max_prior_ts",
                    ((F.unix_micros("max_prior_ts") - F.unix_micros("timestamp")) / 1000).cast("long").alias("lateness_ms")))


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record messages older than a message already seen earlier in their partition."""
    return late_messages(S.raw_records(spark, tables_dir))


def key_mismatch_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records whose transport key differs, bytewise, from their routing key."""
    recs = S.records(spark, tables_dir, with_key=True)
    return (recs.filter(F.col("key").isNotNull() & (F.col("key") != F.encode("data_type", "UTF-8")))
            .select("partition", "offset", "key", "data_type"))


def rank_keys(recs: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` routing keys by record count; ties go to the smaller key in UTF-8 byte order.

    Spark compares strings by their UTF-8 bytes, so ``Wine`` < ``wine`` and
    the NFC and NFD forms of a key are different keys.
    """
    counts = recs.groupBy("data_type").agg(F.count(F.lit(1)).alias("records"))
    total = counts.agg(F.sum("records").alias("total")).withColumn("_k", F.lit(1))
    ranked = counts.orderBy(F.col("records").desc(), F.col("data_type").asc()).limit(top)
    w = Window.orderBy(F.col("records").desc(), F.col("data_type").asc())
    # The total is one row: attach it by a constant key to the ranked rows.
    return (ranked.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .withColumn("share", F.col("records") / F.col("total"))
            .select("rank", "data_type", "records", "share"))


def hot_data_types(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The routing keys with the most records (ties to the smaller key in UTF-8 byte order)."""
    return rank_keys(S.records(spark, tables_dir), top)


def feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per routing key and feature: zeros, non-finite values, and range and mean of the rest.

    One aggregate pass computes all eleven features' statistics per key; only the
    small result is unpivoted to one row per feature.
    """
    recs = S.records(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("records")]
    for c in FEATURES:
        v = F.col(c)
        finite = ~(F.isnan(v) | v.isin(float("inf"), float("-inf")))
        aggs += [
            F.count(F.when(v == 0.0, 1)).alias(f"{c}__zeros"),
            F.count(F.when(~finite, 1)).alias(f"{c}__non_finite"),
            F.min(F.when(finite, v)).alias(f"{c}__min"),
            F.max(F.when(finite, v)).alias(f"{c}__max"),
            F.avg(F.when(finite, v)).alias(f"{c}__mean"),
        ]
    wide = recs.groupBy("data_type").agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"),
                 F.col(f"{c}__zeros").alias("zeros"),
                 F.col(f"{c}__non_finite").alias("non_finite"),
                 F.col(f"{c}__min").alias("min_value"),
                 F.col(f"{c}__max").alias("max_value"),
                 F.col(f"{c}__mean").alias("mean_value"))
        for c in FEATURES]))
    return wide.select("data_type", "records", rows.alias("f")).select(
        "data_type", "f.feature", "records", "f.zeros", "f.non_finite", "f.min_value", "f.max_value", "f.mean_value")


def _score_stats(df: DataFrame) -> list:
    nn = F.col("score").isNotNull()
    return [
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~nn, 1)).alias("null_scores"),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    ]


def scores_per_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each valid model version: records it scored and a summary of their scores."""
    val = S.validated(spark, tables_dir)
    scored = S.scored_asof(spark, tables_dir)
    per = scored.groupBy("model_partition", "model_offset").agg(
        *_score_stats(scored), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    versions = registry.valid_updates(val).select("data_type", "partition", "offset", "name")
    out = versions.join(per, (versions["partition"] == per["model_partition"]) & (versions["offset"] == per["model_offset"]), "left")
    return out.select("data_type", "partition", "offset", "name",
                      F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                      F.coalesce("null_scores", F.lit(0)).cast("long").alias("null_scores"),
                      "mean_score", "min_score", "max_score", "first_ts", "last_ts")


def score_summary_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores per routing key and hour of record time (UTC)."""
    scored = S.score_asof(spark, tables_dir)
    stats = _score_stats(scored)
    stats[0] = F.count(F.lit(1)).alias("scored")
    return (scored.groupBy("data_type", F.date_trunc("hour", "ts").alias("hour"))
            .agg(*stats, F.count_distinct("model_partition", "model_offset").alias("models")))


def unscored_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per routing key: records, records lost for want of a model, first valid model time."""
    val = S.validated(spark, tables_dir)
    assigned = S.assign_asof(S.records(spark, tables_dir), val, how="left")
    per = assigned.groupBy("data_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("model_offset").isNull(), 1)).alias("unscored"))
    first = registry.valid_updates(val).groupBy("data_type").agg(F.min("ts").alias("first_model_ts"))
    return per.join(first, "data_type", "left").select("data_type", "records", "unscored", "first_model_ts")


def model_update_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per routing key and admission status: number of updates and the latest of them."""
    return (S.validated(spark, tables_dir).groupBy("data_type", "status")
            .agg(F.count(F.lit(1)).alias("updates"), F.max("ts").alias("last_ts")))


def duplicate_model_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model bytes published more than once, across messages and keys."""
    ups = S.updates(spark, tables_dir).filter(F.col("data").isNotNull())
    return (ups.groupBy(F.sha2("data", 256).alias("model_sha256")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("data_type").alias("data_types"),
        F.count_distinct("name").alias("names"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))
        .filter(F.col("messages") >= 2))


def distinct_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct routing keys per UTC day of record time.

    Records are first reduced to one row per day and key, before and after the
    exchange, so the count is exact at the price of a sketch.  The empty routing
    key counts as a key of its own.
    """
    pairs = S.records(spark, tables_dir).select(F.date_trunc("day", "ts").alias("day"), "data_type").distinct()
    return pairs.groupBy("day").agg(F.count("data_type").alias("keys"))


def score_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each model version's scores."""
    qs = [0.5, 0.9, 0.99]
    scored = S.score_asof(spark, tables_dir).filter(F.col("score").isNotNull())
    per = scored.groupBy("model_partition", "model_offset").agg(
        F.percentile_approx("score", qs, accuracy).alias("_v"))
    return per.select(
        F.col("model_partition").alias("partition"), F.col("model_offset").alias("offset"),
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))).alias("z"),
    ).select("partition", "offset", F.col("z.q").alias("q"), F.col("z.value").alias("value"))


# DuckDB SQL over the topic tables stating what the topic reports return.
PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS messages,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       min("timestamp") AS min_ts, max("timestamp") AS max_ts
FROM (SELECT topic, "partition", "offset", "timestamp" FROM record_messages
      UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM model_messages)
GROUP BY topic, "partition"
"""

DUPLICATE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM (SELECT topic, "partition", "offset" FROM record_messages
      UNION ALL SELECT topic, "partition", "offset" FROM model_messages)
GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

LATE_RECORDS_SQL = """
WITH m AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM record_messages),
p AS (SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts FROM m)
SELECT "partition", "offset", "timestamp" AS ts, max_prior_ts,
       CAST((epoch_us(max_prior_ts) - epoch_us("timestamp")) / 1000 AS BIGINT) AS lateness_ms
FROM p WHERE max_prior_ts > "timestamp"
"""


def score_drift_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per routing key and UTC day: the scores' mean and spread, and the shift from the day before.

    A bad model swap shows as a jump in ``mean_shift`` on the day a new version
    took over (``swaps`` counts valid updates of the key that day).  The day-to-day
    comparison is a window over one row per key and day, so its size is bounded
    by the number of days, not by the records.
    """
    val = S.validated(spark, tables_dir)
    scored = S.score_asof(spark, tables_dir)
    daily = scored.groupBy("data_type", F.date_trunc("day", "ts").alias("day")).agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg("score").alias("mean_score"),
        F.stddev_samp("score").alias("stddev_score"),
        F.count_distinct("model_partition", "model_offset").alias("models"))
    swaps = (registry.valid_updates(val)
             .groupBy("data_type", F.date_trunc("day", "ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("swaps")))
    prev = Window.partitionBy("data_type").orderBy("day")
    return (daily.join(swaps, ["data_type", "day"], "left")
            .withColumn("swaps", F.coalesce("swaps", F.lit(0)).cast("long"))
            .withColumn("mean_shift", F.col("mean_score") - F.lag("mean_score").over(prev))
            .select("data_type", "day", "scored", "mean_score", "stddev_score", "mean_shift", "models", "swaps"))
