"""The scoring service as a Structured Streaming query over both topics.

Each micro-batch is handled by ``foreachBatch`` with the batch code: decode, set
malformed messages aside, validate updates, add the valid ones to the registry, then
score the batch's records *as of their timestamps* with every model received so far.
Records are never shuffled for scoring; models reach the executors by a size-checked
broadcast.

A model update can arrive after records that it covers.  Decoded records are therefore
kept by event day, and a batch with such an update scores them again.  The scores at any
time are the newest row of each record, so they are the as-of result for all messages
received, however these were cut into batches.

Between batches the service keeps the registry, the records, and which offsets it has
seen (``batchlog``); a batch that runs again after a failure replaces its own output.
Its metrics are written last, and readers take only batches that have them.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decanter.operators import registry
from decanter.operators.asof import asof_join
from decanter.operators.scoring import score_with_models
from decanter.sources import messages
from decanter.sources.topics import RAW_SCHEMA, read_topic_stream
from decanter.streaming.batchlog import COMPACT_EVERY, BatchLog, deliveries, folder, numbered_folders, path_exists
from decanter.streaming.batchlog import undelivered

SCORE_COLUMNS = ["partition", "offset", "ts", "data_type", "model_partition", "model_offset", "model_name", "score"]
FEATURES = messages.FEATURES


@dataclass
class TopicSource:
    """Where a topic is read from: a folder of topic-dump files, or Kafka."""

    path: str
    fmt: str = "parquet"
    file_glob: str | None = None
    topic: str | None = None
    bootstrap_servers: str | None = None
    max_files_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return read_topic_stream(
            spark, self.path, fmt=self.fmt, topic=self.topic, bootstrap_servers=self.bootstrap_servers,
            max_files_per_trigger=self.max_files_per_trigger,
            max_offsets_per_trigger=self.max_offsets_per_trigger, file_glob=self.file_glob)


def envelopes(spark: SparkSession, records: TopicSource, models: TopicSource) -> DataFrame:
    """Both topics as one stream of raw messages tagged ``kind`` (0 update, 1 record)."""
    recs = records.read(spark).withColumn("kind", F.lit(1).cast("tinyint"))
    mods = models.read(spark).withColumn("kind", F.lit(0).cast("tinyint"))
    return mods.unionByName(recs)


def run_to_end(writer, checkpoint: str):
    """Start a query on ``checkpoint``, process what is available, and stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


VERSIONS = ("data_type string, partition int, offset long, ts timestamp, name string, model_type int, family string, "
            "model_sha256 string")
VERSION_COLUMNS = [column.split()[0] for column in VERSIONS.split(", ")]
PAYLOADS = "model_sha256 string, model_type int, data binary"
METRICS = ("records long, malformed_records long, scored long, unscored long, updates long, malformed_updates long, "
           "accepted long, rejected long, duration_ms double")

#: Rows of the scores folder; ``again`` marks records that an earlier batch had received.
_SCORES = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("data_type", T.StringType()),
    T.StructField("model_partition", T.IntegerType()), T.StructField("model_offset", T.LongType()),
    T.StructField("model_name", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("family", T.StringType()), T.StructField("scoring_ms", T.DoubleType()),
    T.StructField("batch_id", T.LongType()), T.StructField("again", T.BooleanType())])

_STORED_RECORDS = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
     T.StructField("ts", T.TimestampType()), T.StructField("data_type", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in FEATURES]
    + [T.StructField("day", T.DateType()), T.StructField("batch_id", T.IntegerType())])


@dataclass
class ServiceFolders:
    """Folders of the scoring service below one base folder."""

    base: str

    def __post_init__(self) -> None:
        self.scores, self.records, self.metrics = (f"{self.base}/{x}" for x in ("scores", "records", "metrics"))
        self.quarantine, self.rejects = f"{self.base}/quarantine", f"{self.base}/rejects"
        self.deliveries, self.checkpoint = f"{self.base}/deliveries", f"{self.base}/checkpoint"
        self.versions, self.payloads = f"{self.base}/registry/versions", f"{self.base}/registry/payloads"


def _registry(spark: SparkSession, folders: ServiceFolders, every: int = COMPACT_EVERY) -> tuple[BatchLog, BatchLog]:
    """The valid updates received, and the distinct model bytes that they carried."""
    return (BatchLog(spark, folders.versions, VERSIONS, every),
            BatchLog(spark, folders.payloads, PAYLOADS, every, lambda rows: rows.dropDuplicates(["model_sha256", "model_type"])))


def seed_registry(spark: SparkSession, folders: ServiceFolders, updates: DataFrame) -> None:
    """Start the service with models already known, as the history before batch 0.

    ``updates`` are decoded model updates (for example the model topic replayed
    in batch).  Records of the first micro-batches then find their models even
    when the record stream is ahead of the model stream.
    """
    val = registry.validate_models(updates)
    versions, payloads = _registry(spark, folders)
    versions.seed(registry.valid_updates(val).select(*VERSION_COLUMNS))
    payloads.seed(registry.model_payloads(val))


def set_aside(decoded: DataFrame, stream: str, folders: ServiceFolders, batch_id: int) -> None:
    """Write a batch's malformed messages with the reason."""
    decoded.filter(F.col("error").isNotNull()).select(
        "partition", "offset", "ts", "value", F.col("error").alias("reason")).write.mode("overwrite").parquet(
        f"{folders.quarantine}/stream={stream}/batch_id={batch_id}")


def _take_updates(raw: DataFrame, n: int, batch_id: int, folders: ServiceFolders, versions: BatchLog,
                  payloads: BatchLog) -> tuple[int, int]:
    """Validate a batch's n model messages and add the valid ones to the registry; counts accepted and rejected."""
    decoded = messages.decode_model_messages(raw).persist()
    val = registry.validate_models(decoded.filter(F.col("error").isNull()).select(*messages.MODEL_COLUMNS)).persist()
    try:
        statuses = {r["status"]: r["count"] for r in val.groupBy("status").count().collect()}
        accepted = statuses.pop("ok", 0)
        rejected = sum(statuses.values())
        if accepted + rejected < n:
            set_aside(decoded, "models", folders, batch_id)
        if rejected:
            val.filter(F.col("status") != "ok").select(
                "partition", "offset", "ts", "data_type", "name", "status", "reason").write.mode("overwrite").parquet(
                f"{folders.rejects}/batch_id={batch_id}")
        if accepted:
            payloads.write(registry.model_payloads(val), batch_id)
            versions.write(registry.valid_updates(val).select(*VERSION_COLUMNS), batch_id)
        return accepted, rejected
    finally:
        decoded.unpersist()
        val.unpersist()


def store_records(recs: DataFrame, folders: ServiceFolders, batch_id: int) -> None:
    """Keep a batch's decoded records, partitioned by event day and batch.

    Dynamic partition overwrite replaces only this batch's partitions, so a
    replayed batch rewrites the same files; the day lets later updates read
    only the days that they can reach.
    """
    (recs.withColumn("day", F.to_date("ts")).withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch_id").parquet(folders.records))


def stored_records(spark: SparkSession, folders: ServiceFolders, batch_id: int, since) -> DataFrame:
    """Records that earlier batches stored, of the event days from ``since`` on."""
    return spark.read.schema(_STORED_RECORDS).parquet(folders.records).filter(
        (F.col("batch_id") < F.lit(batch_id)) & (F.col("day") >= F.to_date(F.lit(since)))).drop("day", "batch_id")


def _covered_earlier(spark: SparkSession, folders: ServiceFolders, batch_id: int) -> DataFrame | None:
    """Records of earlier batches that this batch's valid updates may cover.

    An update takes effect at its own time, so only records of the same key at
    or after the key's earliest update of this batch can change model.  They are
    read from the event days at or after the first of these times only.
    """
    if not path_exists(spark, folders.records):
        return None
    valid = spark.read.schema(VERSIONS).parquet(f"{folders.versions}/batch_id={batch_id}")
    first = valid.agg(F.min("ts")).first()[0]
    since = valid.groupBy("data_type").agg(F.min("ts").alias("_since"))
    return stored_records(spark, folders, batch_id, first).join(since, "data_type").filter(
        F.col("ts") >= F.col("_since")).drop("_since")


def score_batch(spark: SparkSession, batch: DataFrame, batch_id: int, folders: ServiceFolders,
                compact_every: int = COMPACT_EVERY, reconcile: bool = True) -> None:
    """Handle one micro-batch of envelopes (see the module notes)."""
    started = time.monotonic()
    versions, payloads = _registry(spark, folders, compact_every)
    once = batch.dropDuplicates(["kind", "partition", "offset"]).persist()
    decoded = None
    try:
        fresh = undelivered(once, batch_id, deliveries(spark, folders.deliveries, compact_every))
        counts = {r["kind"]: r["count"] for r in fresh.groupBy("kind").count().collect()}
        n_records, n_updates = counts.get(1, 0), counts.get(0, 0)
        accepted = rejected = malformed = scored = 0
        if n_updates:
            accepted, rejected = _take_updates(
                fresh.filter("kind = 0"), n_updates, batch_id, folders, versions, payloads)
        rows = None
        if n_records:
            decoded = messages.decode_record_messages(fresh.filter("kind = 1")).persist()
            malformed = decoded.filter(F.col("error").isNotNull()).count()
            if malformed:
                set_aside(decoded, "records", folders, batch_id)
            recs = decoded.filter(F.col("error").isNull()).select(*messages.RECORD_COLUMNS)
            rows = recs.withColumn("again", F.lit(False))
            if reconcile:
                store_records(recs, folders, batch_id)
        if accepted and reconcile and (covered := _covered_earlier(spark, folders, batch_id)) is not None:
            covered = covered.withColumn("again", F.lit(True))
            rows = covered if rows is None else rows.unionByName(covered)
        history = versions.before(batch_id, own=True)
        if rows is not None and history is not None:
            scored = _write_scores(rows, history, payloads.before(batch_id, own=True), f"{folders.scores}/batch_id={batch_id}")
        versions.compact(batch_id)
        payloads.compact(batch_id)
        row = (n_records, malformed, scored, n_records - malformed - scored, n_updates, n_updates - accepted - rejected,
               accepted, rejected, (time.monotonic() - started) * 1000)
        spark.createDataFrame([row], METRICS).coalesce(1).write.mode("overwrite").parquet(
            f"{folders.metrics}/batch_id={batch_id}")
    finally:
        once.unpersist()
        if decoded is not None:
            decoded.unpersist()


def _write_scores(rows: DataFrame, history: DataFrame, payloads: DataFrame, path: str) -> int:
    """Score rows as of their times and write them; counts those that are new."""
    held = history.select(
        "data_type", F.col("partition").alias("model_partition"), F.col("offset").alias("model_offset"),
        F.col("ts").alias("model_ts"), F.col("name").alias("model_name"), "model_type", "family", "model_sha256")
    assigned = asof_join(rows, held, by="data_type", left_time="ts", right_time="model_ts",
                         right_order=["model_partition", "model_offset"])
    scores = score_with_models(assigned, payloads.dropDuplicates(["model_sha256", "model_type"]), timed=True)
    seen = Observation()
    scores.select(*SCORE_COLUMNS, "family", "scoring_ms", "again").observe(
        seen, F.count_if(~F.col("again")).alias("new")).write.mode("overwrite").partitionBy("again").parquet(path)
    return seen.get["new"]


def _service_writer(spark: SparkSession, records: TopicSource, models: TopicSource, folders: ServiceFolders,
                    compact_every: int, initial_updates: DataFrame | None, reconcile: bool):
    if initial_updates is not None and not path_exists(spark, folders.checkpoint):
        seed_registry(spark, folders, initial_updates)
    return envelopes(spark, records, models).writeStream.foreachBatch(
        lambda df, n: score_batch(spark, df, n, folders, compact_every, reconcile))


def score_stream(spark: SparkSession, records: TopicSource, models: TopicSource, base: str,
                 compact_every: int = COMPACT_EVERY, initial_updates: DataFrame | None = None,
                 reconcile: bool = True) -> ServiceFolders:
    """Run the scoring service over both topics until the available input is consumed.

    Restarting on the same ``base`` resumes from the stored read positions with
    the models already received.  ``initial_updates`` seeds the registry on the
    first start (see ``seed_registry``).  Without ``reconcile`` records are not kept,
    and a model update changes no score that was given before it arrived.
    """
    folders = ServiceFolders(base)
    run_to_end(_service_writer(spark, records, models, folders, compact_every, initial_updates, reconcile),
               folders.checkpoint)
    return folders


class ScoringService:
    """The scoring service as a lasting job: it scores what arrives until it is told to stop.

    ``start`` returns at once.  ``stop`` ends the service from the program that started
    it; ``request_stop`` on the same base folder ends it from anywhere else, and ``serve``
    waits for that.  A service that is started again on its base folder goes on where it
    stopped, or was interrupted.
    """

    def __init__(self, spark: SparkSession, records: TopicSource, models: TopicSource, base: str,
                 every: str = "10 seconds", compact_every: int = COMPACT_EVERY,
                 initial_updates: DataFrame | None = None, reconcile: bool = True) -> None:
        self.spark, self.every, self.folders, self.query = spark, every, ServiceFolders(base), None
        self._writer = lambda: _service_writer(
            spark, records, models, self.folders, compact_every, initial_updates, reconcile)

    def start(self) -> ScoringService:
        system, at = _stop_request(self.spark, self.folders.base)
        system.delete(at, False)
        self.query = self._writer().option("checkpointLocation", self.folders.checkpoint).trigger(
            processingTime=self.every).start()
        return self

    def scores(self) -> DataFrame:
        """The scores for all messages processed so far."""
        return read_scores(self.spark, self.folders)

    def catch_up(self) -> None:
        """Wait until everything that has arrived by now is scored."""
        self.query.processAllAvailable()

    def stop(self) -> None:
        """Score what has arrived, then end."""
        self.query.processAllAvailable()
        self.query.stop()

    def serve(self, poll_seconds: float = 5) -> None:
        """Run until a stop is requested; an error in a batch is raised here."""
        system, at = _stop_request(self.spark, self.folders.base)
        while not system.exists(at):
            if self.query.awaitTermination(poll_seconds):
                return
        self.stop()


def _stop_request(spark: SparkSession, base: str):
    return folder(spark, f"{base}/stop-requested")


def request_stop(spark: SparkSession, base: str) -> None:
    """Ask the service that runs on a base folder to stop."""
    system, at = _stop_request(spark, base)
    system.create(at, True).close()


def stored_scores(spark: SparkSession, folders: ServiceFolders, done: set[int] | None = None) -> DataFrame:
    """Every row that completed batches have written, or the batches of ``done``."""
    paths = [f"{folders.scores}/batch_id={n}" for n in numbered_folders(spark, folders.scores, "batch_id")
             if done is None or n in done]
    if not paths:
        return spark.createDataFrame([], _SCORES)
    return spark.read.schema(_SCORES).option("basePath", folders.scores).parquet(*paths)


def newest_scores(rows: DataFrame) -> DataFrame:
    """The newest row of each record.

    Records are scored again only when an update comes late, so the many rows that were
    written once are kept by an anti-join with the few others.
    """
    again = rows.filter("again").groupBy("partition", "offset").agg(
        F.max_by(F.struct(*rows.columns), "batch_id").alias("newest")).select("newest.*")
    return rows.filter("not again").join(again, ["partition", "offset"], "left_anti").select(
        *rows.columns).unionByName(again)


def _scored_so_far(spark: SparkSession, folders: ServiceFolders) -> DataFrame:
    return stored_scores(spark, folders, set(numbered_folders(spark, folders.metrics, "batch_id")))


def read_scores(spark: SparkSession, folders: ServiceFolders) -> DataFrame:
    """The service's scores for all messages processed so far; also while it runs."""
    return newest_scores(_scored_so_far(spark, folders)).select(*SCORE_COLUMNS)


def _batch_metrics(spark: SparkSession, folders: ServiceFolders) -> DataFrame:
    """The metrics of each completed batch; no rows if no message has arrived yet."""
    schema = METRICS + ", batch_id long"
    if not path_exists(spark, folders.metrics):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folders.metrics)


def read_metrics(spark: SparkSession, folders: ServiceFolders) -> DataFrame:
    """Totals of the per-batch metrics of a scoring run.

    ``scored`` counts the records that have a score now, and ``unscored`` the
    decoded records that have none.
    """
    cols = ["records", "malformed_records", "scored", "unscored", "updates", "malformed_updates",
            "accepted", "rejected", "duration_ms"]
    totals = _batch_metrics(spark, folders).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in cols])
    final = read_scores(spark, folders).count()
    return (totals.withColumn("scored", F.lit(final).cast("long"))
            .withColumn("unscored", F.col("records") - F.col("malformed_records") - F.col("scored"))
            .select(*cols))


def read_latency(spark: SparkSession, folders: ServiceFolders) -> DataFrame:
    """Per completed micro-batch and model family: records, the time spent scoring them, and the batch's rate.

    A record counts in the batch that wrote its newest score.  The time is measured in
    the workers around each call of a model, and covers all that the batch scored.
    """
    rows = _scored_so_far(spark, folders)
    spent = rows.groupBy("batch_id", "family").agg(F.sum("scoring_ms").alias("scoring_ms"))
    counted = newest_scores(rows).groupBy("batch_id", "family").agg(F.count(F.lit(1)).alias("records"))
    whole = counted.groupBy("batch_id").agg(F.sum("records").alias("_all"))
    batches = _batch_metrics(spark, folders).select("batch_id", F.col("duration_ms").alias("batch_ms"))
    return (counted.join(spent, ["batch_id", "family"]).join(whole, "batch_id").join(batches, "batch_id")
            .select("batch_id", "family", "records", "scoring_ms", "batch_ms",
                    (F.col("_all") * 1000 / F.col("batch_ms")).alias("records_per_second")))


# ---------------------------------------------------------------- monitoring

def _messages_of(spark: SparkSession, sources: list[TopicSource]) -> DataFrame:
    """Topics as one stream; ``kind`` numbers them."""
    streams = [source.read(spark).withColumn("kind", F.lit(i).cast("tinyint")) for i, source in enumerate(sources)]
    out = streams[0]
    for stream in streams[1:]:
        out = out.unionByName(stream)
    return out


def _each_once(spark: SparkSession, sources: list[TopicSource], base: str, sink) -> None:
    """Run ``sink(messages, batch_id)`` on each micro-batch's messages that were never delivered before."""
    log = deliveries(spark, f"{base}/deliveries")

    def handle(batch: DataFrame, batch_id: int) -> None:
        once = batch.dropDuplicates(["kind", "partition", "offset"]).persist()
        try:
            sink(undelivered(once, batch_id, log), batch_id)
        finally:
            once.unpersist()
    run_to_end(_messages_of(spark, sources).writeStream.foreachBatch(handle), f"{base}/checkpoint")


def _running_totals(spark: SparkSession, sources: list[TopicSource], base: str, schema: str, keys: list,
                    totals: dict) -> DataFrame:
    """Sums per key over a stream: each batch adds its own, and reading adds them up."""
    names = [key if isinstance(key, str) else key[0] for key in keys]
    groups = [F.col(key) if isinstance(key, str) else key[1].alias(key[0]) for key in keys]

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*names).agg(*[F.sum(name).cast("long").alias(name) for name in totals])
    log = BatchLog(spark, f"{base}/totals", schema, merge=summed)

    def add(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.groupBy(*groups).agg(*[x.alias(name) for name, x in totals.items()]), batch_id)
        log.compact(batch_id)
    _each_once(spark, sources, base, add)
    rows = log.before(2**31)
    return summed(spark.createDataFrame([], schema) if rows is None else rows)


def count_messages(spark: SparkSession, sources: list[TopicSource], base: str) -> DataFrame:
    """Running count of messages, null values and value bytes per topic; the final totals."""
    return _running_totals(
        spark, sources, base, "topic string, messages long, null_values long, value_bytes long", ["topic"],
        {"messages": F.count(F.lit(1)), "null_values": F.count(F.when(F.col("value").isNull(), 1)),
         "value_bytes": F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("long")})


def messages_per_minute(spark: SparkSession, sources: list[TopicSource], base: str) -> DataFrame:
    """Messages per topic and minute of message time; late messages count in their own minute."""
    return _running_totals(
        spark, sources, base, "topic string, minute timestamp, messages long",
        ["topic", ("minute", F.date_trunc("minute", "timestamp"))], {"messages": F.count(F.lit(1))})


def read_stream_to_folder(spark: SparkSession, source: TopicSource, base: str) -> DataFrame:
    """Subscribe to a topic from the earliest offset and land each message once, unchanged."""
    landed = f"{base}/messages"
    _each_once(spark, [source], base, lambda batch, n: batch.drop("kind").write.mode("overwrite").parquet(
        f"{landed}/batch_id={n}"))
    if not path_exists(spark, landed):
        return spark.createDataFrame([], RAW_SCHEMA)
    return spark.read.schema(RAW_SCHEMA).parquet(landed).select(*RAW_SCHEMA.names)


REGISTRY_COLUMNS = ["data_type", "partition", "offset", "ts", "name", "model_type", "family", "model_sha256"]


def upsert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, base: str) -> None:
    """Merge one micro-batch of model messages into the registry table.

    The registry snapshot of batch ``n`` is the newest snapshot before ``n``
    merged with the batch's valid updates: a key is inserted when new and
    replaced only by an update with a greater (ts, partition, offset).  The
    snapshot keeps each model's format and bytes, its name and its position.
    """
    snaps = f"{base}/snapshots"
    ups = messages.decode_models(batch.select(*[c for c in batch.columns]))
    val = registry.valid_updates(registry.validate_models(ups)).select(*REGISTRY_COLUMNS, "data")
    if path_exists(spark, snaps):
        before = spark.read.parquet(snaps).filter(F.col("batch_id") < batch_id)
        prev_id = before.agg(F.max("batch_id")).first()[0]
        if prev_id is not None:
            val = before.filter(F.col("batch_id") == prev_id).drop("batch_id").unionByName(val)
    order = F.struct("ts", "partition", "offset")
    best = F.max_by(F.struct(*[c for c in REGISTRY_COLUMNS if c != "data_type"], "data"), order)
    merged = val.groupBy("data_type").agg(best.alias("m")).select("data_type", "m.*")
    merged.write.mode("overwrite").parquet(f"{snaps}/batch_id={batch_id}")


def registry_upsert(spark: SparkSession, models: TopicSource, base: str) -> DataFrame:
    """Maintain the registry table from the model stream; returns its latest snapshot."""
    stream = models.read(spark)  # a copy of an update changes nothing
    run_to_end(stream.writeStream.foreachBatch(lambda df, n: upsert_batch(spark, df, n, base)),
               f"{base}/checkpoint")
    if not path_exists(spark, f"{base}/snapshots"):  # no update has arrived yet
        return spark.createDataFrame([], VERSIONS)
    snaps = spark.read.parquet(f"{base}/snapshots")
    last = snaps.agg(F.max("batch_id")).first()[0]
    return snaps.filter(F.col("batch_id") == last).select(*REGISTRY_COLUMNS)
