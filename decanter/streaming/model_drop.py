"""Score records with the models of a watched drop directory.

Each sound model file is an update for one routing key that takes effect at the file's
modification time, whenever it is found.  Records and files arrive in any order; a file
that comes late changes the scores of the records since its time.  The rest is as in the
scoring service of ``service``, whose folders and readers are used here too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.operators import registry
from decanter.operators.asof import asof_join
from decanter.operators.scoring import score_with_models
from decanter.sources import messages
from decanter.sources.landing import empty_files, model_files_updates
from decanter.streaming.batchlog import BatchLog, deliveries, path_exists, undelivered
from decanter.streaming.service import ServiceFolders, TopicSource, newest_scores, numbered_folders, run_to_end
from decanter.streaming.service import set_aside, store_records, stored_records

FILES = "path string, modification_time timestamp, length long, content binary"
VERSIONS = "path string, model_ts timestamp, model_type int, model_sha256 string, data binary"
SCORES = "partition int, offset long, ts timestamp, path string, score double, again boolean, batch_id long"


def watch_files(spark: SparkSession, folder: str, fmt: str = "binaryFile", file_glob: str | None = None) -> DataFrame:
    """Model files as a stream: a directory itself, or with another ``fmt`` a table that lists one."""
    reader = spark.readStream.format(fmt).option("pathGlobFilter", file_glob or "*")
    if fmt == "binaryFile":
        return reader.schema(FILES.replace("modification_time", "modificationTime")).option(
            "recursiveFileLookup", "true").load(folder).withColumnRenamed("modificationTime", "modification_time")
    return reader.schema(FILES).load(folder)


def _score(batch: DataFrame, batch_id: int, folders: ServiceFolders, data_type: str, drop_root: str,
           watched: str | None) -> None:
    spark = batch.sparkSession
    log = BatchLog(spark, folders.versions, VERSIONS)
    batch = batch.persist()
    try:
        files = batch.filter("kind = 0").select("path", "modification_time", "length", "content")
        if watched:
            files = files.unionByName(empty_files(spark, watched, recursive=True))
        updates = registry.validate_models(model_files_updates(files, drop_root, data_type)).join(
            files.select("path", "modification_time"), "path").persist()
        updates.filter("status != 'ok'").select("path", "modification_time", "status", "reason").write.mode(
            "overwrite").parquet(f"{folders.rejects}/batch_id={batch_id}")
        sound = updates.filter("status = 'ok'").select(
            "path", F.col("modification_time").alias("model_ts"), "model_type", "model_sha256", "data")
        log.write(sound, batch_id)
        first = sound.agg(F.min("model_ts")).first()[0]

        once = batch.filter("kind = 1").dropDuplicates(["partition", "offset"])
        decoded = messages.decode_record_messages(undelivered(once, batch_id, deliveries(spark, folders.deliveries))).persist()
        set_aside(decoded, "records", folders, batch_id)
        recs = decoded.filter(F.col("error").isNull() & (F.col("data_type") == data_type)).select(*messages.RECORD_COLUMNS)
        earlier = stored_records(spark, folders, batch_id, first) if first and path_exists(spark, folders.records) else None
        store_records(recs, folders, batch_id)
        rows = recs.withColumn("again", F.lit(False))
        if earlier is not None:
            rows = rows.unionByName(earlier.filter(F.col("ts") >= F.lit(first)).withColumn("again", F.lit(True)))
        held = log.before(batch_id, own=True)
        versions = held.drop("data").dropDuplicates(["path", "model_ts"]).withColumn("_key", F.lit(data_type))
        assigned = asof_join(rows.withColumn("_key", F.col("data_type")), versions, by="_key", left_time="ts",
                             right_time="model_ts", right_order=["path"])
        payloads = held.select("model_sha256", "model_type", "data").dropDuplicates(["model_sha256", "model_type"])
        score_with_models(assigned, payloads).select(
            "partition", "offset", "ts", "path", "score", "again").write.mode("overwrite").partitionBy("again").parquet(
            f"{folders.scores}/batch_id={batch_id}")
        log.compact(batch_id)
        decoded.unpersist()
        updates.unpersist()
    finally:
        batch.unpersist()


def serve_drop(spark: SparkSession, records: TopicSource, files: DataFrame, base: str, drop_root: str,
               data_type: str = "wine", watched: str | None = None) -> ServiceFolders:
    """Score the records of ``data_type`` until the available input is consumed; resumes on the same ``base``.

    ``files`` is a stream of ``watch_files``, and ``drop_root`` the folder that holds the
    drop directories.  Name it as ``watched`` too if the stream reads the directory itself:
    Spark's file streams pass over empty files, which are then taken from its listing.
    """
    folders = ServiceFolders(base)
    recs = records.read(spark).withColumn("kind", F.lit(1).cast("tinyint"))
    both = recs.unionByName(files.withColumn("kind", F.lit(0).cast("tinyint")), allowMissingColumns=True)
    run_to_end(both.writeStream.foreachBatch(
        lambda batch, n: _score(batch, n, folders, data_type, drop_root, watched)), folders.checkpoint)
    return folders


def read_drop_scores(spark: SparkSession, folders: ServiceFolders) -> DataFrame:
    """The newest score of each record, with the model file that gave it."""
    if not numbered_folders(spark, folders.scores, "batch_id"):
        return spark.createDataFrame([], SCORES).select("partition", "offset", "ts", "path", "score")
    rows = spark.read.schema(SCORES).parquet(folders.scores)
    return newest_scores(rows).select("partition", "offset", "ts", "path", "score")
