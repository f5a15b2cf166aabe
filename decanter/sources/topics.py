"""Topic sources and sinks: Kafka, or folders holding the topic's columns.

A topic dump has one row per delivered message with Kafka's own columns
``key, value, topic, partition, offset, timestamp``.  A message is identified by
``(topic, partition, offset)``; redelivered copies are identical rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
MESSAGE_ID = ["topic", "partition", "offset"]


def read_topic(spark: SparkSession, path: str, *, fmt: str = "parquet", topic: str | None = None,
               bootstrap_servers: str | None = None) -> DataFrame:
    """A topic in batch: a dump stored with the topic's columns, or Kafka itself.

    With ``fmt="kafka"`` the whole retained topic is read, from the earliest to
    the latest offset of every partition; ``path`` is not used.
    """
    if fmt == "kafka":
        return (spark.read.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers)
                .option("subscribe", topic)
                .option("startingOffsets", "earliest")
                .option("endingOffsets", "latest")
                .load().select(*RAW_COLUMNS))
    return spark.read.format(fmt).load(path).select(*RAW_COLUMNS)


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One row per message: redelivered copies (same topic, partition, offset) count once."""
    return raw.dropDuplicates(MESSAGE_ID)


def read_topic_stream(
    spark: SparkSession,
    source: str,
    *,
    fmt: str = "parquet",
    topic: str | None = None,
    bootstrap_servers: str | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    file_glob: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to a topic as a stream, from the earliest offset when no position is stored.

    ``fmt="kafka"`` subscribes to ``topic`` on ``bootstrap_servers``; the read
    position is kept in the query's own checkpoint, so each query (and each
    topic) has its own consumer position.  A query stops if offsets expired before
    it read them, unless ``options`` has ``failOnDataLoss`` false.  ``fmt="parquet"`` streams a folder of
    topic-dump files (``file_glob`` picks some file names of the folder); files
    are taken in arrival order, each once.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest"))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*RAW_COLUMNS)
    reader = spark.readStream.schema(RAW_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(source).select(*RAW_COLUMNS)


def headers(**columns) -> "F.Column":
    """Kafka message headers (``array<struct<key, value binary>>``) from named columns."""
    return F.array(*[F.struct(F.lit(k).alias("key"), F.encode(F.col(c).cast("string"), "UTF-8").alias("value"))
                     for k, c in columns.items()])


def header(name: str) -> "F.Column":
    """The text of one header of a message, or null."""
    found = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name))
    return F.decode(F.get(found, 0)["value"], "UTF-8")


def write_messages(
    messages: DataFrame,
    target: str,
    *,
    fmt: str = "parquet",
    path: str | None = None,
    bootstrap_servers: str | None = None,
) -> None:
    """Publish ``key, value`` (and ``headers`` when present) messages to a topic named ``target``.

    To Kafka, each write waits for acknowledgement by all in-sync replicas
    (``acks=all``) and retries.  To a folder, the topic's columns are added with
    ``topic`` set to the target name and offsets after those that the folder holds;
    the write commits atomically, so a failed job leaves nothing half written.
    Empty values are written as empty, never dropped.
    """
    cols = ["key", "value"] + (["headers"] if "headers" in messages.columns else [])
    if fmt == "kafka":
        (messages.select(*cols).withColumn("topic", F.lit(target))
         .write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("kafka.acks", "all")
         .option("kafka.retries", "3")
         .option("includeHeaders", "true")
         .save())
        return
    out = (messages.select(*cols)
           .withColumn("topic", F.lit(target))
           .withColumn("partition", F.spark_partition_id())
           .withColumn("offset", F.monotonically_increasing_id() + F.lit(_next_offset(messages.sparkSession, path, fmt)))
           .withColumn("timestamp", F.current_timestamp()))
    out.write.mode("append").format(fmt).save(path)


def _next_offset(spark: SparkSession, path: str, fmt: str) -> int:
    """The first offset after all that a topic folder holds; 0 for a new one."""
    try:
        held = spark.read.schema("offset long").format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    last = held.agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1
