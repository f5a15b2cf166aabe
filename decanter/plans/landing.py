"""Jobs on landed inputs: CSV record lines and model drop directories, and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.operators import registry
from decanter.plans.service import raw_models, raw_records, record_lines, table_path
from decanter.sources import landing, messages
from decanter.session import fresh_dir
from decanter.sources.topics import header, headers, write_messages

# Where the service's model files are dropped, one folder per drop.
DEFAULT_DROP_ROOT = "file:/srv/model-drop"


def read_records_csv(spark: SparkSession, tables_dir: str, data_type: str = "wine") -> DataFrame:
    """Accepted landing lines as feature records under the routing key ``data_type``."""
    recs = landing.read_records_csv(record_lines(spark, tables_dir), data_type)
    return recs.select("path", "line_no", "data_type", *messages.FEATURES)


def csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines that cannot be read as records, with the reason and first bad field."""
    return landing.csv_rejects(record_lines(spark, tables_dir)).select("path", "line_no", "reason", "field")


def model_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "model_files"))


def read_model_files(spark: SparkSession, tables_dir: str, data_type: str = "wine",
                     drop_root: str = DEFAULT_DROP_ROOT) -> DataFrame:
    """One model update per model file lying directly in a drop directory."""
    return landing.model_files_updates(model_files(spark, tables_dir), drop_root, data_type)


def validate_model_files(spark: SparkSession, tables_dir: str, drop_root: str = DEFAULT_DROP_ROOT) -> DataFrame:
    """Which model files would be accepted as models, and of what family."""
    ups = landing.model_files_updates(model_files(spark, tables_dir), drop_root)
    return registry.validate_models(ups).select("path", "name", "model_type", "status", "family")


def publish_records_messages(lines: DataFrame, data_type: str = "wine") -> DataFrame:
    """Record messages (``path, line_no, key, value``) for accepted landing lines."""
    recs = landing.read_records_csv(lines, data_type)
    return (messages.encode_records(recs, keep=["path", "line_no"])
            .withColumn("key", F.lit(None).cast("binary")))


def publish_records(spark: SparkSession, tables_dir: str, data_type: str = "wine") -> DataFrame:
    """Publish the accepted landing lines to a record-topic folder and read back what was sent.

    Each message is unkeyed; its ``path`` and ``line_no`` headers say which line
    it came from.  Rejected lines are counted, not sent.
    """
    target = fresh_dir(spark, "record-topic")
    publish_records_job(spark, record_lines(spark, tables_dir), "wine-records", target, data_type)
    return spark.read.parquet(target).select(
        header("path").alias("path"), header("line_no").cast("long").alias("line_no"), "value")


def publish_records_job(spark: SparkSession, lines: DataFrame, target: str, path: str,
                        data_type: str = "wine", fmt: str = "parquet", bootstrap_servers: str | None = None) -> int:
    """Publish accepted lines to the record topic ``target``; returns the rejected line count.

    Rejected lines are counted with an observed metric in the same pass, so the
    job neither stops on them nor reads the input twice.
    """
    from pyspark.sql import Observation
    obs = Observation("landing")
    parsed = landing.parse_lines(lines).observe(obs, F.count(F.when(~F.col("_ok"), 1)).alias("rejected"))
    recs = landing.read_records_csv(parsed.drop("_parts", "_fields", "_ok", "reason", "field"), data_type)
    msgs = (messages.encode_records(recs, keep=["path", "line_no"])
            .withColumn("key", F.lit(None).cast("binary"))
            .withColumn("headers", headers(path="path", line_no="line_no")))
    write_messages(msgs, target, fmt=fmt, path=path, bootstrap_servers=bootstrap_servers)
    return int(obs.get.get("rejected", 0))


def publish_models_messages(files: DataFrame, drop_root: str, data_type: str = "wine",
                            description: str = "") -> DataFrame:
    """Model descriptor messages (``path, key, value, headers``) for the files of a drop directory."""
    ups = landing.model_files_updates(files, drop_root, data_type)
    ups = ups.withColumn("description", F.lit(description)).withColumn("location", F.lit(None).cast("string"))
    return (messages.encode_models(ups, keep=["path"])
            .withColumn("key", F.lit(None).cast("binary"))
            .withColumn("headers", headers(path="path")))


def publish_models(spark: SparkSession, tables_dir: str, data_type: str = "wine", description: str = "",
                   drop_root: str = DEFAULT_DROP_ROOT) -> DataFrame:
    """Publish the drop directory's model files to a model-topic folder and read back what was sent."""
    target = fresh_dir(spark, "model-topic")
    msgs = publish_models_messages(model_files(spark, tables_dir), drop_root, data_type, description)
    write_messages(msgs, "wine-models", path=target)
    return spark.read.parquet(target).select(header("path").alias("path"), "value")


def encode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded record messages encoded back into canonical bytes."""
    recs = messages.decode_records(raw_records(spark, tables_dir))
    return messages.encode_records(recs, keep=["partition", "offset"])


def encode_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded model messages encoded back into canonical bytes."""
    ups = messages.decode_models(raw_models(spark, tables_dir))
    return messages.encode_models(ups, keep=["partition", "offset"])


def rescore_messages(spark: SparkSession, tables_dir: str, target_path: str, topic: str = "rescored-records") -> DataFrame:
    """Publish the canonical record messages, unkeyed, to ``topic`` in a folder and read them back."""
    msgs = encode_records(spark, tables_dir).withColumn("key", F.lit(None).cast("binary"))
    write_messages(msgs, topic, path=target_path)
    return spark.read.parquet(target_path).select("key", "value", "topic")


# DuckDB SQL stating which landing lines are records, and which model files are updates.
_LINE_PARSE_SQL = r"""
WITH s AS (SELECT path, line_no, line, string_split(line, ';') AS parts FROM record_lines),
t AS (SELECT *, list_transform(parts[1:11], lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
      FROM s),
c AS (SELECT *, len(parts) >= 11 AS enough,
             list_position(list_transform(f, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')), false) AS bad
      FROM t)
"""

READ_RECORDS_CSV_SQL = _LINE_PARSE_SQL + """
SELECT path, line_no, 'wine' AS data_type,
  CAST(f[1] AS DOUBLE) AS fixed_acidity, CAST(f[2] AS DOUBLE) AS volatile_acidity,
  CAST(f[3] AS DOUBLE) AS citric_acid, CAST(f[4] AS DOUBLE) AS residual_sugar,
  CAST(f[5] AS DOUBLE) AS chlorides, CAST(f[6] AS DOUBLE) AS free_sulfur_dioxide,
  CAST(f[7] AS DOUBLE) AS total_sulfur_dioxide, CAST(f[8] AS DOUBLE) AS density,
  CAST(f[9] AS DOUBLE) AS ph, CAST(f[10] AS DOUBLE) AS sulphates, CAST(f[11] AS DOUBLE) AS alcohol
FROM c WHERE enough AND coalesce(bad, 0) = 0
"""

CSV_REJECTS_SQL = _LINE_PARSE_SQL + """
SELECT path, line_no,
  CASE WHEN NOT enough THEN 'too_few_fields' ELSE 'bad_number' END AS reason,
  CASE WHEN enough THEN CAST(bad AS INTEGER) END AS field
FROM c WHERE NOT enough OR coalesce(bad, 0) > 0
"""

READ_MODEL_FILES_SQL = r"""
SELECT path, regexp_replace(regexp_extract(path, '^file:/srv/model-drop/[^/]+/([^/]+)$', 1), '\.(pmml|pb)$', '') AS name,
  'wine' AS data_type,
  CASE WHEN path LIKE '%.pmml' THEN 1 ELSE 0 END AS model_type,
  content AS data
FROM model_files
WHERE regexp_full_match(path, 'file:/srv/model-drop/[^/]+/[^/]+\.(pmml|pb)')
"""
