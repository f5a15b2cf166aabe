"""Promote candidate models that reproduce their own verification rows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.functions.models import load_model
from decanter.functions.verification import failed_rows
from decanter.operators import registry
from decanter.plans.service import table_path, write_table
from decanter.session import fresh_dir, model_topic
from decanter.sources import messages
from decanter.sources.topics import read_topic, write_messages


def verified(updates: DataFrame) -> DataFrame:
    """Validated updates with ``failed_rows``; those with any get the status ``verification_failed``.

    Each distinct payload is checked once, spread over all cores.
    """
    validated = registry.validate_models(updates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in messages.few_models(batches):
            # Only PMML (type 1) carries verification rows.
            failed = [failed_rows(load_model(kind, data), data) if kind == 1 else 0
                      for kind, data in zip(batch.column("model_type").to_pylist(), batch.column("data").to_pylist())]
            yield batch.select(["model_type", "model_sha256"]).append_column("failed_rows", pa.array(failed, pa.int64()))

    payloads = registry.model_payloads(validated)
    payloads = payloads.repartition(updates.sparkSession.sparkContext.defaultParallelism, "model_sha256")
    checked = payloads.select("model_type", "model_sha256", "data").mapInArrow(
        run, "model_type int, model_sha256 string, failed_rows long")
    joined = validated.join(checked, ["model_type", "model_sha256"], "left")
    status = F.when(F.col("failed_rows") > 0, "verification_failed").otherwise(F.col("status"))
    return joined.withColumn("status", status).withColumn("family", F.when(F.col("status") == "ok", F.col("family")))


def promote(raw: DataFrame, topic: str, quarantine: str, refused: str) -> DataFrame:
    """Check a topic of candidates and add the newest sound model of each routing key to ``topic``.

    ``topic`` is a topic folder.  Malformed messages are written to ``quarantine`` and
    refused candidates to ``refused``.  Returns every candidate with its status, and
    ``in_force`` for those published.
    """
    candidates = verified(messages.decode_models(raw)).cache()
    place = F.struct("ts", "partition", "offset")
    newest = candidates.where("status = 'ok'").groupBy(F.col("data_type").alias("_key")).agg(F.max(place).alias("_newest"))
    # One row for each routing key that has a sound candidate.
    marked = candidates.join(newest, F.col("data_type") == F.col("_key"), "left").withColumn(
        "in_force", F.coalesce((F.col("status") == "ok") & (place == F.col("_newest")), F.lit(False)))
    keyed = marked.where("in_force").withColumn("key", F.encode("data_type", "UTF-8"))
    write_messages(messages.encode_models(keyed, keep=["key"]), "wine-models", path=topic)
    write_table(messages.malformed_models(raw), quarantine)
    columns = ["partition", "offset", "ts", "data_type", "name", "status", "family", "failed_rows", "in_force"]
    write_table(marked.where("status != 'ok'").select(*columns[:6], "reason", "failed_rows"), refused)
    return marked.select(*columns)


def promote_candidates(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """Promote the candidates of a tables folder to the topic folder ``topic``."""
    target = fresh_dir(spark, "promotion")
    raw = read_topic(spark, table_path(tables_dir, "model_candidates"))
    return promote(raw, topic or model_topic(spark), f"{target}/malformed", f"{target}/refused")
