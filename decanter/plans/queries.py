"""Table-level jobs over a tables folder that wrap the operators directly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from decanter.operators import registry
from decanter.operators.scoring import argmax_index
from decanter.operators.scoring import assemble_tensor as _assemble
from decanter.plans import service as S
from decanter.sources import messages
from decanter.session import fresh_dir


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record messages parsed into typed features, one row per message."""
    return S.records(spark, tables_dir)


def malformed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record messages that cannot be parsed, set aside with their raw bytes."""
    return messages.malformed_records(S.raw_records(spark, tables_dir))


def decode_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model messages parsed into model updates, one row per message."""
    return S.updates(spark, tables_dir)


def malformed_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model messages that cannot be parsed, set aside with their raw bytes."""
    return messages.malformed_models(S.raw_models(spark, tables_dir))


def filter_inline_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model updates that carry their bytes inline."""
    return registry.filter_inline_models(S.updates(spark, tables_dir)).select(
        "partition", "offset", "ts", "data_type", "name", "model_type", "data")


def validate_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model update with its admission status and, when admitted, its family."""
    return S.validated(spark, tables_dir).select(
        "partition", "offset", "ts", "data_type", "name", "model_type", "status", "family")


def model_rejections_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reject table of the model topic, written to its own folder and read back."""
    return S.write_rejections(spark, tables_dir, fresh_dir(spark, "model-rejections"))


def current_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model in force per routing key after all updates."""
    return registry.current_models(S.validated(spark, tables_dir)).select(
        "data_type", "partition", "offset", "ts", "name", "model_type", "family", "model_sha256")


def model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid update with its validity interval."""
    return registry.model_versions(S.validated(spark, tables_dir)).select(
        "data_type", "partition", "offset", "name", "family", "valid_from", "valid_to")


def union_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records and model updates as one envelope stream."""
    return registry.union_streams(S.records(spark, tables_dir), S.updates(spark, tables_dir))


def write_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The as-of scores written to a scores table (reruns replace it) and read back."""
    return S.write_scores(spark, tables_dir, fresh_dir(spark, "scores"))


def write_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical record messages published, unkeyed, to a folder topic and read back."""
    from decanter.plans.landing import rescore_messages
    return rescore_messages(spark, tables_dir, fresh_dir(spark, "rescored-records"))


def argmax_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of the first maximum of each embedding vector."""
    emb = spark.read.parquet(S.table_path(tables_dir, "embeddings"))
    return emb.select("vec_id", argmax_index("embedding").alias("idx"))


def assemble_tensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven features of every record as a float32 vector in field order."""
    return _assemble(S.records(spark, tables_dir)).select("partition", "offset", "features")
