"""Let candidate model files compete with the model in force on graded lines.

All contenders score the lines in one pass: each task keeps two sums for each distinct
model, so neither lines nor scores are exchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.functions.models import load_model, score_matrix
from decanter.operators import registry
from decanter.operators.scoring import BROADCAST_BYTES, FEATURES
from decanter.plans.landing import DEFAULT_DROP_ROOT, model_files
from decanter.plans.service import record_lines, validated
from decanter.session import model_topic
from decanter.sources import landing, messages
from decanter.sources.topics import write_messages

CURRENT = "current"


def contenders(files: DataFrame, updates: DataFrame, data_type: str, drop_root: str = DEFAULT_DROP_ROOT) -> DataFrame:
    """The current model of ``data_type`` and the newest sound file of each drop directory.

    ``files`` lists model files, ``updates`` are validated updates.  Columns: contender
    (the file's path, or "current"), name, family, model_type, model_sha256 and data.
    """
    columns = ["name", "family", "model_type", "model_sha256", "data"]
    sound = registry.valid_updates(registry.validate_models(landing.model_files_updates(files, drop_root, data_type)))
    sound = sound.join(files.select("path", "modification_time"), "path")
    newest = sound.groupBy(F.regexp_extract("path", "^(.*)/", 1)).agg(
        F.max_by(F.struct(F.col("path").alias("contender"), *columns), F.struct("modification_time", "path")).alias("m"))
    own = registry.valid_updates(updates).filter(F.col("data_type") == data_type).groupBy().agg(
        F.max_by(F.struct(F.lit(CURRENT).alias("contender"), *columns), F.struct("ts", "partition", "offset")).alias("m"))
    return newest.select("m.*").unionByName(own.filter("m is not null").select("m.*"))


def squared_errors(lines: DataFrame, models: list[tuple[str, int, bytes]]) -> DataFrame:
    """Per model (hash, format, bytes): how many labeled lines it scores, and the sum of its squared errors."""
    shared = lines.sparkSession.sparkContext.broadcast(models)  # of a size that the caller has checked

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = [load_model(kind, data) for _, kind, data in shared.value]
        n, errors = np.zeros(len(loaded), np.int64), np.zeros(len(loaded))
        for batch in batches:
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in FEATURES])
            quality = batch.column("quality").to_numpy(zero_copy_only=False)
            for i, model in enumerate(loaded):
                error = score_matrix(model, x)[0] - quality
                n[i] += np.isfinite(error).sum()
                errors[i] += np.nansum(error * error)
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in shared.value]), pa.array([x[1] for x in shared.value], pa.int32()), pa.array(n),
             pa.array(errors)], names=["model_sha256", "model_type", "n", "errors"])

    return lines.select(*FEATURES, "quality").mapInArrow(
        run, "model_sha256 string, model_type int, n long, errors double").groupBy("model_sha256", "model_type").agg(
        F.sum("n").alias("n"), F.sum("errors").alias("errors"))


def compete(lines: DataFrame, rivals: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """rivals with n, rmse and wins: true for the one with the lowest error on the labeled lines.

    Rivals with the same format and bytes share one score.  A tie goes to the current
    model, else to the lowest path.  Models that together pass ``broadcast_bytes`` are
    scored in several passes.
    """
    spark = lines.sparkSession
    distinct = rivals.dropDuplicates(["model_sha256", "model_type"])
    sizes = distinct.select("model_sha256", "model_type", F.length("data").alias("size")).collect()  # one row per directory
    groups, room = [[]], broadcast_bytes
    for row in sizes:
        if groups[-1] and row["size"] > room:
            groups.append([])
            room = broadcast_bytes
        groups[-1].append(row["model_sha256"])
        room -= row["size"]
    found = spark.createDataFrame([], "model_sha256 string, model_type int, n long, errors double")
    for group in groups if sizes else []:
        models = [(r["model_sha256"], r["model_type"], bytes(r["data"]))
                  for r in distinct.filter(F.col("model_sha256").isin(group)).collect()]
        found = found.unionByName(squared_errors(lines, models))
    result = rivals.drop("data").join(found, ["model_sha256", "model_type"], "left").select(
        "contender", "name", "family", "model_type", "model_sha256", F.coalesce("n", F.lit(0).cast("long")).alias("n"),
        F.when(F.col("n") > 0, F.sqrt(F.col("errors") / F.col("n"))).alias("rmse")).cache()
    best = result.filter("rmse is not null").orderBy("rmse", F.col("contender") != CURRENT, "contender").limit(1)
    names = [row["contender"] for row in best.collect()]
    return result.withColumn("wins", F.col("contender").isin(names) if names else F.lit(False))


def challenge(lines: DataFrame, files: DataFrame, updates: DataFrame, topic: str, data_type: str = "wine",
              drop_root: str = DEFAULT_DROP_ROOT) -> DataFrame:
    """Hold the contest; a file that wins is published for ``data_type`` to the folder ``topic``."""
    labeled = landing.read_records_csv(lines, data_type).filter("quality is not null")
    rivals = contenders(files, updates, data_type, drop_root).cache()
    result = compete(labeled, rivals)
    winner = result.filter((F.col("contender") != CURRENT) & F.col("wins"))
    if not winner.isEmpty():
        update = rivals.join(winner.select("contender"), "contender").select(
            F.lit(None).cast("binary").alias("key"), "name", "model_type", "data", F.lit(data_type).alias("data_type"),
            F.lit("").alias("description"))
        write_messages(messages.encode_models(update, keep=["key"]), "wine-models", path=topic)
    return result.select("contender", "family", "n", "rmse", "wins")


def challenge_current_model(spark: SparkSession, tables_dir: str, data_type: str = "wine",
                            topic: str | None = None) -> DataFrame:
    """Let the files of a tables folder challenge the current model; see ``challenge``."""
    return challenge(record_lines(spark, tables_dir), model_files(spark, tables_dir), validated(spark, tables_dir),
                     topic or model_topic(spark), data_type)
