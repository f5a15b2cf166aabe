"""Retrain every kind of quality model, and publish the best if it beats the model in force.

New models are compared on lines that they have not learned from: the lines form GROUPS
groups, and each group is scored by models of the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.operators import registry
from decanter.operators.scoring import FEATURES
from decanter.plans.challenge import CURRENT, squared_errors
from decanter.plans.service import record_lines, validated
from decanter.plans.training import publish_update, quality_model
from decanter.session import model_topic
from decanter.sources import landing

GROUPS = 3
KINDS = ("forest", "glm", "linear", "mlp", "tree")
FITS_AT_ONCE = 8  # a fit is a long row of short jobs, which leave most cores idle
LINES_PER_TASK = 500_000


def in_groups(lines: DataFrame) -> DataFrame:
    """Labeled lines with ``part``, their group.  Lines with the same numbers are in the same one."""
    first = lines.groupBy(*FEATURES).agg((F.min(F.struct("path", "line_no"))["line_no"] % GROUPS).alias("part"))
    return lines.join(first, FEATURES).select(*FEATURES, "quality", "part")


def for_many_passes(lines: DataFrame, n: int) -> DataFrame:
    """The n cached lines in no more tasks than they need, as fitting passes over them hundreds of times."""
    return lines.coalesce(max(lines.sparkSession.sparkContext.defaultParallelism, n // LINES_PER_TASK))


def _fitted(lines: DataFrame, kind: str) -> bytes | None:
    """The model, or None if these lines do not determine one."""
    try:
        return quality_model(lines, kind)
    except (PySparkException, ValueError, RuntimeError, ArithmeticError):
        return None


def _models_without(labeled: DataFrame, parts: Iterable[int]) -> dict[tuple[int, str], bytes | None]:
    """Per group and kind, the model that learns from all other groups; fitted side by side."""
    jobs = list(product(parts, KINDS))

    def fit(job: tuple[int, str]) -> bytes | None:
        part, kind = job
        return _fitted(labeled.filter(F.col("part") != part).drop("part"), kind) if len(jobs) > len(KINDS) else None
    with ThreadPool(FITS_AT_ONCE) as pool:
        return dict(zip(jobs, pool.map(inheritable_thread_target(labeled.sparkSession)(fit), jobs, chunksize=1)))


def retrain(lines: DataFrame, updates: DataFrame, topic: str, data_type: str = "wine") -> DataFrame:
    """Per contender its error on the graded lines; a new model that wins learns from all lines and is published.

    ``lines`` are landed lines and ``updates`` validated updates.  A tie goes to the
    current model, else to the alphabetically first kind.
    """
    spark = lines.sparkSession
    cached = in_groups(landing.read_records_csv(lines, data_type).filter("quality is not null")).cache()
    parts = {row["part"]: row["count"] for row in cached.groupBy("part").count().collect()}
    labeled = for_many_passes(cached, sum(parts.values()))
    fitted = _models_without(labeled, parts)
    # A kind that fails once is out.
    sums = {kind: (0, 0.0) for kind in KINDS if all(fitted[part, kind] is not None for part in parts)}
    for part in parts:
        models = [(kind, 1, fitted[part, kind]) for kind in sums]
        for row in squared_errors(labeled.filter(F.col("part") == part), models).collect() if models else []:
            n, errors = sums[row["model_sha256"]]
            sums[row["model_sha256"]] = n + row["n"], errors + row["errors"]
    current = registry.current_models(updates).filter(F.col("data_type") == data_type).select("model_sha256", "model_type")
    own = registry.model_payloads(updates).join(current, ["model_sha256", "model_type"], "left_semi").first()
    if own:
        found = squared_errors(labeled, [(CURRENT, own["model_type"], bytes(own["data"]))]).first()
        sums[CURRENT] = (found["n"], found["errors"]) if found else (0, 0.0)
    rows = [(kind, n, (errors / n) ** 0.5 if n else None)
            for kind in [*KINDS, *[CURRENT] * bool(own)] for n, errors in [sums.get(kind, (0, 0.0))]]
    best = min(((rmse, kind != CURRENT, kind) for kind, _, rmse in rows if rmse is not None), default=(None, None, None))[2]
    if best not in (None, CURRENT):
        data = quality_model(labeled.drop("part"), best)
        publish_update(spark, f"{best}-quality-{hashlib.sha256(data).hexdigest()[:8]}", data, topic, data_type)
    cached.unpersist()
    return spark.createDataFrame([(*row, row[0] == best) for row in rows], "contender string, n long, rmse double, wins boolean")


def retrain_models(spark: SparkSession, tables_dir: str, data_type: str = "wine", topic: str | None = None) -> DataFrame:
    """Retrain on the landed lines of a tables folder; see ``retrain``."""
    return retrain(record_lines(spark, tables_dir), validated(spark, tables_dir), topic or model_topic(spark), data_type)
