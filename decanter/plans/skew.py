"""Measure how far scored records have moved from the lines that models are trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decanter.plans import landing, service
from decanter.sources.messages import FEATURES

#: Ranges into which a feature's values are cut, so that no task orders all values of a hot key.
RANGES = 256


def _values(rows: DataFrame, *by: str) -> DataFrame:
    """Rows (*by, feature, value, n): how often each finite value occurs."""
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), (F.col(name) + 0.0).alias("value")) for name in FEATURES]))
    each = rows.select(*by, pairs.alias("pair")).select(*by, "pair.*")
    finite = each.where(F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") < float("inf")))
    return finite.groupBy(*by, "feature", "value").agg(F.count("*").alias("n"))


def _shares(counts: DataFrame, bounds: DataFrame, by: list[str], name: str) -> DataFrame:
    """Adds the shares of a group's values below each value and up to it, and the group's size."""
    place = F.floor(RANGES * (F.col("value") - F.col("low")) / F.nullif(F.col("high") - F.col("low"), F.lit(0.0)))
    ranged = counts.join(F.broadcast(bounds), "feature").withColumn(
        "range", F.greatest(F.lit(-1), F.least(F.lit(RANGES), F.coalesce(place, F.lit(0))))).drop("low", "high")
    group = Window.partitionBy(*by)
    sizes = ranged.groupBy(*by, "range").agg(F.sum("n").alias("size")).select(
        *by, "range", F.sum("size").over(group).alias(name),
        (F.sum("size").over(group.orderBy("range")) - F.col("size")).alias("before"))
    inside = Window.partitionBy(*by, "range").orderBy("value")
    upto = F.col("before") + F.col("inside")
    return ranged.withColumn("inside", F.sum("n").over(inside)).join(sizes, [*by, "range"]).select(
        *by, "value", name, ((upto - F.col("n")) / F.col(name)).alias(f"{name}_below"), (upto / F.col(name)).alias(f"{name}_upto"))


def distances(live: DataFrame, training: DataFrame) -> DataFrame:
    """Per data_type and feature, the largest gap between the two cumulative distributions.

    ``live`` has ``data_type`` and the feature columns, ``training`` the feature columns.
    The gap is largest at a live value or just below one, so only those are compared.
    """
    own, taught = _values(live, "data_type"), _values(training)
    # Eleven rows; the far ends of a feature share the outer ranges.
    bounds = taught.groupBy("feature").agg(F.percentile_approx("value", [0.001, 0.999]).alias("ends")).select(
        "feature", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"))
    everywhere = taught.unionByName(own.select("feature", "value", F.lit(0).cast("long").alias("n"))).groupBy(
        "feature", "value").agg(F.sum("n").alias("n"))
    both = _shares(own, bounds, ["data_type", "feature"], "live").join(
        _shares(everywhere, bounds, ["feature"], "training"), ["feature", "value"])
    gap = lambda side: F.abs(F.col(f"live_{side}") - F.col(f"training_{side}"))
    return both.groupBy("data_type", "feature").agg(
        F.first("live").alias("live"), F.first("training").alias("training"),
        F.max(F.greatest(gap("below"), gap("upto"))).alias("distance"))


def training_serving_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distances between the record topic and all landed lines of a tables folder."""
    return distances(service.records(spark, tables_dir), landing.read_records_csv(spark, tables_dir))
