"""Updates of one key at the same time in two topic partitions: the higher partition wins."""

import datetime as dt

from pyspark.sql import functions as F

from decanter.operators import registry
from decanter.operators.asof import asof_join
from models_for_tests import LIN_A, TREE_A

T0 = dt.datetime(2026, 3, 2, 12, 0)


def _updates(spark):
    # made-up updates: two valid models for key "k" at the same time, in partitions 1 and 0
    rows = [(1, 7, T0, "tree", "", "k", 1, bytearray(TREE_A), None),
            (0, 9, T0, "lin", "", "k", 1, bytearray(LIN_A), None)]
    return spark.createDataFrame(rows, "partition int, offset long, ts timestamp, name string, description string, "
                                       "data_type string, model_type int, data binary, location string")


def test_current_model_and_versions(spark):
    val = registry.validate_models(_updates(spark))
    cur = registry.current_models(val).collect()
    assert [(r["partition"], r["offset"]) for r in cur] == [(1, 7)]
    versions = {(r["partition"], r["offset"]): (r["valid_from"], r["valid_to"])
                for r in registry.model_versions(val).collect()}
    assert versions == {(0, 9): (T0, T0), (1, 7): (T0, None)}


def test_asof_uses_higher_partition(spark):
    val = registry.validate_models(_updates(spark))
    versions = registry.valid_updates(val).select(
        "data_type", F.col("partition").alias("mp"), F.col("offset").alias("mo"), F.col("ts").alias("mt"))
    recs = spark.createDataFrame([(1, "k", T0), (2, "k", T0 + dt.timedelta(seconds=1))],
                                 "rid long, data_type string, ts timestamp")
    got = {r["rid"]: (r["mp"], r["mo"]) for r in asof_join(recs, versions, by="data_type", left_time="ts",
                                                            right_time="mt", right_order=["mp", "mo"]).collect()}
    assert got == {1: (1, 7), 2: (1, 7)}
