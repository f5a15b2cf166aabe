"""Decode and encode the service's messages inside Arrow batches.

Decoding is one narrow ``mapInArrow`` pass: no shuffle, records never reach the
driver.  Every message leaves the pass exactly once, either decoded or with an
``error`` and its raw bytes, so good rows and quarantined rows together cover
the topic.  Redelivered copies are dropped after decoding, on the narrow decoded
columns.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from decanter.functions.wire import (
    RECORD_FEATURES,
    WireError,
    decode_model,
    decode_record_array,
    encode_model,
    encode_record_array,
)

FEATURES = list(RECORD_FEATURES)

_RECORD_OUT = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("data_type", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in FEATURES]
    + [T.StructField("value", T.BinaryType()), T.StructField("error", T.StringType())]
)

_MODEL_OUT = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("model_type", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("location", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def _decode_record_batches(batches):
    for batch in batches:
        values = batch.column("value")
        data_types, mat, errors, bad = decode_record_array(values)
        raw = [None] * len(values)
        for i in np.nonzero(bad)[0]:  # malformed messages keep their bytes (null stays null)
            raw[i] = values[int(i)].as_py()
        keep = pa.array(raw, pa.binary())
        arrays = [
            batch.column("partition"),
            batch.column("offset"),
            batch.column("timestamp"),
            batch.column("key"),
            pa.array(data_types, pa.string()),
        ]
        arrays += [pa.array(mat[:, j], pa.float64(), mask=bad) for j in range(len(FEATURES))]
        arrays += [keep, pa.array(errors, pa.string())]
        yield pa.RecordBatch.from_arrays(arrays, names=_RECORD_OUT.fieldNames())


MODELS_AT_ONCE = 64  # Python holds the bytes of so many models at a time


def few_models(batches):
    """The rows of Arrow batches in small ones, as models are large and Python copies their bytes."""
    for batch in batches:
        for start in range(0, batch.num_rows, MODELS_AT_ONCE):
            yield batch.slice(start, MODELS_AT_ONCE)


def _decode_model_batches(batches):
    for batch in few_models(batches):
        values = batch.column("value").to_pylist()
        n = len(values)
        out = {k: [None] * n for k in ("name", "description", "data_type", "model_type", "data", "location", "value", "error")}
        for i, raw in enumerate(values):
            if raw is None:
                out["error"][i] = "null value"
                continue
            try:
                name, desc, dt, mt, data, loc = decode_model(raw)
            except WireError as exc:
                out["error"][i] = str(exc)
                out["value"][i] = raw
                continue
            out["name"][i], out["description"][i], out["data_type"][i] = name, desc, dt
            out["model_type"][i], out["data"][i], out["location"][i] = mt, data, loc
        arrays = [batch.column("partition"), batch.column("offset"), batch.column("timestamp")]
        arrays += [
            pa.array(out["name"], pa.string()),
            pa.array(out["description"], pa.string()),
            pa.array(out["data_type"], pa.string()),
            pa.array(out["model_type"], pa.int32()),
            pa.array(out["data"], pa.binary()),
            pa.array(out["location"], pa.string()),
            pa.array(out["value"], pa.binary()),
            pa.array(out["error"], pa.string()),
        ]
        yield pa.RecordBatch.from_arrays(arrays, names=_MODEL_OUT.fieldNames())


def spread(df: DataFrame) -> DataFrame:
    """Split input that arrives in fewer partitions than the cluster has cores.

    Decoding is CPU work per message; a topic dump in a few large row groups
    would otherwise decode in a few tasks.  Input already split at least that
    finely (the normal case for large inputs) is left as it is, unshuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def decode_record_messages(raw: DataFrame) -> DataFrame:
    """Every record message, decoded or carrying ``error`` and its raw ``value``.

    Copies of a message (same partition and offset) are kept; see
    ``decode_records`` and ``malformed_records`` for one row per message.
    """
    src = spread(raw.select("key", "value", "partition", "offset", "timestamp"))
    return src.mapInArrow(_decode_record_batches, _RECORD_OUT)


def decode_model_messages(raw: DataFrame) -> DataFrame:
    """Every model message, decoded or carrying ``error`` and its raw ``value``."""
    src = raw.select("value", "partition", "offset", "timestamp")
    return src.mapInArrow(_decode_model_batches, _MODEL_OUT)


RECORD_COLUMNS = ["partition", "offset", "ts", "data_type"] + FEATURES
MODEL_COLUMNS = ["partition", "offset", "ts", "name", "description", "data_type", "model_type", "data", "location"]
MALFORMED_COLUMNS = ["partition", "offset", "ts", "value", "reason"]


def decode_records(raw: DataFrame, with_key: bool = False) -> DataFrame:
    """Decodable record messages, one row per (partition, offset).

    Copies of a message are identical in every column, so they are merged by a
    hash aggregate keyed on the message id and the columns copies share, with
    the features taken from any copy (NaN and signed zeros kept as sent).
    """
    keys = ["partition", "offset", "ts", "data_type"] + (["key"] if with_key else [])
    decoded = decode_record_messages(raw).filter(F.col("error").isNull())
    return (decoded.groupBy(*keys).agg(*[F.first(c).alias(c) for c in FEATURES])
            .select(*RECORD_COLUMNS, *(["key"] if with_key else [])))


def malformed_records(raw: DataFrame) -> DataFrame:
    """Record messages that cannot be parsed, with raw bytes and the reason."""
    return (decode_record_messages(raw).filter(F.col("error").isNotNull())
            .withColumnRenamed("error", "reason")
            .select(*MALFORMED_COLUMNS).distinct())


def decode_models(raw: DataFrame) -> DataFrame:
    """Decodable model messages, one row per (partition, offset).

    Copies are identical rows, so a hash ``distinct`` merges them without
    sorting the model bytes.
    """
    return (decode_model_messages(raw).filter(F.col("error").isNull())
            .select(*MODEL_COLUMNS).distinct())


def malformed_models(raw: DataFrame) -> DataFrame:
    """Model messages that cannot be parsed, with raw bytes and the reason."""
    return (decode_model_messages(raw).filter(F.col("error").isNotNull())
            .withColumnRenamed("error", "reason")
            .select(*MALFORMED_COLUMNS).distinct())


def _encode_record_batches(batches):
    for batch in batches:
        mat = np.column_stack([
            pc.fill_null(batch.column(c), 0.0).to_numpy(zero_copy_only=False).astype(np.float64) for c in FEATURES])
        values = encode_record_array(batch.column("data_type"), mat.reshape(batch.num_rows, len(FEATURES)))
        names = [c for c in batch.schema.names if c not in FEATURES and c != "data_type"]
        yield pa.RecordBatch.from_arrays([batch.column(c) for c in names] + [values], names=names + ["value"])


def encode_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Canonical record messages: ``keep`` columns plus ``value``.

    Fields 1-11 in order as tag + little-endian double, omitted when +0.0; the
    routing string last, omitted when empty.  Empty records encode to empty bytes.
    """
    keep = keep or []
    src = records.select(*keep, "data_type", *FEATURES)
    schema = T.StructType([records.schema[c] for c in keep] + [T.StructField("value", T.BinaryType())])
    return src.mapInArrow(_encode_record_batches, schema)


_MODEL_FIELDS = ["name", "description", "data_type", "model_type", "data", "location"]


def _encode_model_batches(batches):
    for batch in batches:
        d = batch.to_pydict()
        n = batch.num_rows
        values = [encode_model(*(d[c][i] for c in _MODEL_FIELDS)) for i in range(n)]
        names = [c for c in batch.schema.names if c not in _MODEL_FIELDS]
        rest = [batch.column(c) for c in names]
        yield pa.RecordBatch.from_arrays(rest + [pa.array(values, pa.binary())], names=names + ["value"])


def encode_models(updates: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Canonical model descriptors: ``keep`` columns plus ``value``.

    Fields in order: 1 name, 2 description, 3 data_type (each omitted when
    empty), 4 model_type (omitted when 0), then 5 data if not null (also when
    empty), else 6 location if not null.
    """
    keep = keep or []
    src = updates.select(
        *keep,
        *[F.col(c) if c in updates.columns else F.lit(None).cast("string").alias(c) for c in _MODEL_FIELDS],
    )
    src = src.withColumn("model_type", F.col("model_type").cast("int")).withColumn("data", F.col("data").cast("binary"))
    schema = T.StructType([updates.schema[c] for c in keep] + [T.StructField("value", T.BinaryType())])
    return src.mapInArrow(_encode_model_batches, schema)
