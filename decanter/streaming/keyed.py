"""The scoring service with the model in force per routing key in keyed state.

``score_stream_keyed`` gives the same scores as the service of ``service``, but holds
what it needs in Spark's state store, one entry for each routing key and salt.  A hot key
is split into salts: its records are spread over them and every update is copied to each.

State per key and salt:

* ``current``: the model that a newer record would meet,
* ``versions`` and ``payloads``: all valid updates of the key and their distinct bytes,
* ``records``: the records received, in blocks of some hours of record time.

The last two are there for rows that come late.  A late record meets the version of its
own time.  A late update covers records that are scored already: those are found in the
blocks at or after its time and scored again.  Blocks also tell copies of a message from
new ones.  ``keep_hours`` bounds how long records are held; without it, a row may be as
late as it likes.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from decanter.functions.models import WORKER_CACHE, admit, score_matrix, sha256_hex
from decanter.functions.wire import WireError, decode_model, decode_record_array
from decanter.streaming.service import FEATURES, SCORE_COLUMNS, ServiceFolders, TopicSource, envelopes, newest_scores
from decanter.streaming.service import run_to_end, stored_scores

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
BLOCK_HOURS = 6
_BLOCK_US = BLOCK_HOURS * 3_600_000_000

#: Decoded messages; ``x`` holds a record's features as little-endian doubles.
_ENVELOPE = ("kind tinyint, partition int, offset long, ts timestamp, data_type string, x binary, name string, "
             "model_type int, family string, model_sha256 string, data binary, status string, value binary, error string")
_ADMITTED: OrderedDict = OrderedDict()  # (format, sha) -> (status, family), per Python worker
_ADMITTED_KEEP = 4096


def _admitted(model_type, sha, data) -> tuple[str, str | None]:
    key = (model_type, sha)
    status = _ADMITTED.get(key)
    if status is None:
        status = admit(model_type, data)[:2]
        _ADMITTED[key] = status
        if len(_ADMITTED) > _ADMITTED_KEEP:
            _ADMITTED.popitem(last=False)
    else:
        _ADMITTED.move_to_end(key)
    return status


def _decode_envelopes(batches):
    """Decode an Arrow batch of envelopes: records in one vectorised pass, updates one by one."""
    for batch in batches:
        n = batch.num_rows
        kinds = batch.column("kind").to_numpy(zero_copy_only=False)
        values = batch.column("value")
        rec_idx = np.nonzero(kinds == 1)[0]
        data_types = [None] * n
        errors = [None] * n
        feats = np.zeros((n, len(FEATURES)))
        names, model_types, families, shas, datas, statuses = ([None] * n for _ in range(6))
        if len(rec_idx):
            dts, mat, errs, _ = decode_record_array(values.take(pa.array(rec_idx)))
            feats[rec_idx] = mat
            for j, i in enumerate(rec_idx):
                data_types[i], errors[i] = dts[j], errs[j]
        for i in np.nonzero(kinds != 1)[0]:
            raw = values[int(i)].as_py()
            if raw is None:
                errors[i] = "null value"
                continue
            try:
                name, _, dt, mt, data, _ = decode_model(raw)
            except WireError as exc:
                errors[i] = str(exc)
                continue
            data_types[i], names[i], model_types[i] = dt, name, mt
            sha = sha256_hex(data) if data is not None else None
            statuses[i], families[i] = _admitted(mt, sha, data)
            if statuses[i] == "ok":
                shas[i], datas[i] = sha, data
        ends = pa.py_buffer(np.arange(n + 1, dtype=np.int32) * 8 * len(FEATURES))
        x = pa.Array.from_buffers(pa.binary(), n, [None, ends, pa.py_buffer(feats)])
        failed = pa.array([e is not None for e in errors], pa.bool_())
        texts = [pa.array(column, kind) for column, kind in (
            (names, pa.string()), (model_types, pa.int32()), (families, pa.string()), (shas, pa.string()),
            (datas, pa.binary()), (statuses, pa.string()))]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("kind", "partition", "offset", "timestamp")), pa.array(data_types, pa.string()), x,
             *texts, pc.if_else(failed, values, None), pa.array(errors, pa.string())],
            names=[column.split()[0] for column in _ENVELOPE.split(", ")])


#: A record in a block: message id, time in microseconds, and features.
RECORD = np.dtype([("kind", "<i1"), ("partition", "<i4"), ("offset", "<i8"), ("t", "<i8"), ("x", "<f8", (len(FEATURES),))])
MODEL = "partition int, offset long, t long, name string, model_type int, family string, model_sha256 string"
_OUT = ("kind tinyint, partition int, offset long, t long, data_type string, model_partition int, "
        "model_offset long, model_name string, score double, family string, again boolean, value binary, error string")
_OUT_NAMES = [column.split()[0] for column in _OUT.split(", ")]


def _in_force(versions: list[tuple], t: np.ndarray) -> np.ndarray:
    """Index of the last of the ordered versions at or before each time; -1 for none."""
    return np.searchsorted(np.array([v[2] for v in versions], np.int64), t, side="right") - 1


class KeyedScores(StatefulProcessor):
    """Scores the records of one routing key and salt (see the module notes)."""

    def __init__(self, keep_hours: float | None = None) -> None:
        self.keep_us = None if keep_hours is None else int(keep_hours * 3_600_000_000)

    def init(self, handle) -> None:
        self.current = handle.getValueState("current", MODEL)
        self.versions = handle.getMapState("versions", "partition int, offset long", MODEL)
        self.payloads = handle.getMapState("payloads", "model_sha256 string", "data binary")
        self.records = handle.getMapState("records", "block long", "rows binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        frames = list(rows)
        frame = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
        if key[0] is None:
            new = frame[self._unseen(frame)[1]]
            if len(new):
                texts = {name: object for name in ("data_type", "model_name", "family", "value", "error")}
                yield new.assign(again=False).reindex(columns=_OUT_NAMES).astype(texts)
            return
        held = sorted((v for _, v in self.versions.iterator()), key=lambda v: (v[2], v[0], v[1]))
        update = frame["kind"].to_numpy() == 0
        now, first = self._take_updates(frame[update], held) if update.any() else (held, None)
        if first is not None:
            # Only earlier records are stored yet; this batch's follow below.
            yield from self._corrected(key[0], held, now, first)
        if not update.all():
            packed, new = self._unseen(frame[~update] if update.any() else frame)
            yield from self._scored(key[0], packed[new], now, False)
        if self.keep_us is not None:
            blocks = [block for (block,) in self.records.keys()]
            for block in blocks:
                if (block + 1) * _BLOCK_US < max(blocks) * _BLOCK_US - self.keep_us:
                    self.records.removeKey((block,))

    def _corrected(self, data_type: str, held: list[tuple], now: list[tuple], first: int) -> Iterator[pd.DataFrame]:
        """Score stored records from the time ``first`` on again if their version has changed."""
        ids, new_ids = [v[:2] for v in held] + [None], [v[:2] for v in now] + [None]
        for (block,) in sorted(self.records.keys()):
            if (block + 1) * _BLOCK_US > first:
                rows = self._block(block)
                rows = rows[rows["t"] >= first]
                pairs = zip(_in_force(held, rows["t"]), _in_force(now, rows["t"]))
                rows = rows[np.array([ids[before] != new_ids[after] for before, after in pairs], bool)]
                yield from self._scored(data_type, rows, now, True)

    def _take_updates(self, updates: pd.DataFrame, held: list[tuple]) -> tuple[list[tuple], int | None]:
        """All versions in order, and the time of the first new one."""
        known, new = {v[:2] for v in held}, []
        for row in updates.itertuples():
            version = (int(row.partition), int(row.offset), int(row.t),
                       row.name, int(row.model_type), row.family, row.model_sha256)
            if version[:2] in known:
                continue
            known.add(version[:2])
            new.append(version)
            self.versions.updateValue(version[:2], version)
            if not self.payloads.containsKey((version[6],)):
                self.payloads.updateValue((version[6],), (bytes(row.data),))
        if not new:
            return held, None
        now = sorted([*held, *new], key=lambda v: (v[2], v[0], v[1]))
        self.current.update(now[-1])
        return now, min(v[2] for v in new)

    def _block(self, block: int) -> np.ndarray:
        found = self.records.getValue((block,))
        return np.frombuffer(bytes(found[0]) if found else b"", RECORD)

    def _unseen(self, frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """The messages as records, and which are no copies of others; those are added to their blocks."""
        packed = np.zeros(len(frame), RECORD)
        for name in ("kind", "partition", "offset", "t"):
            packed[name] = frame[name].to_numpy()
        packed["x"] = np.frombuffer(b"".join(frame["x"]), "<f8").reshape(-1, len(FEATURES))
        new = np.zeros(len(packed), bool)
        new[np.unique(packed[["kind", "partition", "offset"]], return_index=True)[1]] = True
        blocks = packed["t"] // _BLOCK_US
        for block in sorted(set(blocks.tolist())):
            rows, old = np.nonzero(new & (blocks == block))[0], self._block(block)
            if len(old):
                ids = set(zip(old["kind"].tolist(), old["partition"].tolist(), old["offset"].tolist()))
                new[rows] = [one not in ids for one in packed[rows][["kind", "partition", "offset"]].tolist()]
                rows = rows[new[rows]]
            if len(rows):
                self.records.updateValue((block,), (old.tobytes() + packed[rows].tobytes(),))
        return packed, new

    def _scored(self, data_type: str, rows: np.ndarray, versions: list[tuple], again: bool) -> Iterator[pd.DataFrame]:
        """Score records by the version of their time; those before the first version have none."""
        force = _in_force(versions, rows["t"])
        rows, force = rows[force >= 0], force[force >= 0]
        if not len(rows):
            return
        scores = np.empty(len(rows))
        for i in np.unique(force).tolist():
            model_type, _, sha = versions[i][4:]
            model = WORKER_CACHE.get(sha, model_type, lambda sha=sha: bytes(self.payloads.getValue((sha,))[0]))
            scores[force == i] = score_matrix(model, np.ascontiguousarray(rows["x"][force == i]))[0]
        partitions, offsets, _, names, _, families, _ = zip(*[versions[i] for i in force.tolist()])
        yield pd.DataFrame({
            "kind": 1, "partition": rows["partition"].copy(), "offset": rows["offset"].copy(), "t": rows["t"].copy(),
            "data_type": data_type, "model_partition": partitions, "model_offset": offsets, "model_name": names,
            "score": scores, "family": families, "again": again, "value": None, "error": None})

    def close(self) -> None:
        pass


def keyed_scores(spark: SparkSession, records: TopicSource, models: TopicSource, salts: int = 8,
                 keep_hours: float | None = None) -> DataFrame:
    """The stream of scores and malformed messages; ``again`` marks corrections of earlier scores.

    ``salts`` splits each routing key over that many states; it is part of the
    query's state layout and must stay the same across restarts.
    """
    env = envelopes(spark, records, models).select("kind", "partition", "offset", "timestamp", "value")
    decoded = env.mapInArrow(_decode_envelopes, _ENVELOPE).filter("error is not null or kind = 1 or status = 'ok'")
    one = F.array(F.pmod(F.xxhash64("partition", "offset"), F.lit(salts)).cast("int"))
    salt = F.when((F.col("kind") == 1) | F.col("error").isNotNull(), one).otherwise(F.sequence(F.lit(0), F.lit(salts - 1)))
    # Malformed messages have no routing key: they share states of their own.
    data_type = F.when(F.col("error").isNull(), F.col("data_type"))
    rows = decoded.select("*", F.unix_micros("ts").alias("t"), F.explode(salt).alias("salt")).withColumn("data_type", data_type)
    return (rows.drop("ts", "status").groupBy("data_type", "salt")
            .transformWithStateInPandas(KeyedScores(keep_hours), _OUT, "append", "none")
            .withColumn("ts", F.timestamp_micros("t")).drop("t"))


def score_stream_keyed(spark: SparkSession, records: TopicSource, models: TopicSource, base: str, salts: int = 8,
                       keep_hours: float | None = None) -> ServiceFolders:
    """Run the keyed-state service to the end of the available input; resumes on the same ``base``.

    The state is kept by RocksDB, on the executors' disks and in the checkpoint.
    """
    folders = ServiceFolders(base)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.filter("error is not null").select(
                F.when(F.col("kind") == 1, "records").otherwise("models").alias("stream"), "partition", "offset", "ts",
                "value", F.col("error").alias("reason")).write.mode("overwrite").parquet(
                f"{folders.quarantine}/batch_id={batch_id}")
            batch.filter("error is null").select(*SCORE_COLUMNS, "family", "again").write.mode("overwrite").partitionBy(
                "again").parquet(f"{folders.scores}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    provider = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        run_to_end(keyed_scores(spark, records, models, salts, keep_hours).writeStream.foreachBatch(write),
                   folders.checkpoint)
    finally:
        spark.conf.set(PROVIDER, provider)
    return folders


def read_keyed_scores(spark: SparkSession, folders: ServiceFolders) -> DataFrame:
    """The newest score of each record."""
    return newest_scores(stored_scores(spark, folders)).select(*SCORE_COLUMNS)


def stored_models(spark: SparkSession, folders: ServiceFolders) -> DataFrame:
    """The model of each routing key with which a stopped service would resume, from its stored state.

    Reads the checkpoint only, and changes nothing there.
    """
    state = spark.read.format("statestore").option("stateVarName", "current").load(folders.checkpoint)
    return state.filter("key.salt = 0").select(
        "key.data_type", "value.partition", "value.offset", F.timestamp_micros("value.t").alias("ts"), "value.name",
        "value.model_type", "value.family", "value.model_sha256")
