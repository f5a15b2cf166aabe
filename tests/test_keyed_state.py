"""The keyed-state processor against a plain as-of loop, over random interleavings and batch splits."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from decanter.functions.models import sha256_hex
from decanter.plans import service
from decanter.plans.queries import current_models
from decanter.streaming.keyed import FEATURES, KeyedScores, read_keyed_scores, score_stream_keyed, stored_models
from decanter.streaming.service import TopicSource
from models_for_tests import LIN_A


class _Value:
    """A value of keyed state, kept in memory."""

    def __init__(self):
        self.held = None

    def update(self, value):
        self.held = value


class _Map:
    """A map of keyed state, kept in memory."""

    def __init__(self):
        self.held = {}

    def iterator(self):
        return iter(list(self.held.items()))

    def keys(self):
        return iter(list(self.held))

    def containsKey(self, key):
        return key in self.held

    def getValue(self, key):
        return self.held.get(key)

    def updateValue(self, key, value):
        self.held[key] = value

    def removeKey(self, key):
        self.held.pop(key, None)


class _Handle:
    def getValueState(self, name, schema):
        return _Value()

    def getMapState(self, name, key, value):
        return _Map()


def _model(intercept):
    return LIN_A.replace(b'intercept="3"', f'intercept="{intercept}"'.encode())


BASE = pd.Timestamp("2026-03-02").value // 1000


def _frame(events, hours):
    rows = []
    for kind, t, off, intercept in events:
        data = _model(intercept) if kind == 0 else None
        row = {"kind": kind, "partition": 0, "offset": off, "t": BASE + int(t * hours * 3_600_000_000),
               "data_type": "k", "name": f"m{intercept}" if kind == 0 else None, "model_type": 1 if kind == 0 else None,
               "family": "regression" if kind == 0 else None, "model_sha256": sha256_hex(data) if kind == 0 else None,
               "data": data, "value": None, "error": None}
        row["x"] = np.array([4.0 if c == "alcohol" else 0.0 for c in FEATURES]).tobytes()
        rows.append(row)
    return pd.DataFrame(rows)


def _asof(events):
    """For each record the last update at or before its time, by (time, offset)."""
    out = {}
    for kind, t, off, _ in events:
        before = [(u, o, i) for k, u, o, i in events if k == 0 and u <= t]
        if kind == 1 and before:
            _, model, intercept = max(before)
            out[off] = (model, intercept + 1.0)  # alcohol 4 * 0.25 = 1
    return out


events = st.lists(st.tuples(st.sampled_from([0, 1, 1]), st.integers(0, 20)), min_size=1, max_size=30)


@settings(max_examples=60, deadline=None)
@given(events, st.lists(st.integers(1, 10), min_size=1, max_size=6), st.sampled_from([0.01, 1, 5]), st.booleans())
def test_any_split_gives_the_asof_scores(evs, cuts, hours, redelivered):
    tagged = [(kind, t, i, i % 5) for i, (kind, t) in enumerate(evs)]
    batches, start = [], 0
    for c in cuts:
        batches.append(tagged[start:start + c])
        start += c
    batches.append(tagged[start:])
    if redelivered:
        batches.append(tagged[:5] + tagged[:3])
    step, got = KeyedScores(), {}
    step.init(_Handle())
    for batch in filter(None, batches):
        new = {}
        for out in step.handleInputRows(("k", 0), iter([_frame(batch, hours)]), None):
            for r in out.itertuples():
                assert r.offset not in new and r.again == (r.offset in got or r.offset not in {e[2] for e in batch})
                new[r.offset] = (r.model_offset, r.score)
        got |= new
    assert got == _asof(tagged)


def test_old_records_can_be_let_go():
    step = KeyedScores(keep_hours=24)
    step.init(_Handle())
    for t in range(10):
        list(step.handleInputRows(("k", 0), iter([_frame([(1, t, t, 0)], 12)]), None))
    assert len(step.records.held) == 3
    late = step.handleInputRows(("k", 0), iter([_frame([(0, 0, 100, 1)], 12)]), None)
    assert sorted(o for out in late for o in out["offset"]) == [7, 8, 9]


def _rows(df):
    return {(r.partition, r.offset): (r.ts, r.data_type, r.model_partition, r.model_offset, r.model_name,
                                      None if r.score is None else round(r.score, 9)) for r in df.collect()}


@pytest.fixture(scope="module")
def instalments(spark, small, tmp_path_factory):
    """Both topics in files that a stream reads one after the other: records first, models last."""
    base = tmp_path_factory.mktemp("instalments")
    for name, n in (("record_messages", 3), ("model_messages", 2)):
        raw = spark.read.parquet(f"{small}/{name}.parquet")
        for i in range(n):
            raw.filter(f"offset % {n} = {i}").coalesce(1).write.parquet(f"{base}/{name}/{i}")
    return base


def test_models_that_arrive_last_change_no_score(spark, small, instalments, tmp_path):
    """Three batches of records, then the models in two: a stop after each, and the same scores in the end."""
    models = tmp_path / "models"
    models.mkdir()
    records = TopicSource(f"{instalments}/record_messages/*", max_files_per_trigger=1)
    base = str(tmp_path / "service")
    folders = score_stream_keyed(spark, records, TopicSource(str(models)), base, salts=2)
    assert read_keyed_scores(spark, folders).count() == 0 and stored_models(spark, folders).count() == 0
    for i in range(2):
        spark.read.parquet(f"{instalments}/model_messages/{i}").write.mode("append").parquet(str(models))
        score_stream_keyed(spark, records, TopicSource(str(models)), base, salts=2)
        arrived = tmp_path / f"arrived-{i}"
        spark.read.parquet(str(models)).write.parquet(f"{arrived}/model_messages.parquet")
        want = current_models(spark, str(arrived))
        got = stored_models(spark, folders)
        assert got.columns == want.columns and sorted(got.collect()) == sorted(want.collect())
    assert _rows(read_keyed_scores(spark, folders)) == _rows(service.score_asof(spark, small))
    malformed = spark.read.parquet(folders.quarantine)
    want = service.messages.malformed_records(service.raw_records(spark, small)).count()
    assert malformed.filter("stream = 'records'").count() == want
