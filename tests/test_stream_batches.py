"""The streaming service batch by batch: swaps, a broken update, a replay, late rows.

The messages are made up for the test: one routing key, valid models A, B, C
(linear, with different intercepts) and a broken update X.
"""

import datetime as dt

import pytest

from decanter.functions.wire import encode_model
from decanter.streaming.service import ServiceFolders, read_scores, score_batch
from models_for_tests import LIN_A, record_bytes

BASE = dt.datetime(2026, 3, 2)


def _model(intercept):
    return LIN_A.replace(b'intercept="3"', f'intercept="{intercept}"'.encode())


MODELS = {"A": _model(1), "B": _model(2), "C": _model(3), "X": LIN_A[:50]}


def _rows(items):
    rows = []
    for item in items:
        name, t = item
        if name.startswith("r"):
            value = record_bytes("k", [0.0] * 10 + [4.0])  # alcohol 4, so lin scores intercept + 1
            rows.append((None, value, "wine-records", 0, int(name[1:]), BASE + dt.timedelta(seconds=t), 1))
        else:
            value = encode_model(name, "", "k", 1, MODELS[name], None)
            rows.append((None, value, "wine-models", 0, 100 + ord(name), BASE + dt.timedelta(seconds=t), 0))
    return rows


SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, kind tinyint"


def _batch(spark, items):
    return spark.createDataFrame(_rows(items), SCHEMA)


@pytest.fixture(scope="module", params=[False, True], ids=["live", "reconciled"])
def run(request, spark, tmp_path_factory):
    reconcile = request.param
    folders = ServiceFolders(str(tmp_path_factory.mktemp("service")))
    batches = [
        [("r1", 1)],
        [("r3", 4), ("A", 3), ("r2", 2)],
        [("X", 5), ("r4", 6)],
        [("r5", 7), ("B", 8), ("r6", 8)],
        [("r7", 2)],
        [("C", 4), ("r8", 9)],
    ]
    for n, items in enumerate(batches):
        score_batch(spark, _batch(spark, items), n, folders, compact_every=2, reconcile=reconcile)
    # batch 3 runs again, as after a failure before its commit
    score_batch(spark, _batch(spark, batches[3]), 3, folders, compact_every=2, reconcile=reconcile)
    scores = {r["offset"]: (chr(r["model_offset"] - 100), r["score"]) for r in read_scores(spark, folders).collect()}
    return reconcile, scores


def test_scores_by_batch(run):
    reconciled, scores = run
    if reconciled:
        # as of their times: C (time 4, arriving last) covers every record from time 4 until B
        assert scores == {3: ("C", 4.0), 4: ("C", 4.0), 5: ("C", 4.0), 6: ("B", 3.0), 8: ("B", 3.0)}
    else:
        assert scores == {
            3: ("A", 2.0),   # the update of the same batch, with an earlier time, is in force
            4: ("A", 2.0),   # the broken update X left A in place
            5: ("A", 2.0),
            6: ("B", 3.0),   # an update at the record's own time comes first
            8: ("B", 3.0),   # the late update C (time 4) does not replace B (time 8)
        }


def test_records_without_model_are_dropped(run):
    _, scores = run
    assert 1 not in scores and 2 not in scores and 7 not in scores


def test_models_before_any_record(spark, tmp_path):
    folders = ServiceFolders(str(tmp_path / "models-first"))
    score_batch(spark, _batch(spark, [("A", 3)]), 0, folders)
    score_batch(spark, _batch(spark, [("B", 8)]), 1, folders)
    score_batch(spark, _batch(spark, [("r9", 9), ("r5", 5)]), 2, folders)
    got = {r["offset"]: chr(r["model_offset"] - 100) for r in read_scores(spark, folders).collect()}
    assert got == {9: "B", 5: "A"}


def test_batches_without_records(spark, tmp_path):
    folders = ServiceFolders(str(tmp_path / "models-only"))
    score_batch(spark, _batch(spark, [("A", 3)]), 0, folders)
    score_batch(spark, _batch(spark, [("B", 8)]), 1, folders)
    assert read_scores(spark, folders).count() == 0
