"""Retraining: groups that keep equal lines together, and errors on lines not learned from."""

import numpy as np
import pytest

from decanter.plans import service
from decanter.plans.retraining import KINDS, LINES_PER_TASK, for_many_passes, in_groups, retrain_models
from decanter.sources import landing, messages
from decanter.sources.topics import read_topic

FEATURES = messages.FEATURES


def _parts(rows):
    """A group for each line: that of the first line with its numbers."""
    first = {}
    for r in sorted(rows, key=lambda r: (r.path, r.line_no)):
        first.setdefault(tuple(r[c] for c in FEATURES), r.line_no % 3)
    return [first[tuple(r[c] for c in FEATURES)] for r in rows]


def test_errors_of_the_exact_contenders(spark, small, tmp_path):
    topic = tmp_path / "topic"
    got = {r.contender: r for r in retrain_models(spark, small, topic=str(topic)).collect()}
    lines = landing.read_records_csv(service.record_lines(spark, small)).filter("quality is not null")
    rows = lines.collect()
    parts = np.array(_parts(rows))
    grouped = in_groups(lines).groupBy("part").count().collect()
    assert {r.part: r["count"] for r in grouped} == {p: int((parts == p).sum()) for p in set(parts.tolist())}
    x = np.array([[1.0, *[r[c] for c in FEATURES]] for r in rows])
    y = np.array([r.quality for r in rows])
    errors = 0.0
    for part in range(3):
        # Columns are scaled so that the plain solver keeps its precision.
        scale = np.abs(x).max(axis=0) + (np.abs(x).max(axis=0) == 0)
        beta = np.linalg.lstsq(x[parts != part] / scale, y[parts != part], rcond=None)[0]
        errors += (((x[parts == part] / scale) @ beta - y[parts == part]) ** 2).sum()
    assert got["linear"].n == len(rows) and got["linear"].rmse == pytest.approx((errors / len(rows)) ** 0.5, rel=1e-6)
    want = service.evaluate_models(spark, small).first()
    assert got["current"].n == want.n and got["current"].rmse == pytest.approx(want.rmse)
    assert got.keys() == {*KINDS, "current"} and all(got[kind].n in (0, len(rows)) for kind in KINDS)
    best = min((r.rmse, r.contender != "current", r.contender) for r in got.values() if r.rmse is not None)[2]
    assert [r.contender for r in got.values() if r.wins] == [best]
    published = messages.decode_models(read_topic(spark, str(topic))).collect() if topic.exists() else []
    assert [r.name.split("-")[0] for r in published] == ([] if best == "current" else [best])


def test_without_lines_nobody_wins(spark, small, tmp_path):
    spark.read.parquet(f"{small}/record_lines.parquet").limit(0).write.parquet(f"{tmp_path}/record_lines.parquet")
    spark.read.parquet(f"{small}/model_messages.parquet").write.parquet(f"{tmp_path}/model_messages.parquet")
    got = retrain_models(spark, str(tmp_path), topic=str(tmp_path / "topic")).collect()
    assert len(got) == 6 and all((r.n, r.rmse, r.wins) == (0, None, False) for r in got)
    assert not (tmp_path / "topic").exists()


def test_passes_take_no_more_tasks_than_needed(spark):
    cores = spark.sparkContext.defaultParallelism
    lines = spark.range(0, 1000, 1, 50)
    assert for_many_passes(lines, 1000).rdd.getNumPartitions() == cores
    assert for_many_passes(lines, 30 * LINES_PER_TASK).rdd.getNumPartitions() == 30
