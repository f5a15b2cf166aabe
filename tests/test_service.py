"""Scoring as of record time, against a sequential replay, and its streaming forms."""

import math

import pytest

from decanter.plans import service
from replay import replay_asof


def _rows(df):
    out = {}
    for r in df.collect():
        s = r["score"]
        out[(r["partition"], r["offset"])] = (r["model_partition"], r["model_offset"], r["model_name"],
                                              None if s is None or math.isnan(s) else round(s, 9))
    return out


def _round(d):
    return {k: (a, b, c, None if s is None else round(s, 9)) for k, (a, b, c, s) in d.items()}


@pytest.fixture(scope="module")
def expected(small):
    return replay_asof(small)


@pytest.fixture(scope="module")
def asof_rows(spark, small):
    return _rows(service.score_asof(spark, small))


def test_score_asof_matches_replay(asof_rows, expected):
    want, _ = expected
    assert asof_rows == _round(want)


def test_score_asof_on_odd_tables(spark, odd):
    want, _ = replay_asof(odd)
    assert _rows(service.score_asof(spark, odd)) == _round(want)


def test_scored_and_unscored_cover_decoded_once(spark, small, asof_rows, expected):
    _, recs = expected
    unscored = {(r["partition"], r["offset"]) for r in service.unscored_records(spark, small).collect()}
    assert not (unscored & set(asof_rows))
    assert unscored | set(asof_rows) == set(recs)


def test_rewrite_replaces(spark, small, tmp_path):
    target = str(tmp_path / "scores")
    first = service.write_scores(spark, small, target).count()
    again = service.write_scores(spark, small, target).count()
    assert first == again == service.score_asof(spark, small).count()


def test_stream_with_initial_registry(spark, small, asof_rows, tmp_path):
    from decanter.streaming.service import TopicSource, read_scores, score_stream
    empty = tmp_path / "no-models"
    empty.mkdir()
    folders = score_stream(spark, TopicSource(small, file_glob="record_messages.parquet"), TopicSource(str(empty)),
                           str(tmp_path / "service"), initial_updates=service.updates(spark, small))
    assert _rows(read_scores(spark, folders)) == asof_rows


def test_reconciled_stream_with_all_models_late(spark, small, asof_rows, tmp_path):
    from pyspark.sql import functions as F

    from decanter.streaming.service import ServiceFolders, read_scores, score_batch
    recs = spark.read.parquet(f"{small}/record_messages.parquet").withColumn("kind", F.lit(1).cast("tinyint"))
    mods = spark.read.parquet(f"{small}/model_messages.parquet").withColumn("kind", F.lit(0).cast("tinyint"))
    folders = ServiceFolders(str(tmp_path / "late"))
    for n in range(3):
        score_batch(spark, recs.filter(F.pmod(F.col("offset"), F.lit(3)) == n).dropDuplicates(
            ["partition", "offset"]), n, folders)
    score_batch(spark, mods.dropDuplicates(["partition", "offset"]), 3, folders)
    assert _rows(read_scores(spark, folders)) == asof_rows
