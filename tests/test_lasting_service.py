"""The service as a lasting job, what it remembers of deliveries, and its timings."""

import pytest

from decanter.plans import service as plans
from decanter.streaming.service import ScoringService, TopicSource, request_stop


def _rows(df):
    return {(r.partition, r.offset): (r.ts, r.data_type, r.model_partition, r.model_offset, r.model_name,
                                      None if r.score is None else round(r.score, 9)) for r in df.collect()}


def _asof(spark, folder):
    return _rows(plans.score_asof(spark, str(folder)))


def test_scores_follow_what_arrives(spark, small, tmp_path):
    """Records first, a part of the models, then the rest of both; a stop request ends the service."""
    topics = {"record_messages": "offset % 2 = 0", "model_messages": "offset % 3 = 0"}
    raw = {name: spark.read.parquet(f"{small}/{name}.parquet") for name in topics}
    live = {name: tmp_path / f"{name}.parquet" for name in topics}
    for path in live.values():
        path.mkdir()
    service = ScoringService(spark, *[TopicSource(str(path)) for path in live.values()], str(tmp_path / "service"),
                             every="0 seconds").start()
    service.catch_up()
    assert service.scores().count() == 0

    def arrive(name, condition):
        raw[name].filter(condition).write.mode("append").parquet(str(live[name]))

    arrive("record_messages", topics["record_messages"])
    service.catch_up()
    assert service.scores().count() == 0
    arrive("model_messages", topics["model_messages"])
    service.catch_up()
    assert _rows(service.scores()) == _asof(spark, tmp_path)
    assert service.query.isActive
    for name, condition in topics.items():
        arrive(name, f"not ({condition})")
        arrive(name, "offset % 50 = 0")  # delivered again
    request_stop(spark, service.folders.base)
    service.serve(poll_seconds=0.1)
    assert not service.query.isActive
    assert _rows(service.scores()) == _asof(spark, small)
    # A start on the same folder goes on from here and repeats nothing.
    again = service.start()
    again.stop()
    assert _rows(again.scores()) == _asof(spark, small)
    want = plans.messages.malformed_records(raw["record_messages"]).count()
    assert spark.read.parquet(service.folders.quarantine).filter("stream = 'records'").count() == want
    refused = plans.validated(spark, small).filter("status != 'ok'").count()
    assert spark.read.parquet(service.folders.rejects).count() == refused
