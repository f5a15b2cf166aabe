"""Live and replayed models against a loop over messages in the order of their arrival."""

from decanter.plans import service


def _arrivals(raw):
    """(partition, offset) -> the latest timestamp delivered so far in the partition."""
    out, latest = {}, {}
    for r in sorted(set(raw.select("partition", "offset", "timestamp").collect())):
        latest[r.partition] = max(latest.get(r.partition, r.timestamp), r.timestamp)
        out[r.partition, r.offset] = latest[r.partition]
    return out


def test_records_that_a_live_stream_scores_otherwise(spark, small):
    models, val = {}, service.validated(spark, small)
    arrived = _arrivals(service.raw_models(spark, small))
    for r in service.registry.valid_updates(val).collect():
        models.setdefault(r.data_type, []).append((arrived[r.partition, r.offset], r.ts, r.partition, r.offset))
    want, arrived = {}, _arrivals(service.raw_records(spark, small))
    for r in service.records(spark, small).select("partition", "offset", "ts", "data_type").collect():
        own, now = models.get(r.data_type, []), arrived[r.partition, r.offset]
        live = max(((m[0], *m[2:]) for m in own if m[0] <= now), default=(None, None, None))[1:]
        replay = max((m[1:] for m in own if m[1] <= r.ts), default=(None, None, None))[1:]
        if live != replay:
            want[r.partition, r.offset] = (*live, *replay, now)
    got = {(r.partition, r.offset): (r.live_partition, r.live_offset, r.replay_partition, r.replay_offset, r.arrival_ts)
           for r in service.live_vs_replay_diff(spark, small).collect()}
    assert got == want and want
