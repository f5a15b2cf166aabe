"""A plain sequential replay of the service, used as the brute-force reference."""

import bisect

import numpy as np
import pyarrow.parquet as pq

from decanter.functions.models import admit, load_model, score_matrix, sha256_hex
from decanter.functions.wire import WireError, decode_model, decode_record


def _micros(ts):
    return int(ts.timestamp() * 1_000_000) if ts.tzinfo else int(ts.replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 1_000_000)


def decoded_records(path):
    seen = {}
    for r in pq.read_table(path).to_pylist():
        key = (r["partition"], r["offset"])
        if key in seen or r["value"] is None:
            continue
        try:
            dt, feats = decode_record(r["value"])
        except WireError:
            continue
        seen[key] = (dt, _micros(r["timestamp"]), feats)
    return seen


def valid_versions(path):
    by_key = {}
    seen = set()
    for r in pq.read_table(path).to_pylist():
        key = (r["partition"], r["offset"])
        if key in seen or r["value"] is None:
            continue
        seen.add(key)
        try:
            name, _, dt, mt, data, _ = decode_model(r["value"])
        except WireError:
            continue
        if admit(mt, data)[0] != "ok":
            continue
        by_key.setdefault(dt, []).append((_micros(r["timestamp"]), r["partition"], r["offset"], name, mt, data))
    for v in by_key.values():
        v.sort(key=lambda t: t[:3])
    return by_key


def replay_asof(tables_dir):
    """``{(partition, offset): (model_partition, model_offset, model_name, score)}`` for scored records."""
    recs = decoded_records(f"{tables_dir}/record_messages.parquet")
    versions = valid_versions(f"{tables_dir}/model_messages.parquet")
    models = {}
    out = {}
    for key, (dt, t, feats) in recs.items():
        vs = versions.get(dt)
        if not vs:
            continue
        i = bisect.bisect_right([v[:3] for v in vs], (t, float("inf"), float("inf"))) - 1
        if i < 0:
            continue
        _, mp, mo, name, mt, data = vs[i]
        sha = sha256_hex(data)
        if sha not in models:
            models[sha] = load_model(mt, data)
        s = score_matrix(models[sha], np.array([feats], dtype=np.float64))[0][0]
        out[key] = (mp, mo, name, None if np.isnan(s) else float(s))
    return out, recs
