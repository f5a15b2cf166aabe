"""Report queries recomputed in pandas from the base tables they summarise."""

import math

import numpy as np
import pytest

from decanter.plans import queries, reports, service

FEATURES = ["fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
            "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol"]


def _pdf(df):
    return df.toPandas()


@pytest.fixture(scope="module")
def scored(spark, small):
    return _pdf(service.score_asof(spark, small))


@pytest.fixture(scope="module")
def recs(spark, small):
    return _pdf(queries.decode_records(spark, small))


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return abs(a - b) <= 1e-9 * max(1.0, abs(a))


def test_hourly_summary(spark, small, scored):
    got = _pdf(reports.score_summary_hourly(spark, small)).set_index(["data_type", "hour"]).sort_index()
    s = scored.assign(hour=scored["ts"].dt.floor("h"))
    want = s.groupby(["data_type", "hour"]).agg(
        scored_=("score", "size"), null_scores=("score", lambda x: int(x.isna().sum())),
        mean_score=("score", "mean"), min_score=("score", "min"), max_score=("score", "max"),
        models=("model_offset", lambda x: len(set(zip(s.loc[x.index, "model_partition"], x)))))
    assert len(got) == len(want)
    for key, row in want.iterrows():
        g = got.loc[key]
        assert g["scored"] == row["scored_"] and g["null_scores"] == row["null_scores"] and g["models"] == row["models"]
        for c in ("mean_score", "min_score", "max_score"):
            assert _close(row[c], g[c])


def test_scores_per_version(spark, small, scored):
    got = _pdf(reports.scores_per_version(spark, small)).set_index(["partition", "offset"])
    per = scored.groupby(["model_partition", "model_offset"])
    for (p, o), grp in per:
        g = got.loc[(p, o)]
        assert g["records"] == len(grp) and g["null_scores"] == int(grp["score"].isna().sum())
        assert _close(grp["score"].mean(), g["mean_score"])
        assert g["first_ts"] == grp["ts"].min() and g["last_ts"] == grp["ts"].max()
    unused = set(got.index) - set(per.groups)
    assert all(got.loc[k]["records"] == 0 for k in unused)


def test_unscored_summary(spark, small, scored, recs):
    got = _pdf(reports.unscored_summary(spark, small)).set_index("data_type")
    counts = recs.groupby("data_type").size()
    scored_counts = scored.groupby("data_type").size()
    for key, n in counts.items():
        assert got.loc[key, "records"] == n
        assert got.loc[key, "unscored"] == n - scored_counts.get(key, 0)


def test_feature_profile(spark, small, recs):
    got = _pdf(reports.feature_profile(spark, small)).set_index(["data_type", "feature"])
    for key, grp in recs.groupby("data_type"):
        for f in FEATURES:
            v = grp[f].to_numpy(dtype=float)
            fin = v[np.isfinite(v)]
            g = got.loc[(key, f)]
            assert g["records"] == len(v) and g["zeros"] == int((v == 0).sum())
            assert g["non_finite"] == int((~np.isfinite(v)).sum())
            if len(fin):
                assert _close(fin.min(), g["min_value"]) and _close(fin.max(), g["max_value"])
                assert _close(fin.mean(), g["mean_value"])
            else:
                assert g["min_value"] is None or math.isnan(g["min_value"])


def test_score_quantiles_within_rank_bound(spark, small, scored):
    got = _pdf(reports.score_quantiles(spark, small))
    for (p, o), grp in scored.dropna(subset=["score"]).groupby(["model_partition", "model_offset"]):
        vals = np.sort(grp["score"].to_numpy())
        n = len(vals)
        for q in (0.5, 0.9, 0.99):
            v = got[(got["partition"] == p) & (got["offset"] == o) & (got["q"] == q)]["value"].iloc[0]
            ranks = np.nonzero(vals == v)[0] + 1
            assert len(ranks) and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_shadow_scores_agree_when_same_model(spark, small, scored):
    got = _pdf(service.shadow_scores(spark, small))
    assert len(got) == len(scored)
    same = got[got["same_model"]]
    assert ((same["asof_score"] == same["current_score"]) | same["asof_score"].isna()).all()
    merged = got.merge(scored, on=["partition", "offset"])
    assert ((merged["asof_score"] == merged["score"]) | merged["score"].isna()).all()


def test_bind_features_values(spark, small, recs):
    got = _pdf(service.bind_features(spark, small))
    merged = got.merge(recs, on=["partition", "offset"])
    for col in FEATURES:
        rows = merged[merged["column_name"] == col]
        a, b = rows["value"].to_numpy(dtype=float), rows[col].to_numpy(dtype=float)
        assert np.array_equal(a, b, equal_nan=True)


def test_probabilities_pick_the_score(spark, small):
    probs = _pdf(service.class_probabilities(spark, small))
    scores = _pdf(service.score_by_model(spark, small)).set_index(["partition", "offset"])
    for (p, o), grp in probs.dropna(subset=["probability"]).groupby(["partition", "offset"]):
        best = grp["probability"].max()
        assert float(scores.loc[(p, o), "score"]) in {float(x) for x in grp[grp["probability"] == best]["label"]}


def test_key_mismatch(spark, small):
    import pyarrow.parquet as pq
    from decanter.functions.wire import WireError, decode_record
    want = set()
    for r in pq.read_table(f"{small}/record_messages.parquet").to_pylist():
        try:
            dt, _ = decode_record(r["value"]) if r["value"] is not None else (None, None)
        except WireError:
            continue
        if dt is not None and r["key"] is not None and r["key"] != dt.encode():
            want.add((r["partition"], r["offset"]))
    got = {(r["partition"], r["offset"]) for r in reports.key_mismatch_messages(spark, small).collect()}
    assert got == want


def test_score_drift_daily(spark, small, scored):
    got = _pdf(reports.score_drift_daily(spark, small)).set_index(["data_type", "day"]).sort_index()
    s = scored.assign(day=scored["ts"].dt.floor("D"))
    daily = s.groupby(["data_type", "day"])["score"].agg(["size", "mean"])
    assert len(got) == len(daily)
    for key, row in daily.iterrows():
        assert got.loc[key, "scored"] == row["size"] and _close(row["mean"], got.loc[key, "mean_score"])
    for dt_key, grp in daily.groupby(level=0):
        means = grp["mean"].to_numpy()
        shifts = got.loc[dt_key]["mean_shift"].to_numpy()
        assert math.isnan(shifts[0])
        assert np.allclose(shifts[1:], np.diff(means), equal_nan=True)


def _current_scores(folder, formats=None, only_formats=False):
    """Plain-Python scores of each decoded record by its key's current model."""
    import pyarrow.parquet as pq

    from decanter.functions.models import admit, load_model, score_matrix
    from decanter.functions.wire import WireError, decode_model
    from replay import decoded_records

    current = {}
    seen = set()
    for r in pq.read_table(f"{folder}/model_messages.parquet").to_pylist():
        key = (r["partition"], r["offset"])
        if key in seen or r["value"] is None:
            continue
        seen.add(key)
        try:
            _, _, dt, mt, data, _ = decode_model(r["value"])
        except WireError:
            continue
        if admit(mt, data, formats)[0] != "ok":
            continue
        rank = (r["timestamp"], r["partition"], r["offset"])
        if dt not in current or rank > current[dt][0]:
            current[dt] = (rank, mt, data)
    want = {}
    models = {}
    for key, (dt, _, feats) in decoded_records(f"{folder}/record_messages.parquet").items():
        if dt not in current or (only_formats and current[dt][1] not in formats):
            continue
        rank, mt, data = current[dt]
        if rank not in models:
            models[rank] = load_model(mt, data, formats)
        s = score_matrix(models[rank], np.array([feats]))[0][0]
        want[key] = (rank[2], None if np.isnan(s) else round(float(s), 9))
    return want


def _got(df):
    return {(r["partition"], r["offset"]): (r["model_offset"], None if r["score"] is None else round(r["score"], 9))
            for r in df.collect()}


def test_score_custom_against_plain_python(spark, small):
    from decanter.functions.custom import EXAMPLE_FORMATS
    want = _current_scores(small, EXAMPLE_FORMATS, only_formats=True)
    got = _got(service.score_custom(spark, small))
    assert got == want and len(got) > 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_score_by_model_against_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    got = _got(service.score_by_model(spark, folder))
    assert got == _current_scores(folder)


def test_evaluate_models_metrics(spark, small):
    lines = service.score_lines(service.record_lines(spark, small), service.validated(spark, small)).toPandas()
    lines = lines[lines["quality"].notna()]
    got = service.evaluate_models(spark, small).collect()
    assert len(got) == 1
    row = got[0]
    scored = lines[lines["score"].notna()]
    err = scored["score"] - scored["quality"]
    assert row["n"] == len(scored)
    assert _close(float(np.sqrt((err ** 2).mean())), row["rmse"])
    assert _close(float(err.abs().mean()), row["mae"])
    assert _close(float((scored["score"] == scored["quality"]).mean()), row["exact_share"])
