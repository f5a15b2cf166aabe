"""The distance between live and training values, against plain cumulative shares."""

import math

import numpy as np

from decanter.plans import landing, service
from decanter.plans.skew import FEATURES, distances, training_serving_skew


def plainly(live, training):
    out = {}
    for feature in FEATURES:
        taught = np.sort([r[feature] for r in training if r[feature] is not None and math.isfinite(r[feature])])
        groups = {}
        for r in live:
            if math.isfinite(r[feature]):
                groups.setdefault(r["data_type"], []).append(r[feature])
        for key, own in groups.items():
            if len(taught):
                own = np.sort(own)
                points = np.concatenate([own, taught])
                gaps = np.searchsorted(own, points, "right") / len(own) - np.searchsorted(taught, points, "right") / len(taught)
                out[key, feature] = (len(own), len(taught), round(float(np.abs(gaps).max()), 12))
    return out


def test_matches_plain_shares(spark, small, odd):
    for tables in (small, odd):
        got = {(r["data_type"], r["feature"]): (r["live"], r["training"], round(r["distance"], 12))
               for r in training_serving_skew(spark, tables).collect()}
        live, lines = service.records(spark, tables), landing.read_records_csv(spark, tables)
        assert got == plainly(live.collect(), lines.collect()) and got
        assert distances(live, lines.limit(0)).count() == 0
