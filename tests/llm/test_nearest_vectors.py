import numpy as np
from pyspark.sql import functions as F

from decanter.llm.nearest_vectors import nearest


def exactly(vectors, queries, count=10):
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()))
    out = {}
    for q in queries:
        away = np.sqrt(((matrix - vectors[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, away)) if ids[i] != q][:count]
        out[q] = [(int(ids[i]), float(away[i])) for i in order]
    return out


def by_query(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(out[r.query_id]) == r.rank
    return out


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in vectors],
                                 "vec_id long, embedding array<float>, leaf string")


def test_recall_and_distances(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16))
    matrix = (centres[rng.integers(0, 20, 4000)] + rng.normal(size=(4000, 16))).astype("f4").astype("f8")
    matrix[1000:2200] = matrix[1000]  # a third of all vectors are equal
    vectors = dict(enumerate(matrix))
    rows = table(spark, vectors.items())
    got, want = by_query(nearest(rows, rows.vec_id % 40 == 0, sample=2000)), exactly(vectors, range(0, 4000, 40))
    assert got.keys() == want.keys() and all(len(x) == 10 for x in got.values())
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.95 * 1000


def test_odd_vectors(spark):
    good = {1: [1, 0], 2: [0, 1], 3: [1, 1], 100: [1, 0.5], 200: [1, 0.5]}
    odd = [(300, None), (4, [0, 0]), (5, [1, None]), (6, [float("nan"), 1]), (400, [float("inf"), 1]), (7, []), (8, [1, 2, 3])]
    rows = table(spark, [*good.items(), *odd])
    assert by_query(nearest(rows, rows.vec_id % 100 == 0)) == exactly({k: np.array(v, "f8") for k, v in good.items()}, [100, 200])
    assert nearest(rows.where("vec_id = 100"), F.lit(True)).count() == 0
    assert nearest(rows, F.lit(False)).count() == 0
    assert nearest(rows.limit(0), F.lit(True)).count() == 0
