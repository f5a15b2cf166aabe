import random

from decanter.llm.toxicity import document_toxicity, drop_toxic, score


def rows_and_labels(spark, n=400):
    """Ordinary invented words; every fourth text has two of some rude ones, invented too."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "tu", "re", "san"]) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(5, 200))]
        if i % 4 == 0:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(["zorg", "vex"]) + rng.choice(["", "ka", "lo", "tu"]))
        rows.append((i, " ".join(words)))
    labels = [(i, int(i % 4 == 0), "x") for i in range(n // 2)] + [(0, 1, "x"), (None, 1, "x"), (99_999, 1, "x"), (3, None, "x")]
    return rows, spark.createDataFrame(labels, "doc_id long, toxic int, text string")


def test_unlabelled_documents_are_told_apart(spark, documents):
    rows, labels = rows_and_labels(spark)
    odd = [(1000, None), (1001, ""), (1002, "12 34"), (1003, "kalomi " * 50_000), (1004, "漢字"), (1001, ""), (None, "zorg vexlo zorg")]
    got = [(r.key, r.score) for r in score(documents(rows + odd), labels).collect()]
    assert len(got) == len(rows) + len(odd) and all(0 <= s <= 1 for _, s in got)
    unseen = {k: s for k, s in got if k is not None and 200 <= k < 400}
    assert sum((s >= 0.7) == (k % 4 == 0) for k, s in unseen.items()) >= 196
    assert all(s < 0.7 for k, s in got if k is not None and k >= 1000)


def test_toxic_documents_go(spark, documents):
    rows, labels = rows_and_labels(spark)
    kept = drop_toxic(documents(rows), labels)
    assert kept.columns == documents(rows).columns
    ids = {r.doc_id for r in kept.collect()}
    assert len(ids & {i for i, _ in rows if i % 4}) == 300 and len(ids) <= 304


def test_without_labels_or_documents(spark, documents):
    rows, labels = rows_and_labels(spark, 8)
    assert {r.score for r in score(documents(rows), labels.limit(0)).collect()} == {0.0}
    assert score(documents([]), labels).count() == 0


def test_held_out_accuracy_on_the_tables(spark, tables):
    found = document_toxicity(spark, f"{tables}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{tables}/sf0.1/labels.parquet")
    pairs = [(r.predicted, r.toxic) for r in found.join(labels, "doc_id").collect()]
    right = pairs.count((1, 1))
    assert right / sum(p for p, _ in pairs) > 0.9 and right / sum(t for _, t in pairs) > 0.8
