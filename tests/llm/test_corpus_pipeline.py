import json
import random

from tokenizers import Tokenizer

import corpus_pipeline
from decanter.llm.packing import END, word_tokenizer


def test_the_last_stage_holds_the_ids_of_every_text_that_is_left(spark, tmp_path):
    """Made-up documents: null, empty and repeated rows, near copies, a shared passage and a benchmark item."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abdegilmnorstuvy", k=rng.randint(2, 8))) for _ in range(3000)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    passage, item = text(80), text(30)
    rows = [(i, text(rng.randint(5, 400))) for i in range(200)]
    rows += [(200, None), (201, ""), (202, "yes"), (203, "yes"), (7, rows[7][1]), (7, rows[7][1]), (204, rows[9][1] + " more")]
    rows += [(210 + i, f"{text(60)} {passage} {text(60)}") for i in range(2)] + [(220, f"{text(50)} {item} {text(50)}")]
    docs = [(i, t, "en" if i % 2 else None, "s", None if t is None else len(t)) for i, t in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", item), ("q2", None)], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    labels = [(i, 1, int(i % 10 == 0)) for i in range(0, 150)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    left = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = left
        stage(spark, left, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        left = spark.read.parquet(f"{tmp_path}/{number}")
    texts = {r.doc_id: r.text for r in before.collect()}
    assert before.columns == ["doc_id", "text", "lang", "source", "n_chars"] and len(texts) == before.count()
    assert 220 not in texts and not {200, 201} <= set(texts)
    assert sum(passage[100:300] in (t or "") for t in texts.values()) <= 1

    tokenizer = Tokenizer.from_str(json.dumps(json.loads(word_tokenizer())))
    pieces = {}
    for r in left.collect():
        pieces.setdefault(r.doc_id, []).append((r.start, r.ids))
    ids = {doc: [i for _, part in sorted(own) for i in part] for doc, own in pieces.items()}
    assert ids == {doc: [*tokenizer.encode(t or "", add_special_tokens=False).ids, END] for doc, t in texts.items()}


def test_no_documents(spark, small, tmp_path):
    spark.read.parquet(f"{small}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
