import random
import re
from collections import Counter
from itertools import permutations

from decanter.llm import filter_audit
from decanter.llm.filter_audit import Trie, document_filters, duplicates, range_starts

COLUMNS = ("part filter_order step kept removed redundant unique_fails good_lost toxic_lost shapley").split()


def plain_failures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return ("A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
            + "C" * (100 * len(re.findall("[A-Z]", text)) > 3 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text)))


def plain_audit(docs, labels):
    """Apply every order of the filters to the documents of each language, one after the other."""
    least = {}
    for doc, text, _ in docs:
        least[text or ""] = min(doc, least.get(text or "", doc))
    good = {doc for doc, quality, _ in labels if quality == 1}
    toxic = {doc for doc, _, label in labels if label == 1}
    failing = Counter((lang or "", plain_failures(text or "") + "E" * (doc > least[text or ""]), doc in good, doc in toxic)
                      for doc, text, lang in docs)
    out, share = {}, Counter()
    for part in {key[0] for key in failing}:
        for order in map("".join, permutations("ABCDE")):
            left = {key: n for key, n in failing.items() if key[0] == part}
            for step, own in enumerate(order, 1):
                gone = {key: n for key, n in left.items() if own in key[1]}
                every = {key: n for key, n in failing.items() if key[0] == part and own in key[1]}
                left = {key: n for key, n in left.items() if key not in gone}
                removed = sum(gone.values())
                share[part, own] += removed
                out[part, order, step] = [
                    sum(left.values()), removed, sum(every.values()) - removed,
                    sum(n for key, n in every.items() if key[1] == own),
                    sum(n for key, n in gone.items() if key[2]), sum(n for key, n in gone.items() if key[3])]
    return {(*key, *row, share[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def check(spark, tables):
    docs = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = [tuple(r) for r in spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    got = [tuple(r) for r in document_filters(spark, tables).select(*COLUMNS).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_audit(docs, labels)


def test_audit_equals_applying_every_order(spark, small, odd):
    check(spark, small)
    check(spark, odd)


def test_small_texts(spark, tmp_path):
    texts = [None, "", " ", "a b", "a b ", "A b", "w " * 250, " ".join(map(str, range(300))), "x # y", "é" * 40 + "A",
             "one word", "a\x0bb", "long " * 30_000, "long " * 30_000 + "end"]
    docs = [(i, texts[i % len(texts)], ["en", None, "", "de"][i % 4], "x") for i in range(300)] + [(3, "a b", "en", "x")] * 2
    labels = [(i, i % 2, None if i % 5 else 1) for i in range(0, 300, 3)] + [(0, 1, 1)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, `range` string").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    check(spark, str(tmp_path))


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert document_filters(spark, str(tmp_path)).count() == 0


def test_trie_holds_the_smallest_id_of_each_text():
    rng = random.Random(5)
    texts = [("ab" * rng.randrange(6) + rng.choice(["", "a", "b", "é"]) * rng.randrange(4)).encode() for _ in range(3000)]
    trie, least = Trie(), {}
    ends = []
    for text in texts:
        key = rng.randrange(10_000)
        least[text] = min(key, least.get(text, key))
        ends.append(trie.insert(text, key))
    assert [end[2] for end in ends] == [least[text] for text in texts]


def test_ranges_split_texts_that_begin_alike(spark, monkeypatch):
    start = "the same beginning " * 200
    rows = [(i, start + str(i) if i % 2 else f"{i} other", 1) for i in range(4000)]
    docs = spark.createDataFrame(rows, "id long, text string, row int")
    starts = range_starts(docs.select("text"), 8)
    edges = [*starts, "\U0010ffff"]
    sizes = Counter(sum(text >= edge for edge in edges) for _, text, _ in rows)
    assert max(sizes.values()) < 1000
    # Tries that are emptied often send more texts, and decide the same.
    monkeypatch.setattr(filter_audit, "RANGE_BYTES", 10_000)
    copies = docs.unionByName(docs.selectExpr("id + 10000 as id", "text", "row"))
    found = duplicates(copies, 8).selectExpr("id", "mask >= 16 as copy").collect()
    assert len(found) == 8000 and all(r.copy == (r.id >= 10_000) for r in found)
