import hashlib
import re

from decanter.llm.decontamination import drop_contaminated, remove_spans, report

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plainly(docs, items):
    """What report returns, by looking for every window everywhere."""
    windows = {}
    for item, text in items:
        own = words(text)
        if item is not None and own:
            for i in range(max(1, len(own) - 9)):
                windows.setdefault(tuple(own[i : i + 10]), set()).add(str(item))
    lengths, out = {len(w) for w in windows}, []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                if items_of := windows.get(tuple(own[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= items_of
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc, len(own), len(hit), len(found), digest, bool(hit)))
    return sorted(out, key=str)


ITEM = "What is the Smallest number that two, three and 17 all divide without rest"
ITEMS = [(1, ITEM), (12, ITEM), (2, "Zürich or Genève?"), (3, None), (4, "!!"), (None, "never found")]
DOCS = [(1, f"before it {ITEM.upper()} and after"), (2, ITEM[:40]), (3, "Zürich -- OR -- genève"), (4, None), (5, ""),
        (6, "zürich or genève " * 9000), (7, "never found"), (7, "never found"), (8, "zürich or"), (None, "zürich or genève")]


def benchmark(spark, items):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in items], "item_id long, text string, hash string, n int")


def test_report_matches_a_plain_search(spark, documents):
    for blocks in (500_000, 2):
        got = report(documents(DOCS), benchmark(spark, ITEMS), broadcast_windows=blocks).collect()
        assert sorted(map(tuple, got), key=str) == plainly(DOCS, ITEMS)


def test_report_on_the_tables(spark, corpus, small):
    items = spark.read.parquet(f"{small}/benchmark.parquet")
    want = plainly(corpus[0], [(r.item_id, r.text) for r in items.collect()])
    assert any(row[5] for row in want)
    assert sorted(map(tuple, report(corpus[1], items).collect()), key=str) == want


def test_documents_and_spans_go(spark, documents):
    docs, items = documents(DOCS), benchmark(spark, ITEMS)
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 7, 7, 8]
    texts = {r.doc_id: r.text for r in remove_spans(docs, items).collect()}
    assert texts[1] == "before it and after" and texts[3] == "" and texts[8] == "zürich or" and texts[4] is None


def test_empty_tables(spark, documents):
    assert report(documents([]), benchmark(spark, ITEMS)).count() == 0
    assert [r.contaminated for r in report(documents(DOCS[:3]), benchmark(spark, [])).collect()] == [False] * 3
