import zlib
from collections import Counter, defaultdict

from decanter.llm.sharding import shards, slots


def check(docs, rows, count, slack):
    texts = Counter((doc, len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for doc, text in docs)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == texts
    taken, sizes = defaultdict(list), Counter()
    for r in rows:
        taken[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(own) == list(range(len(own))) for own in taken.values())
    mean = sum(sizes.values()) / count
    assert all(abs(sizes[i] - mean) <= slack for i in range(count))


def test_shards_are_nearly_equal_and_copies_stay_together(documents, corpus):
    rows = [(i, f"text {i % 701} " * (i % 13)) for i in range(3000)] + [(5000, None), (5001, ""), (None, "x"), (7, "y"), (7, "y")]
    for docs, table in ((rows, documents(rows)), corpus):
        largest = max(len((t or "").encode()) for _, t in docs)
        got = slots(table).collect()
        check(docs, got, 16, 2 * largest + 2)
    homes = defaultdict(set)
    for r in slots(documents(rows)).collect():
        homes[r.text_crc32, r.size].add(r.shard)
    assert sum(len(own) > 1 for own in homes.values()) <= 15


def test_one_text_in_most_rows_is_cut(documents):
    rows = [(i, "the same text") for i in range(2000)] + [(i, str(i)) for i in range(2000, 2500)]
    check(rows, slots(documents(rows)).collect(), 16, 60)


def test_rows_keep_their_columns(documents):
    rows = [(i, str(i)) for i in range(50)]
    got = shards(documents(rows), 4).select("row.*", "shard")
    assert got.columns == documents(rows).columns + ["shard"] and got.count() == 50
    assert slots(documents([])).count() == 0
