import hashlib
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from decanter.llm.merkle import document_manifest, leaf, manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root, and each leaf's siblings level by level."""
    level, members = list(leaves), [[i] for i in range(len(leaves))]
    proofs = [[] for _ in leaves]
    while len(level) > 1:
        above, merged = [], []
        for at in range(0, len(level), 16):
            run = level[at:at + 16]
            for i, own in enumerate(members[at:at + 16]):
                for one in own:
                    proofs[one].append((run[:i], run[i + 1:]))
            above.append(sha(*run))
            merged.append(sum(members[at:at + 16], []))
        level, members = above, merged
    return level[0], proofs


def plain_leaf(row):
    return sha(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in row])


def plain_manifest(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        own = sorted(groups[name], key=lambda row: (row[0] is not None, row[0] or 0, plain_leaf(row)))
        trees[name] = own, *plain_tree([plain_leaf(row) for row in own])
    if not rows:
        return Counter()
    root, upper = plain_tree([trees[name][1] for name in names])
    out = Counter()
    for name, above in zip(names, upper):
        own, subroot, proofs = trees[name]
        for row, proof in zip(own, proofs):
            path = proof + above
            tried = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None
            text = "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4]) if tried else row[4]
            fold = plain_leaf((*row[:4], text))
            for before, after in path:
                fold = sha(*before, fold, *after)
            out[(row[0], plain_leaf(row), subroot, root, sha(*[x for b, a in path for x in (*b, *a)]), fold,
                 fold == root)] += 1
    return out


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, `row` string, digest string"


def check(spark, tmp_path, rows):
    spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = document_manifest(spark, str(tmp_path))
    assert Counter(map(tuple, got.collect())) == plain_manifest(rows)


def test_manifest_equals_a_plain_tree(spark, tmp_path):
    sizes = {None: 1, "": 2, "one": 1, "sixteen": 16, "seventeen": 17, "é": 256, "more": 257, "hot": 4500, "z": 300}
    rows = [(i * 7 + k, source, "en" if i % 3 else None, i, f"Text {i % 50}" if i % 11 else None)
            for k, (source, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(5, "twice", None, None, "A")] * 20 + [(5, "twice", None, None, "B"), (None, "twice", "", 0, "")]
    rows += [(900_000 + i, f"small {i}", "en", 1, "Xy") for i in range(290)]
    check(spark, tmp_path, rows)


def test_one_row_is_the_root(spark, tmp_path):
    check(spark, tmp_path, [(1, "a", "en", 4, "Text")])


def test_no_rows(spark, tmp_path):
    check(spark, tmp_path, [])


def test_the_odd_tables(spark, odd):
    fields = "doc_id source lang n_chars text".split()
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select(*fields).collect()]
    assert Counter(map(tuple, document_manifest(spark, odd).collect())) == plain_manifest(rows)


def test_fields_do_not_run_into_each_other(spark):
    rows = spark.createDataFrame([("a", "1:b"), ("a1", "b"), (None, "a"), ("-", "a"), ("", "a")], "x string, y string")
    digests = [r[0] for r in rows.select(leaf([F.col("x"), F.col("y")])).collect()]
    assert len(set(digests)) == 5
    assert manifest(rows, F.col("x"), F.col("y"), leaf([F.col("y")])).select("root").distinct().count() == 1
