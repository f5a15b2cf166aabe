"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that agree in all but RADIUS bits agree in one whole stretch of bits out
of RADIUS + 1 or more.  Candidates are grouped by such stretches, as wide as it takes
to keep groups near GROUP, and compared bit-sliced: bit planes are stored vertically,
64 fingerprints to a machine word, distances grow in carry-save counters of whole
words, and words whose lanes are all beyond the radius are abandoned.  A group returns
links that hold its components together, never all pairs.

Defined results: a null or empty text has fingerprint 0 and links like any other; rows
without an id take part but can't name a component, which is null if no member has an
id; rows that repeat a document give a result each; other columns play no part, and
`drop_near_duplicates` keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.llm.shared import digest, durable, packed, table

SHINGLE, RADIUS, BITS = 3, 3, 64
#: Fingerprints compared with each other in one task's step.
GROUP = 2048


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The majority of each bit over the hashes of all runs of shingle words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(run, 42) for run in map(b" ".join, runs)], "<u8")
    counts = np.zeros(BITS, "int64")
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at : at + 65536].view("u1").reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype="int64")
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, identity: str, text: str, shingle: int = SHINGLE) -> DataFrame:
    """Rows (key, digest, print): the fingerprint as a signed long."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(x or "", shingle) for x in batch.pop("text")], "uint64")
            yield batch.assign(print=prints.view("int64"))

    rows = docs.select(docs[identity].alias("key"), digest(docs, identity, text).alias("digest"),
                       docs[text].alias("text"))
    return rows.mapInPandas(run, f"key {dict(rows.dtypes)['key']}, digest long, print long")


def near_pairs(left: np.ndarray, right: np.ndarray, radius: int = RADIUS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of uint64 fingerprints with at most radius differing bits, in portions."""
    bits = np.unpackbits(right.astype("<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little")
    bits = np.pad(bits, ((0, -len(right) % 64), (0, 0)))
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")  # one row for each bit
    words, size = planes.shape[1], radius.bit_length()
    for at in range(0, len(left), 512):
        some = left[at : at + 512].astype("u8")
        row, word = (x.ravel() for x in np.indices((len(some), words)))
        # Counters start so high that passing the radius overflows them.
        start = (1 << size) - 1 - radius
        counter = [np.full(len(row), -(start >> b & 1), "int64").view("u8") for b in range(size)]
        over = np.zeros(len(row), "u8")
        for bit in range(BITS):
            carry = planes[bit][word] ^ (-((some >> np.uint64(bit)) & np.uint64(1)).astype("int64")).view("u8")[row]
            for b in range(size):
                counter[b], carry = counter[b] ^ carry, counter[b] & carry
            over |= carry
            if bit % 8 == 7:
                alive = over != np.uint64(2**64 - 1)
                row, word, over = row[alive], word[alive], over[alive]
                counter = [c[alive] for c in counter]
                if not len(row):
                    break
        lanes = np.unpackbits((~over).astype("<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little")
        cell, lane = np.nonzero(lanes)
        other = word[cell] * 64 + lane
        real = other < len(right)
        yield row[cell][real] + at, other[real]


def local_roots(size: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of size nodes, the smallest node it is connected to."""
    root = np.arange(size)
    while True:
        before = root.copy()
        for a, b in pairs:
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
        if (root == before).all():
            return root


def links(prints: DataFrame, radius: int = RADIUS, group: int = GROUP) -> DataFrame:
    """Rows (a, b), a > b, that connect all fingerprints within radius of each other.

    prints has one column, print, of distinct fingerprints.
    """
    count = prints.count()
    # A stretch is made of all but radius of the parts; more parts give more of its bits.
    wanted = max(0, count // group).bit_length()
    parts = next((p for p in range(radius + 1, 2 * radius + 4) if BITS * (p - radius) // p >= wanted + 2), 2 * radius + 4)
    edges = [BITS * i // parts for i in range(parts + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(parts), parts - radius)):
        key, left = F.lit(number).cast("long"), wanted
        for i, part in enumerate(chosen):
            width = min(edges[part + 1] - edges[part], -(-left // (len(chosen) - i)))
            left -= width
            bits = F.shiftrightunsigned("print", edges[part]).bitwiseAND(F.lit((1 << width) - 1))
            key = F.shiftleft(key, width).bitwiseOR(bits)
        keys.append(F.struct(F.lit(number).alias("table"), key.alias("stretch")))
    each = prints.select("print", F.explode(F.array(*keys)).alias("key")).select("print", "key.*")
    # Crowded groups are cut into blocks, and every two blocks meet.
    crowded = durable(each.groupBy("table", "stretch").count().where(F.col("count") > 2 * group))
    each = each.join(crowded, ["table", "stretch"], "left")
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / group).cast("int")
    each = each.select("table", "stretch", "print", blocks.alias("blocks"))
    each = each.withColumn("block", F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int"))
    each = each.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    each = each.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        signed = np.sort(rows["print"].to_numpy())
        values, is_left = signed.view("uint64"), np.ones(len(signed), bool)
        if rows["low"].iat[0] != rows["high"].iat[0]:
            lefts = np.sort(rows.loc[rows["block"] == rows["low"], "print"].to_numpy())
            is_left = np.isin(signed, lefts, assume_unique=True)
        left = np.flatnonzero(is_left)
        right = left if is_left.all() else np.flatnonzero(~is_left)
        pairs = [(left[a], right[b]) for a, b in near_pairs(values[left], values[right], radius)]
        root = local_roots(len(values), pairs)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": signed[linked], "b": signed[root[linked]]})

    found = each.groupBy("table", "stretch", "low", "high").applyInPandas(compare, "a long, b long")
    return found.distinct()


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of edges (a, b), a > b: the smallest node it is connected to.

    Alternates two steps until nothing moves: hang all larger neighbours of a node on its
    smallest neighbour, then all smaller ones.
    """
    edges, before = durable(edges), None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        low = durable(both.groupBy("node").agg(F.min("other").alias("low")))
        low = low.withColumn("low", F.least("node", "low"))
        large = durable(both.where("other > node").join(low, "node").select(
            F.col("other").alias("a"), F.col("low").alias("b")).distinct())
        low = durable(large.groupBy("a").agg(F.min("b").alias("low")))
        small = large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = durable(small.union(low).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def groups(docs: DataFrame, identity: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
           radius: int = RADIUS, group: int = GROUP) -> DataFrame:
    """Rows (key, digest, print, component): component is the smallest id in the document's group."""
    prints = durable(fingerprints(docs, identity, text, shingle))
    distinct = durable(prints.groupBy("print").agg(F.min("key").alias("least")))
    roots = components(links(distinct.select("print"), radius, group))
    placed = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root"))
    placed = durable(placed)
    smallest = durable(placed.groupBy("root").agg(F.min("least").alias("component")))
    named = durable(placed.join(smallest, "root").select("print", "component"))
    return prints.join(named, "print").select("key", "digest", "print", "component")


def drop_near_duplicates(docs: DataFrame, identity: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns.

    Of rows that share that id one stays; rows without an id stay only in groups without any.
    """
    found = groups(docs, identity, text, **options)
    first = found.where(F.col("key").eqNullSafe(F.col("component")))
    # Groups without any id are told apart by fingerprint, all others by their component.
    chosen = first.groupBy("component", F.when(F.col("component").isNull(), F.col("print")).alias("print")).agg(
        F.min("digest").alias("digest")).select(F.col("component").alias("key"), "digest").distinct()
    rows = packed(docs, identity, text)
    kept = rows.join(chosen, (rows["digest"] == chosen["digest"]) & rows["key"].eqNullSafe(chosen["key"]), "left_semi")
    repeated = kept.groupBy("key", "digest").agg(F.count("*").alias("copies")).where("copies > 1")
    return kept.select("row.*") if repeated.isEmpty() else kept.dropDuplicates(["key", "digest"]).select("row.*")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and group of every document of a tables folder."""
    found = groups(table(spark, tables, "documents"))
    return found.select(F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
