"""How quality filters act together: what each removes in every order, and what it would remove alone.

A document's failures are a mask with one bit for each filter, so all orders follow from
how many documents have which mask.  Four filters look at one text.  The fifth removes a
text that a smaller id has too, and needs the whole table:

Radix tries hold whole texts along paths of shared stretches, and at a text's end the
smallest id that has it.  Each task first puts the texts that it reads into such a trie.
A row with a larger id than the trie's is a duplicate at once, and goes on without its
text; so of any group of copies, however large, a task sends one text.  These are dealt
by ranges of text, and each range is put into a trie that decides the rest.

The ranges begin at prefixes as long as it takes to split a sample of the texts evenly:
short ones as a rule, longer where many texts begin alike.

Defined results: a null text is an empty one; a null id is larger than all others; rows
with the same id and text are no duplicates of each other; a document is good or toxic if
any of its labels says so; an empty table has no parts; other columns play no part.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.llm.shared import table

FILTERS = "ABCDE"
SHORT, COMMON, CAPITALS, MARKUP, DUPLICATE = (1 << i for i in range(5))
MIN_WORDS = 200
#: Percent of words that must be distinct; percent of characters that may be capitals.
MIN_DISTINCT, MAX_CAPITALS = 50, 3
UPPER = bytes(range(65, 91))
MARKS = b"#$%&*|"
#: Bytes of text in a range, and in a trie that a task fills while it reads.
RANGE_BYTES = 32 << 20
#: Sampled texts for each range, and the length at which prefixes start.
SAMPLED, PREFIX = 30, 16
#: What a held row takes besides its text.
ROW_BYTES = 200
LAST = 2**63 - 1


class Trie:
    """A compressed trie of byte strings with the smallest id at each terminal.

    A node is [stretch, children by first byte, smallest id or None].
    """

    def __init__(self) -> None:
        self.top = [b"", {}, None]

    def insert(self, text: bytes, identity: int) -> list:
        """Add a text; its terminal."""
        node, at = self.top, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = [text[at:], {}, None]
                node[1][text[at]] = child
                node, at = child, len(text)
            elif text.startswith(child[0], at):
                node, at = child, at + len(child[0])
            else:
                shared = _shared(child[0], text, at)
                upper = [child[0][:shared], {child[0][shared]: child}, None]
                child[0] = child[0][shared:]
                node[1][text[at]] = upper
                node, at = upper, at + shared
        if node[2] is None or identity < node[2]:
            node[2] = identity
        return node


def _shared(stretch: bytes, text: bytes, at: int) -> int:
    """How many bytes stretch shares with text from at; halves the doubt with each comparison."""
    low, high = 0, min(len(stretch), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(stretch[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


def failures(text: bytes) -> int:
    """The mask of the filters that look at one text."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, UPPER))
    return (SHORT * (len(words) < MIN_WORDS)
            | COMMON * (100 * len(set(words)) < MIN_DISTINCT * len(words))
            | CAPITALS * (100 * capitals > MAX_CAPITALS * len(text.decode(errors="replace")))
            | MARKUP * (len(text.translate(None, MARKS)) < len(text)))


def range_starts(texts: DataFrame, ranges: int) -> list[str]:
    """Prefixes that split the column text into about equal ranges; at most ranges - 1 of them.

    A range begins at a sampled text, cut where it is still larger than the sampled text before it.
    Only groups of sampled texts that share a prefix of some length are looked at with a longer one.
    """
    rows = texts.count()
    wanted = SAMPLED * ranges
    sample = texts.sample(min(1.0, wanted / max(1, rows)), seed=7).cache()
    try:
        length, starts, heavy = PREFIX, [], None
        while True:
            prefix = F.substring("text", 1, length)
            inside = sample if heavy is None else sample.where(
                F.substring("text", 1, length // 8).isin(heavy) & (F.length("text") > length // 8))
            found = inside.groupBy(prefix.alias("prefix")).count().collect()  # at most a row for each sampled text
            starts += [(row["prefix"], row["count"]) for row in found if row["count"] < SAMPLED]
            heavy = [row["prefix"] for row in found if row["count"] >= SAMPLED]
            starts += [(prefix, 1) for prefix in heavy]
            if not heavy:
                break
            length *= 8
    finally:
        sample.unpersist()
    starts.sort(key=lambda pair: pair[0].encode())
    total, seen, out = sum(n for _, n in starts), 0, []
    for prefix, n in starts:
        if seen * ranges >= (len(out) + 1) * total:
            out.append(prefix)
        seen += n
    return out


def duplicates(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """docs (id, text, and row, anything) as (id, row, mask): which filters each document fails."""
    spark, docs = docs.sparkSession, docs.withColumn("text", F.coalesce("text", F.lit("")))
    if ranges is None:
        size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
        ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE_BYTES))
    starts = [start.encode() for start in range_starts(docs.select("text"), ranges)]
    kind = docs.schema["row"].dataType.simpleString()

    def batch(rows: list[tuple], like: pa.Schema, names: str) -> pa.RecordBatch:
        kinds = {"id": pa.int64(), "row": like.field("row").type, "mask": pa.int32(), "text": pa.binary(), "range": pa.int32()}
        columns = zip(*rows) if rows else [[]] * len(names.split())
        return pa.RecordBatch.from_arrays([pa.array(x, kinds[name]) for x, name in zip(columns, names.split())], names.split())

    def first_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Masks; a text goes on only with the smallest id that this task has seen it with."""
        held, size, trie, schema = [], 0, Trie(), None

        def decided() -> Iterator[pa.RecordBatch]:
            rows, size = [], 0
            for key, row, mask, text, terminal in held:
                copy = key > terminal[2]
                rows.append((key, row, mask | DUPLICATE * copy, None if copy else text,
                             hash(key) % ranges if copy else bisect_right(starts, text)))
                size += 0 if copy else len(text)
                if size > RANGE_BYTES // 8:
                    yield batch(rows, schema, "id row mask text range")
                    rows, size = [], 0
            yield batch(rows, schema, "id row mask text range")

        for part in batches:
            schema = part.schema
            for key, row, text in zip(part["id"].to_pylist(), part["row"].to_pylist(), part["text"]):
                text = text.as_py()
                held.append((key, row, failures(text), text, trie.insert(text, key)))
                size += len(text) + ROW_BYTES
                if size > RANGE_BYTES:
                    yield from decided()
                    held, size, trie = [], 0, Trie()
        if held:
            yield from decided()

    def range_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rest of the duplicates, once all texts of the range are in its trie."""
        held, trie, schema = [], Trie(), None
        for part in batches:
            schema = part.schema
            for key, row, mask, text in zip(*[part[name].to_pylist() for name in ("id", "row", "mask", "text")]):
                held.append((key, row, mask, None if text is None else trie.insert(text, key)))
        if held:
            yield batch([(key, row, mask | DUPLICATE * (terminal is not None and key > terminal[2]))
                         for key, row, mask, terminal in held], schema, "id row mask")

    read = docs.select(F.coalesce("id", F.lit(LAST)).alias("id"), "row",
                       F.col("text").cast("binary").alias("text"))
    dealt = read.mapInArrow(first_tries, f"id long, row {kind}, mask int, text binary, range int")
    return dealt.repartitionById(ranges, F.col("range")).drop("range").mapInArrow(
        range_tries, f"id long, row {kind}, mask int")


def interactions(masks: DataFrame) -> DataFrame:
    """What each filter does in every order, from (part, mask, good, toxic, n)."""
    orders = ["".join(order) for order in permutations(FILTERS)]
    bits = {name: 1 << i for i, name in enumerate(FILTERS)}
    steps = F.explode(F.array(*[F.struct(
        F.lit(order).alias("filter_order"), F.lit(i + 1).alias("step"), F.lit(bits[name]).alias("own"),
        F.lit(sum(bits[x] for x in order[:i])).alias("before")) for order in orders for i, name in enumerate(order)]))
    rows = masks.select("*", steps.alias("at")).select("*", "at.*")
    fails = F.col("mask").bitwiseAND(F.col("own")) > 0
    gone = F.col("mask").bitwiseAND(F.col("before")) > 0
    removed = fails & ~gone

    def total(condition: Column, n: Column = F.col("n")) -> Column:
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("long")

    # Of the filters that a document fails, each is the first in an equal share of all orders.
    share = F.col("n") * F.lit(len(orders)) / F.greatest(F.bit_count("mask"), F.lit(1))
    return rows.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(removed).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("mask") == F.col("own")).alias("unique_fails"), total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"), total(fails, share).alias("shapley"))


def document_filters(spark: SparkSession, tables: str) -> DataFrame:
    """The filters' interactions for the documents of a tables folder, a part for each language."""
    docs = table(spark, tables, "documents")
    labels = table(spark, tables, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    masks = duplicates(docs.select(F.col("doc_id").alias("id"), F.coalesce("lang", F.lit("")).alias("row"), "text"))
    labelled = masks.join(labels, masks["id"] == labels["doc_id"], "left")
    no = F.lit(False)
    return interactions(labelled.groupBy(
        F.col("row").alias("part"), "mask", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"),
    ).agg(F.count("*").alias("n")))
