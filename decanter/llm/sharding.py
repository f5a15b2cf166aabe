"""Deal documents into shards of nearly equal size.

Histogram sort: documents are ordered by (hash of the text, id).  A histogram
counts the exact bytes between candidate boundaries; only the intervals that hold
a splitter are counted again with finer boundaries, until each splitter is within
the tolerance.  Then the rows are exchanged once.  Equal texts are neighbours in
this order, so they share a shard unless a splitter has to cut a large group.

Defined results: a null text has no bytes and counts 1; null ids sort first;
repeated rows get a slot each; an empty table gives no rows; other columns are
carried by `shards` and never looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decanter.llm.shared import durable, table

SHARDS = 16
#: How far a splitter may be from its target, as a share of a shard's bytes.
TOLERANCE = 0.001
#: Bits by which each round refines a boundary; a histogram has at most 2**BITS rows for each splitter.
BITS = 11
#: Rows that one task numbers.
ROWS_PER_TASK = 200_000


def _digit(column: Column, level: int) -> Column:
    """BITS bits of a 64-bit key, the most significant first, in signed order."""
    shifted = F.shiftrightunsigned(column.bitwiseXOR(F.lit(-(2**63))), max(0, 64 - BITS * (level + 1)))
    return shifted.bitwiseAND(F.lit(2 ** min(BITS, 64 - BITS * level) - 1))


def splitters(sizes: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[tuple[int, ...]]:
    """shards - 1 boundaries of (place, id), each a prefix of digits below which its target lies.

    sizes has the columns place, id (long) and size.
    """
    levels = -(-64 // BITS)
    digits = [_digit(F.col(name), level) for name in ("place", "id") for level in range(levels)]
    total = sizes.agg(F.sum("size")).first()[0] or 0
    targets = [total * (i + 1) / shards for i in range(shards - 1)]
    # Per splitter: its prefix so far and the bytes below it.
    found: list[tuple[tuple[int, ...], int]] = [((), 0)] * (shards - 1)
    done: set[int] = set()
    for level in range(len(digits)):
        prefixes = sorted({found[i][0] for i in range(shards - 1) if i not in done})
        if not prefixes:
            break
        inside = F.lit(False)
        for prefix in prefixes:
            own = F.lit(True)
            for k, digit in enumerate(prefix):
                own = own & (digits[k] == digit)
            inside = inside | own
        keys = [digits[k].alias(f"d{k}") for k in range(level + 1)]
        # At most 2**BITS rows for each splitter.
        counted = sizes.where(inside).groupBy(*keys).agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
        for i in set(range(shards - 1)) - done:
            prefix, below = found[i]
            own = sorted((row[level], row["bytes"], row["rows"]) for row in counted if tuple(row[:level]) == prefix)
            for digit, size, rows in own:
                if below + size > targets[i]:
                    break
                below += size
            else:
                digit, size, rows = own[-1][0] + 1 if own else 0, 0, 0
            if rows <= 1 or size <= tolerance * total / shards:
                # The boundary goes to the nearer end of this small interval.
                nearer = digit + (targets[i] - below > size / 2)
                found[i] = (*prefix, nearer), below
                done.add(i)
            else:
                found[i] = (*prefix, digit), below
    return [prefix for prefix, _ in found]


def shard_number(splits: list[tuple[int, ...]]) -> Column:
    """The number of boundaries at or below a row's (place, id)."""
    levels = -(-64 // BITS)
    digits = [_digit(F.col(name), level) for name in ("place", "id") for level in range(levels)]
    number = F.lit(0)
    for prefix in splits:
        at_or_above = F.lit(True)
        for digit, value in reversed(list(zip(digits, prefix, strict=False))):
            at_or_above = (digit > value) | ((digit == value) & at_or_above)
        number = number + at_or_above.cast("int")
    return number


def _sizes(docs: DataFrame, identity: str, text: str) -> list[Column]:
    return [F.xxhash64(docs[text]).alias("place"), F.coalesce(docs[identity].cast("long"), F.lit(-(2**63))).alias("id"),
            (F.coalesce(F.octet_length(docs[text]), F.lit(0)) + F.lit(1)).cast("long").alias("size")]


def shards(docs: DataFrame, count: int = SHARDS, identity: str = "doc_id", text: str = "text",
           tolerance: float = TOLERANCE) -> DataFrame:
    """docs as rows (row, shard), exchanged once so that each shard's rows stand together.

    Write them with partitionBy("shard") to get a folder for each shard.
    """
    sizes = docs.select(*_sizes(docs, identity, text))
    number = shard_number(splitters(durable(sizes), count, tolerance))
    row = F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row")
    placed = docs.select(row, *_sizes(docs, identity, text))
    return placed.select("row", number.alias("shard")).repartition(F.col("shard"))


def slots(docs: DataFrame, count: int = SHARDS, identity: str = "doc_id", text: str = "text",
          tolerance: float = TOLERANCE) -> DataFrame:
    """Per document: its id, size, checksum, shard, and place in the shard, gapless from 0."""
    sizes = durable(docs.select(
        docs[identity].alias("key"), *_sizes(docs, identity, text),
        F.crc32(F.coalesce(docs[text], F.lit("")).cast("binary")).alias("text_crc32")))
    number = shard_number(splitters(sizes, count, tolerance))
    groups = max(1, -(-sizes.count() // (ROWS_PER_TASK * count)))
    dealt = sizes.withColumn("shard", number)
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("id", "place"), F.lit(groups)))
    # One row for each part of a shard; their running sum says where the part's slots begin.
    parts = dealt.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard", "part").orderBy("place", "id")
    ranked = dealt.withColumn("rank", F.row_number().over(inside) - 1)
    return ranked.join(offsets, ["shard", "part"]).select(
        F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("offset") + F.col("rank")).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard and slot of every document of a tables folder."""
    return slots(table(spark, tables, "documents"))
