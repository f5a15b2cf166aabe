"""Find and remove passages of benchmark items in training documents.

The benchmark's windows of consecutive words form a hash table that every
executor gets; documents stream past it.  Benchmarks beyond BROADCAST_WINDOWS
are matched block by block, one pass over the documents for each block.

Defined results: a null text has no words; benchmark rows without an id or
without words are ignored; rows that repeat a document give a result each;
other columns of either table play no part, whatever their names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.llm.shared import LOWER, UPPER, digest, packed, same_document, table, with_text

#: Consecutive words that make a match.
WINDOW = 10
#: Windows in one broadcast hash table; with their words they take under 200 bytes each.
BROADCAST_WINDOWS = 500_000
#: What lies between words once A-Z are lower-case: ASCII other than digits and a-z.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A word of the original text and what follows it.
WORD_AND_REST = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"


def words(text: Column) -> Column:
    """The words of a text, A-Z in lower case."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), BETWEEN), "")


def windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct window of the items: hash, words, n (their number), items."""
    items = benchmark.select(F.col("item_id").alias("item"), words(F.col("text")).alias("all"))
    items = items.where(F.col("item").isNotNull() & (F.size("all") > 0))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    each = items.select("item", F.explode(F.transform(starts, lambda i: F.slice("all", i, window))).alias("found"))
    return each.groupBy("found").agg(F.sort_array(F.collect_set("item")).alias("items")).select(
        F.xxhash64("found").alias("hash"), "found", F.size("found").alias("n"), "items")


def _scan(texts: DataFrame, known: DataFrame, length: int, keep_all: bool) -> DataFrame:
    """Rows (key, digest, n_words, at, n, items) where a window occurs.

    With keep_all, a row with at = 0 stays for every document, hit or not.
    """
    starts = F.sequence(F.lit(1), F.col("n_words") - length + 1)
    hashed = texts.select("key", "digest", "words", "n_words", F.when(
        F.col("n_words") >= length,
        F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, length)))).alias("hashes"))
    each = hashed.select("key", "digest", "words", "n_words", F.posexplode_outer("hashes").alias("at", "hash"))
    found = each.join(F.broadcast(known), "hash", "left")
    hit = F.col("found") == F.slice("words", F.col("at") + 1, length)
    first = F.coalesce("at", F.lit(0)) == 0
    found = found.where((first | hit) if keep_all else hit)
    return found.select(
        "key", "digest", "n_words", F.when(first, 1).alias("first") if keep_all else F.lit(None).cast("int").alias("first"),
        F.when(hit, F.struct("at", "n")).alias("hit"), F.when(hit, F.col("items")).alias("items"))


def occurrences(docs: DataFrame, benchmark: DataFrame, identity: str = "doc_id", text: str = "text",
                window: int = WINDOW, broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """Per document: key, digest, n_words, copies (equal rows), covered (word positions), items."""
    known = windows(benchmark, window).persist()
    texts = docs.select(docs[identity].alias("key"), digest(docs, identity, text).alias("digest"),
                        words(F.coalesce(docs[text], F.lit(""))).alias("words"))
    texts = texts.withColumn("n_words", F.size("words"))
    # One row for each length of window: at most `window` rows.
    counts = {row["n"]: row["count"] for row in known.groupBy("n").count().collect()}
    scans = []
    for length in sorted({window, *counts}, reverse=True):
        own = known.where(F.col("n") == length)
        blocks = max(1, -(-counts.get(length, 0) // broadcast_windows))
        for block in range(blocks):
            part = own.where(F.pmod("hash", F.lit(blocks)) == block) if blocks > 1 else own
            scans.append(_scan(texts, part, length, keep_all=not scans))
    found = reduce(DataFrame.unionByName, scans)
    merged = found.groupBy("key", "digest").agg(
        F.max("n_words").alias("n_words"), F.count("first").alias("copies"),
        F.collect_set("hit").alias("hits"), F.collect_set("items").alias("items"))
    covered = F.array_distinct(F.flatten(F.transform(
        "hits", lambda h: F.sequence(h["at"], h["at"] + h["n"] - 1))))
    return merged.select("key", "digest", "n_words", "copies", covered.alias("covered"),
                         F.array_distinct(F.flatten("items")).alias("items"))


def report(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Per document: how many of its words lie in benchmark passages, and of which items."""
    found = occurrences(docs, benchmark, **options)
    names = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select(
        F.col("key").alias("doc_id"), F.col("n_words").cast("long"), F.size("covered").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        (F.size("covered") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, identity: str = "doc_id", text: str = "text",
                      **options) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    found = occurrences(docs, benchmark, identity, text, **options).where(F.size("covered") > 0)
    rows = packed(docs, identity, text)
    return rows.join(found, same_document(rows, found), "left_anti").select("row.*")


def remove_spans(docs: DataFrame, benchmark: DataFrame, identity: str = "doc_id", text: str = "text",
                 **options) -> DataFrame:
    """All documents, with the words of benchmark passages cut out of their texts."""
    found = occurrences(docs, benchmark, identity, text, **options).where(F.size("covered") > 0)
    rows = packed(docs, identity, text)
    joined = rows.join(found, same_document(rows, found), "left")
    joined = joined.withColumn("parts", F.regexp_extract_all(rows["row"].getField(text), F.lit(WORD_AND_REST), F.lit(0)))
    kept = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "covered")
    cut = F.array_join(F.transform(kept, lambda i: F.get("parts", i)), "")
    return joined.select(*with_text(docs.columns, text, F.col("covered").isNotNull(), cut))


def benchmark_report(spark: SparkSession, tables: str) -> DataFrame:
    """The report for all documents of a tables folder."""
    return report(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
