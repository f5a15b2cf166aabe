"""Remove passages that occur earlier in the corpus.

A text is cut into lines where its own words say so: after a word that ends in one of
ENDS, unless one of the next two words does too.  Scripts without spaces end lines after
characters in the same way.  Nothing before a line's end has a say in it, so from its
first line end on, a shared passage has the same lines wherever it stands.  Windows of three consecutive
lines are hashed and counted over all documents.  Of a repeated window only the first
occurrence, by document id and position, stays; the positions that later occurrences
cover are merged and cut from the text.

Defined results: an empty or null text stays as it is; a text of one or two lines is one
window, so it goes only where an earlier document is the same; rows that repeat an id count as one document, so what
the first of them keeps, all keep; other columns stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.llm.shared import digest, durable, packed, same_document, table, with_text

WINDOW = 3
#: Bits that tell which documents may have lines to cut, in bitmaps of BITMAP bits: 8 MB at any size of the corpus.
MARKS, BITMAP = 2**26, 2**15
#: Bytes after which a line without an end of its own ends with any word, as in a word said again and again.
LONGEST = 64
#: Punctuation, some letters that often end words in languages with Latin letters, and a
#: third of the last bytes that other letters have in UTF-8.
ENDS = r".!?,;:dgloxyz\x80-\x95"
#: First bytes of characters in scripts without spaces: Chinese, Japanese, Thai, Lao, Tibetan, Burmese, Khmer.
_LEAD = r"(?:[\xE3-\xE9][\x80-\xBF]|\xE0[\xB8-\xBF]|\xE1[\x80-\x82\x9E\x9F]|\xF0[\xA0-\xAF][\x80-\xBF])"
#: A sixth of these characters may end a line, unless one of the next five may, or a vowel or tone mark follows.
_SIGN, _LAST = rf"{_LEAD}[\x80-\xBF]", rf"{_LEAD}[\x80-\x8A]"
_MARK = r"\xE0(?:[\xB8\xBA][\xB1\xB4-\xBC]|[\xB9\xBB][\x87-\x8E])"
_WORD_END = rf"[{ENDS}](?!\S)(?!(?:\s++\S++)?\s++\S{{1,40}}+(?<=[{ENDS}])(?!\S))"
_SIGN_END = rf"(?=[\xE0-\xF0]){_LAST}(?!{_MARK}|(?:{_SIGN}){{0,4}}{_LAST})"
_LINE = (rf"(?s)(.{{0,{LONGEST}}}?(?:{_WORD_END}|{_SIGN_END})|.{{{LONGEST}}}(?:(?!{_SIGN})\S)*+|.+)\s*")


def _bytes(text: Column) -> Column:
    """The text's UTF-8 bytes as one character each, as _LINE reads them."""
    return F.decode(text.cast("binary"), "ISO-8859-1")


def line_windows(docs: DataFrame, identity: str, text: str) -> DataFrame:
    """Rows (hash, key, digest, at) for each window of consecutive lines."""
    texts = docs.select(docs[identity].alias("key"), digest(docs, identity, text).alias("digest"),
                        docs[text].alias("text")).where("text != ''")
    hashed = texts.select("key", "digest", F.transform(
        F.regexp_extract_all(_bytes(F.col("text")), F.lit(_LINE), F.lit(1)), lambda line: F.xxhash64(line)).alias("lines"))
    windows = F.transform("lines", lambda line, i: F.xxhash64(line, *(F.get("lines", i + k) for k in range(1, WINDOW))))
    full = F.slice(windows, 1, F.greatest(F.size("lines") - WINDOW + 1, F.lit(1)))
    return hashed.select("key", "digest", F.posexplode(full).alias("at", "hash"))


def repeated_lines(docs: DataFrame, identity: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, digest, covered): the positions of the lines to cut from each document."""
    windows = line_windows(docs, identity, text)
    place = F.struct("key", "at")
    counted = windows.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    # Kept apart so that the join below exchanges both sides and can split a frequent window.
    repeated = durable(counted.where("n > 1").select("hash", "first"))
    later = windows.join(repeated, "hash").where(place != F.col("first"))
    return later.groupBy("key", "digest").agg(F.collect_set("at").alias("starts")).select(
        "key", "digest", F.array_distinct(F.flatten(F.transform(
            "starts", lambda at: F.sequence(at, at + WINDOW - 1)))).alias("covered"))


def _marked(rows: DataFrame, covered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that may have covered lines, and those that have none: their texts need no exchange."""
    mark = F.pmod(F.xxhash64("key", "digest"), F.lit(MARKS))
    bit = F.pmod(mark, F.lit(BITMAP))
    marks = covered.groupBy(F.floor(mark / BITMAP).alias("part")).agg(F.bitmap_construct_agg(bit).alias("marks"))
    found = rows.withColumn("part", F.floor(mark / BITMAP)).join(F.broadcast(marks), "part", "left")
    byte = F.conv(F.hex(F.substring("marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1, F.lit(False))
    return found.where(marked).select(*rows.columns), found.where(~marked).select(*rows.columns)


def drop_repeated_lines(docs: DataFrame, identity: str = "doc_id", text: str = "text",
                        count: str | None = None) -> DataFrame:
    """docs without the lines of earlier passages; count names a column for the lines cut."""
    covered = durable(repeated_lines(docs, identity, text))
    may_change, same = _marked(packed(docs, identity, text), covered)
    joined = may_change.join(covered, same_document(may_change, covered), "left").select("row", "covered").unionByName(
        same.select("row", F.lit(None).cast("array<int>").alias("covered")))
    joined = joined.withColumn("lines", F.when(F.col("covered").isNotNull(), F.regexp_extract_all(
        _bytes(F.col("row").getField(text)), F.lit(_LINE), F.lit(0))))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "covered")
    left = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "")
    left = F.encode(left, "ISO-8859-1").cast("string")
    columns = with_text(docs.columns, text, F.col("covered").isNotNull(), left)
    if count:
        columns.append(F.coalesce(F.size("lines") - F.size(kept), F.lit(0)).alias(count))
    return joined.select(*columns)


def deduplicated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's id, the number of repeated lines cut from it, and what is left of its text."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, count="lines_cut").select("doc_id", "lines_cut", "text")
