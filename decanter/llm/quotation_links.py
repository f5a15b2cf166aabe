"""Build reply-ordered conversations from messages that quote each other.

A quoted line starts with as many ">" as its quote level.  The lines of one level
that stand together, up to a blank line, form a passage.  All quoted passages are hashed,
white space and case aside, and looked up among the passages that messages wrote
themselves.  Of those found, the longest of the outermost quotes tells what a message
answers, so a trimmed or edited quote doesn't hide the others.  Where several messages
wrote it, the latest one before the reply is meant.  Replies then follow their parents up to the
message that started the conversation.

Defined results: a null or empty text has no passages and starts a conversation of
its own; a quote that nobody wrote, or that was written later, links nothing; a
message without an id is left out, as nothing can refer to it; rows that repeat an
id count as one message, that with the smallest text; other columns play no part, but
those named in keep stay, such as the role of a chat turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decanter.llm.shared import LOWER, UPPER, durable

#: Quote marks at the start of a line, with the spaces between and after them.
MARKS = r"^(?:[ \t]*>)+[ \t]?"
#: Messages whose ids fall in one range of this width are compared in one task, at most.
SPAN = 4096


def passages(messages: DataFrame) -> DataFrame:
    """Rows (id, level, at, text, hash) for each run of lines with the same quote level."""
    lines = messages.select("id", F.posexplode(F.split("text", r"\r?\n")).alias("line", "raw"))
    marks = F.regexp_extract("raw", MARKS, 0)
    lines = lines.select("id", "line", F.length(F.regexp_replace(marks, r"[^>]", "")).alias("level"),
                         F.substring("raw", F.length(marks) + 1, F.length("raw")).alias("own"))
    lines = lines.withColumn("blank", F.trim("own") == "")
    ordered = Window.partitionBy("id").orderBy("line")
    goes_on = (F.col("level") == F.lag("level").over(ordered)) & ~F.lag("blank").over(ordered)
    runs = lines.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    runs = runs.withColumn("run", F.sum("starts").over(ordered)).where(~F.col("blank"))
    joined = runs.groupBy("id", "run", "level").agg(
        F.min("line").alias("at"), F.sort_array(F.collect_list(F.struct("line", "own"))).alias("lines"))
    text = F.array_join(F.transform("lines", lambda x: x["own"]), "\n")
    return joined.select("id", "level", "at", text.alias("text"), passage_hash(text).alias("hash"))


def passage_hash(text: Column) -> Column:
    """A hash that re-wrapping, white space and the case of A-Z don't change."""
    plain = F.trim(F.regexp_replace(F.translate(text, UPPER, LOWER), r"\s+", " "))
    return F.sha2(plain.cast("binary"), 256)


def parents(found: DataFrame) -> DataFrame:
    """Rows (id, parent): the latest earlier message that wrote what id quotes.

    Authors and quoters of one passage are compared within ranges of SPAN ids, so
    a passage in a great many messages still spreads over many tasks.  What the
    ranges before wrote last is carried in from one row for each range.
    """
    wrote = found.where(F.col("level") == 0).select("hash", "id").distinct()
    choice = F.struct("level", (-F.length("text")).alias("shorter"), "at")
    quoted = found.where(F.col("level") > 0).groupBy("id", "hash").agg(F.min(choice).alias("choice"))
    both = wrote.select("hash", "id", F.col("id").alias("author")).unionByName(
        quoted.select("hash", "id", "choice"), allowMissingColumns=True)
    both = both.withColumn("range", F.floor(F.col("id") / SPAN))
    before = Window.partitionBy("hash").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = both.groupBy("hash", "range").agg(F.max("author").alias("last"))
    ranges = ranges.select("hash", "range", F.max("last").over(before).alias("carried"))
    inside = Window.partitionBy("hash", "range").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    near = both.withColumn("near", F.max("author").over(inside)).where(F.col("author").isNull())
    near = near.join(ranges, ["hash", "range"])
    known = near.select("id", "choice", F.coalesce("near", "carried").alias("parent")).where(F.col("parent").isNotNull())
    return known.groupBy("id").agg(F.min_by("parent", "choice").alias("parent"))


def roots(links: DataFrame) -> DataFrame:
    """Rows (id, root, depth) for every id with a parent, by doubling the steps up each round.

    A parent is always earlier than its reply, so there are no cycles.
    """
    up = durable(links.select("id", F.col("parent").alias("root"), F.lit(1).alias("depth"), F.lit(True).alias("moves")))
    while not up.where("moves").isEmpty():
        above = up.select(F.col("id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        # Only messages that haven't reached their first one look further.
        on = up.where("moves").join(above, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moves"))
        up = durable(up.where("not moves").unionByName(on))
    return up.select("id", "root", "depth")


def conversations(messages: DataFrame, identity: str = "message_id", text: str = "text",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Per message: conversation_id (its first message), depth, parent_id, the text without quotes, and keep.

    Order by conversation_id, depth and message_id to read a conversation.  Ids are
    whole numbers that grow with the time of sending.
    """
    row = F.struct(F.coalesce(messages[text], F.lit("")).alias("text"), F.struct(
        F.lit(0).alias("_"), *[messages[name] for name in keep]).alias("kept"))
    plain = messages.where(messages[identity].isNotNull()).groupBy(messages[identity].cast("long").alias("id")).agg(
        F.min(row).alias("row")).select("id", "row.*")
    found = durable(passages(plain))
    links = durable(parents(found))
    own = found.where(F.col("level") == 0).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("at", "text"))).alias("own"))
    placed = plain.select("id", "kept").join(roots(links), "id", "left").join(links, "id", "left").join(own, "id", "left")
    return placed.select(
        F.coalesce("root", "id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
        F.col("id").alias("message_id"), F.col("parent").alias("parent_id"),
        F.coalesce(F.array_join(F.transform("own", lambda x: x["text"]), "\n\n"), F.lit("")).alias("text"),
        *[F.col("kept").getField(name).alias(name) for name in keep])
