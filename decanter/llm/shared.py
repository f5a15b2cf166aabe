"""Steps that several corpus operators need."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One table of a tables folder."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def durable(frame: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder.

    A lost executor can't lose them.  Only a local session may do without a
    configured folder; it gets a temporary one.
    """
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        folder = frame.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="decanter-checkpoint-")
        context.setCheckpointDir(folder)
    return frame.checkpoint()


def digest(docs: DataFrame, identity: str, text: str) -> Column:
    """Tells rows with the same id but another text apart.

    Half a hash is enough beside an id, and exchanges carry it with every passage.
    """
    whole = F.xxhash64(docs[text])
    return F.when(docs[identity].isNull(), whole).otherwise(F.shiftrightunsigned(whole, 32))


def packed(docs: DataFrame, identity: str, text: str) -> DataFrame:
    """Rows as (row, key, digest): whatever columns docs has, no name can clash."""
    return docs.select(
        F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row"),
        docs[identity].alias("key"),
        digest(docs, identity, text).alias("digest"),
    )


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on (key, digest); null keys are equal."""
    return (left["digest"] == right["digest"]) & left["key"].eqNullSafe(right["key"])


def with_text(columns: list[str], text: str, changed: Column, changed_text: Column) -> list[Column]:
    """The columns of a packed row with a new text, and n_chars to match, where changed holds."""
    out = []
    for name in columns:
        value = F.col("row").getField(name)
        if name == text:
            value = F.when(changed, changed_text).otherwise(value)
        elif name == "n_chars":
            value = F.when(changed, F.length(changed_text).cast("long")).otherwise(value)
        out.append(value.alias(name))
    return out
