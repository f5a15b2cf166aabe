"""Turn raw documents into packed training sequences.

Toxic documents go, passages that an earlier document has are cut, one document of each
group of near copies stays, documents with benchmark passages go, and the rest is packed
into sequences of token ids.  A stage gets what the one before it has written.

Defined results: a null or empty text is never toxic, has no passages, and is a near copy
of every other such text, so one of them stays; of rows that repeat a document one stays;
ties go to the smallest id; no documents give no sequences; columns besides those of
documents stay up to the last stage.  That gives a row for each piece of a document in a
sequence, with its token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from decanter.llm.decontamination import drop_contaminated
from decanter.llm.line_dedup import drop_repeated_lines
from decanter.llm.packing import pack, word_tokenizer
from decanter.llm.shared import table
from decanter.llm.simhash import drop_near_duplicates
from decanter.llm.toxicity import drop_toxic
from decanter.session import fresh_dir


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return drop_toxic(docs, table(spark, tables, "labels"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return drop_repeated_lines(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return drop_contaminated(docs, table(spark, tables, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return pack(docs, word_tokenizer(), with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_passages),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder; each is kept in the shared work folder."""
    docs = table(spark, tables, "documents")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
