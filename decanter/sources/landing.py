"""Landed inputs: semicolon-separated record lines and model drop directories.

Both readers are pure Spark SQL expressions (split, trim, regular expressions,
casts), so they run inside whole-stage code generation and never call Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decanter.functions.wire import RECORD_FEATURES

FEATURES = list(RECORD_FEATURES)
# Characters up to U+0020 (spaces, tabs, carriage returns) are trimmed from each field.
_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+$"
# A decimal number: optional sign, digits with an optional point, optional exponent.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _trimmed(col: Column) -> Column:
    return F.regexp_replace(col, _TRIM, "")


def parse_lines(lines: DataFrame, data_type: str = "wine", line_col: str = "line") -> DataFrame:
    """Add the parse of each line: ``_fields`` (trimmed first 11), ``_ok``, ``reason``, ``field``.

    A line is accepted when it splits at ';' into at least 11 fields and each of
    the first 11, trimmed, is a decimal number; later fields are ignored.
    """
    parts = F.split(F.col(line_col), ";", -1)
    first = F.transform(F.slice(parts, 1, 11), _trimmed)
    good = F.transform(first, lambda x: x.rlike(_NUMBER))
    enough = F.size(parts) >= 11
    bad_at = F.array_position(good, F.lit(False)).cast("int")
    return (lines
            .withColumn("_parts", parts)
            .withColumn("_fields", first)
            .withColumn("_ok", enough & (bad_at == 0))
            .withColumn("reason", F.when(~enough, F.lit("too_few_fields"))
                        .when(bad_at > 0, F.lit("bad_number")))
            .withColumn("field", F.when(enough & (bad_at > 0), bad_at)))


def read_records_csv(lines: DataFrame, data_type: str = "wine", line_col: str = "line") -> DataFrame:
    """Accepted lines as feature records under a constant routing key.

    Keeps every input column except the line itself; adds ``data_type`` and the
    eleven features, and ``quality`` when the 12th field, trimmed, is a number.
    """
    parsed = parse_lines(lines, data_type, line_col).filter("_ok")
    q = _trimmed(F.get(F.col("_parts"), 11))
    out = parsed.withColumn("data_type", F.lit(data_type))
    for i, c in enumerate(FEATURES):
        out = out.withColumn(c, F.get(F.col("_fields"), i).cast("double"))
    out = out.withColumn("quality", F.when(q.rlike(_NUMBER), q.cast("double")))
    return out.drop("_parts", "_fields", "_ok", "reason", "field", line_col)


def csv_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that cannot be read as records, with ``reason`` and the first bad ``field``."""
    return (parse_lines(lines, line_col=line_col).filter(~F.col("_ok"))
            .drop("_parts", "_fields", "_ok", line_col))


def read_landing_text(spark: SparkSession, path: str) -> DataFrame:
    """Landing files as ``path, line_no, line`` (one row per line, 1-based numbers).

    Each file is read whole by one task (``wholetext``) so line numbers are exact;
    landing files are small compared with a task.
    """
    files = spark.read.text(path, wholetext=True).withColumn("path", F.input_file_name())
    lines = files.select("path", F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"))
    # A final line feed ends the last line; it does not start another one.
    last = F.max("pos").over(Window.partitionBy("path"))
    return (lines.withColumn("_last", last)
            .filter(~((F.col("pos") == F.col("_last")) & (F.col("line") == "")))
            .select("path", (F.col("pos") + 1).cast("long").alias("line_no"), "line"))


def model_files_updates(files: DataFrame, drop_root: str, data_type: str = "wine") -> DataFrame:
    """One model update per model file lying directly in a drop directory.

    A drop directory is ``<drop_root>/<dir>``; files in its subfolders are left
    out.  Only names ending in ``.pmml`` (PMML, format 1) or ``.pb`` (graph,
    format 0) count, case-sensitively.  ``name`` is the file name without that
    ending.  Content is not checked here.
    """
    root = drop_root.rstrip("/")
    rel = F.substring(F.col("path"), len(root) + 2, 1 << 30)
    file_name = F.regexp_extract(rel, r"^[^/]+/([^/]+)$", 1)
    is_pmml = file_name.endswith(".pmml")
    is_pb = file_name.endswith(".pb")
    return (files
            .filter(F.col("path").startswith(root + "/"))
            .withColumn("_file", file_name)
            .filter((F.col("_file") != "") & (is_pmml | is_pb))
            .select(
                "path",
                F.regexp_replace(F.col("_file"), r"\.(pmml|pb)$", "").alias("name"),
                F.lit(data_type).alias("data_type"),
                F.when(is_pmml, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("model_type"),
                F.col("content").alias("data"),
            ))


def read_model_drop(spark: SparkSession, drop_dir: str) -> DataFrame:
    """A model drop directory listed as ``path, modification_time, length, content``.

    Spark's file sources never read zero-length files (they have no splits), yet an
    empty model file is still an update that must be refused; such files are
    added from the directory listing with empty content.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(drop_dir)
             .withColumnRenamed("modificationTime", "modification_time")
             .select("path", "modification_time", "length", "content"))
    return files.unionByName(empty_files(spark, drop_dir))


def empty_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """The zero-length files of a folder, as ``path, modification_time, length, content``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    listed = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, recursive)
    found = []
    while listed.hasNext():
        status = listed.next()
        if status.getLen() == 0 and not status.getPath().getName().startswith((".", "_")):
            found.append((status.getPath().toString(), status.getModificationTime()))
    return spark.createDataFrame(found, "path string, mtime long").select(
        "path", F.timestamp_millis("mtime").alias("modification_time"),
        F.lit(0).cast("long").alias("length"), F.lit(b"").cast("binary").alias("content"))
