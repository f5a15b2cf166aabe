"""Web archives: write pages as WARC records, and make archives that can be read from the middle.

An archive that was compressed as a whole can only be read from its start.  The
normaliser inflates each such file once, as a stream, writes every record again as a gzip
member of its own, and beside the file an index with each record's offset and length.
Any record can then be read alone.  A file is one task's work, as its stream can't be
entered elsewhere, so the writer bounds how many records a file has.

Of pages with the same payload, the one with the smallest id is kept as a response; the
others are revisit records that name it.  Payloads under MIN_REVISIT bytes are not worth a
reference.

Archives and indexes are read and written with pyarrow's file systems, which take local
and shared folders, HDFS, S3 and GCS.  A file gets its name when it is complete, so a task
that is run again replaces it.

Defined results: a null payload is an empty one; a null id is written as "-" and is larger
than all others; rows that repeat an id and a payload are the same capture, each of the
same type; line breaks in a URL become spaces; an empty table gives no archive.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import posixpath
import re
import zlib
from collections.abc import Iterator
from typing import IO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.llm.shared import durable, table
from decanter.session import fresh_dir

MIN_REVISIT = 100
#: Records in an archive file, and bytes that are inflated at a time.
RECORDS, PIECE = 20_000, 1 << 20
#: Bytes of an archive that a task reads back, and records that it holds at a time.
STRETCH, ROWS = 16 << 20, 100
IDENTITY = "urn:page:"
INDEX = "file string, offset long, length long, record_id string, type string"


def with_revisits(pages: DataFrame) -> DataFrame:
    """pages (id, uri, payload) with digest and refers_to, the id of the page that a revisit repeats.

    Digests find the repeated payloads; payloads are exchanged once, and adaptive
    execution splits a digest that very many pages share.
    """
    pages = pages.withColumn("digest", F.sha2(F.coalesce("payload", F.lit("")).cast("binary"), 256))
    firsts = durable(pages.where(F.octet_length("payload") >= MIN_REVISIT).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    other = F.coalesce(F.col("id") > F.col("first"), F.col("first").isNotNull())
    return pages.join(firsts, "digest", "left").withColumn("refers_to", F.when(other, F.col("first"))).drop("first")


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", records: int = RECORDS) -> None:
    """Write pages (id, uri, payload, digest, refers_to) as WARC files, each one gzip stream.

    date is when the pages were fetched.  A revisit has no body: its header names the response.
    """
    payload = F.coalesce("payload", F.lit(""))
    identity = [F.lit(f"<{IDENTITY}"), F.coalesce(F.col("id").cast("string"), F.lit("-")), F.lit(">\r\n")]
    revisit = F.col("refers_to").isNotNull()
    uri = F.regexp_replace(F.coalesce("uri", F.lit("")), r"[\r\n]+", " ")
    body = F.when(revisit, F.lit("")).otherwise(payload)
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), *identity,
        F.lit(f"WARC-Date: {date}\r\nWARC-Target-URI: "), uri,
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            F.lit(f"\r\nWARC-Refers-To: <{IDENTITY}"), F.col("refers_to").cast("string"), F.lit(">\r\nPayload-Length: "),
            F.octet_length(payload).cast("string"))).otherwise(""),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    # The writer ends each line with the line feed that a record's last two line ends lack.
    pages.select(F.concat(head, body, F.lit("\r\n\r")).alias("value")).write.option("compression", "gzip").option(
        "maxRecordsPerFile", records).text(folder)


class Inflated:
    """Reads a gzip file, of one member or many, as a stream; holds one piece and what is being read."""

    def __init__(self, source: IO[bytes]) -> None:
        self.source, self.inflate, self.ready = source, None, b""

    def _more(self) -> bytes:
        """The next piece; nothing at the end of the file."""
        while True:
            if self.inflate is None or self.inflate.eof:
                rest = (self.inflate and self.inflate.unused_data) or self.source.read(PIECE)
                if not rest:
                    return b""
                self.inflate = zlib.decompressobj(31)
            elif not (rest := self.inflate.unconsumed_tail or self.source.read(PIECE)):
                raise EOFError("the archive ends inside a gzip member")
            if piece := self.inflate.decompress(rest, PIECE):
                return piece

    def head(self) -> bytes:
        """Everything up to an empty line; nothing at the end of the file."""
        pieces = self.ready
        while (end := pieces.find(b"\r\n\r\n")) < 0:
            if not (piece := self._more()):
                if pieces.strip():
                    raise EOFError("the archive ends inside a record")
                return b""
            pieces += piece
        self.ready = pieces[end + 4:]
        return pieces[:end + 4]

    def body(self, size: int) -> Iterator[bytes]:
        """The next size bytes, in pieces."""
        while size:
            if not self.ready and not (piece := self._more()):
                raise EOFError("the archive ends inside a record")
            self.ready = self.ready or piece
            part, self.ready = self.ready[:size], self.ready[size:]
            size -= len(part)
            yield part


def fields(head: bytes) -> dict[str, str]:
    """A record's header fields by lower-case name."""
    lines = head.decode(errors="replace").strip().split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def rewrite(source: IO[bytes], target: IO[bytes]) -> Iterator[tuple[int, int, str, str]]:
    """Copy an archive with a gzip member for each record; yields offset, length, id and type of each."""
    stream, offset = Inflated(source), 0
    while head := stream.head():
        found = fields(head)
        deflate = zlib.compressobj(wbits=31)
        length = target.write(deflate.compress(head))
        for part in stream.body(int(found["content-length"]) + 4):
            length += target.write(deflate.compress(part))
        length += target.write(deflate.flush())
        yield offset, length, found.get("warc-record-id", ""), found.get("warc-type", "")
        offset += length


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    return fs.FileSystem.from_uri("/" + path[5:].lstrip("/") if path.startswith("file:") else path)


def normalise(spark: SparkSession, archives: str, folder: str) -> DataFrame:
    """Rewrite the archives (*.gz) of a folder into another one; returns the index of all records.

    A task takes as many archives as fit spark.sql.files.maxPartitionBytes, one at least.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, out = _opened(folder)
        target.create_dir(out)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            source, archive = _opened(path)
            name = re.sub(r"(\.warc|\.txt)?\.gz$", ".warc.gz", posixpath.basename(archive))
            draft, records = f"{out}/_{name}.{TaskContext.get().taskAttemptId()}", 0
            with source.open_input_stream(archive, compression=None) as read, \
                    target.open_output_stream(draft, compression=None) as write, \
                    target.open_output_stream(f"{draft}.index") as index:
                for offset, length, identity, kind in rewrite(read, write):
                    row = {"file": name, "offset": offset, "length": length, "record_id": identity, "type": kind}
                    index.write((json.dumps(row) + "\n").encode())
                    records += 1
            target.move(draft, f"{out}/{name}")
            target.move(f"{draft}.index", f"{out}/{name}.index")
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [records]})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(archives).select("path")
    files.mapInArrow(run, "file string, records long").agg(F.sum("records")).collect()
    return spark.read.schema(INDEX).option("pathGlobFilter", "*.index").json(folder)


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that rows of an index name, each read from its own place in its archive.

    Of a revisit, payload is null, and payload_bytes and digest are those of the page that it repeats.
    """
    columns = ["record_id", "type", "uri", "refers_to", "payload_bytes", "digest", *["payload"] * with_payload]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]

    def row(member: bytes) -> tuple:
        head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
        found = fields(head)
        body = rest[:int(found["content-length"])]
        revisit = found["warc-type"] == "revisit"
        return (found["warc-record-id"], found["warc-type"], found.get("warc-target-uri"), found.get("warc-refers-to"),
                int(found["payload-length"]) if revisit else len(body),
                found["warc-payload-digest"].removeprefix("sha256:") if revisit else hashlib.sha256(body).hexdigest(),
                None if revisit else body)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = _opened(folder)
        name, file = None, None
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows = []
                for entry in batch.slice(at, ROWS).to_pylist():
                    if entry["file"] != name:
                        name, file = entry["file"], system.open_input_file(f"{top}/{entry['file']}")
                    rows.append(row(file.read_at(entry["length"], entry["offset"])))
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)][:len(columns)],
                                                 columns)

    stretch = F.floor(F.col("offset") / STRETCH)
    placed = index.repartition("file", stretch).sortWithinPartitions("file", "offset")
    return placed.mapInArrow(run, "record_id string, type string, uri string, refers_to string, payload_bytes long, "
                                  "digest string" + ", payload binary" * with_payload)


def page_id(record_id: Column) -> Column:
    """The id of the page that a record was written from."""
    return F.regexp_extract(record_id, f"{IDENTITY}(-?[0-9]+)", 1).try_cast("long")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive the pages of a tables folder, normalise the archives and read every record back."""
    pages = table(spark, tables, "pages").select(
        F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    folder = fresh_dir(spark, "warc")
    write_archives(with_revisits(pages), f"{folder}/whole")
    index = normalise(spark, f"{folder}/whole", f"{folder}/members")
    return read_records(index, f"{folder}/members", with_payload=False).select(
        page_id(F.col("record_id")).alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), page_id(F.col("refers_to")).alias("refers_to"))
