"""A Merkle manifest of a table: one digest for all of it, and a proof for each row.

Rows are the leaves of one tree for each group, and the groups' roots are the leaves of
the tree above them.  A node is the hash of ARITY consecutive ones below it.  Whoever
has a row, its siblings on the way up and the root can tell whether the row is
unchanged, without the table.

Witnesses (the siblings) are kept up to date while nodes are appended: a new node takes
the earlier ones of its run, and each of those takes the new one; a run that is complete
becomes a node that is appended one level higher.  Tasks do this for blocks that begin
at multiples of ARITY**LEVELS, so their runs are the tree's own.  The blocks' roots are
appended in the same way, and what they gather is added to the witnesses of their rows.

Defined results: null is hashed as "-" and differs from every text; null groups and ids
are ordinary ones and come first; rows with the same id stand in the order of their
hashes, and repeated rows are leaves each; an empty table has no rows and no root; columns
that are not named play no part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decanter.llm.shared import LOWER, UPPER, durable, table

ARITY = 16
#: Levels that a task builds at once.
LEVELS = 2
BLOCK = ARITY**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(fields: list[Column]) -> Column:
    """SHA-256 of the fields, each with its length in bytes, so that no two rows are written alike."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


class Node:
    """A subtree's digest, the siblings on both sides of it, and the node above."""

    __slots__ = ("above", "after", "before", "digest")

    def __init__(self, digest: str) -> None:
        self.digest, self.before, self.after, self.above = digest, "", "", None

    def witness(self) -> tuple[list[str], list[str]]:
        """The siblings before and after this node, its parent and so on, from below."""
        before, after, node = [], [], self
        while node.above:
            before.append(node.before)
            after.append(node.after)
            node = node.above
        return before, after


class Tree:
    """A tree that grows by appending; runs[i] holds the nodes of level i that have no parent yet."""

    def __init__(self) -> None:
        self.runs: list[list[Node]] = [[]]

    def append(self, node: Node, level: int = 0) -> None:
        if level == len(self.runs):
            self.runs.append([])
        run = self.runs[level]
        node.before = "".join([earlier.digest for earlier in run])
        for earlier in run:
            earlier.after += node.digest
        run.append(node)
        if len(run) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        parent = Node(hashlib.sha256((run[-1].before + run[-1].digest).encode()).hexdigest())
        for node in run:
            node.above = parent
        self.append(parent, level + 1)

    def root(self, levels: int | None = None) -> Node:
        """Complete the runs of so many levels, or of all until one node remains."""
        level = 0
        while sum(map(len, self.runs)) > 1 if levels is None else level < levels:
            if self.runs[level]:
                self._complete(level)
            level += 1
        return next(run[0] for run in self.runs if run)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[tuple[dict, Node]]]]:
    """Each block's first row and its nodes, complete with the block's root; one block is held at a time."""
    first, nodes, tree = {}, [], Tree()
    for batch in batches:
        for row in batch.to_pylist():
            if not first or (row["group"], row["block"]) != (first["group"], first["block"]):
                if nodes:
                    tree.root(None if first["size"] <= BLOCK else LEVELS)
                    yield first, nodes
                first, nodes, tree = row, [], Tree()
            if row["digest"] is not None:
                nodes.append((row, Node(row["digest"])))
                tree.append(nodes[-1][1])
    if nodes:
        tree.root(None if first["size"] <= BLOCK else LEVELS)
        yield first, nodes


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)


def _roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The root of each block, as a node of the level above."""
    schema = pa.schema({"group": pa.string(), "at": pa.int64(), "size": pa.int64(), "digest": pa.string()})
    for first, nodes in _blocks(batches):
        root = nodes[0][1]
        while root.above:
            root = root.above
        yield _batch([(first["group"], first["block"], -(-first["size"] // BLOCK), root.digest)], schema)


def _witnesses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node with its siblings up to the root; a block's header has those above the block."""
    first = next(batches, None)
    if first is None:
        return
    texts = pa.list_(pa.string())
    schema = pa.schema({"group": pa.string(), "at": pa.int64(), "row": first.schema.field("row").type,
                        "digest": pa.string(), "before": texts, "after": texts, "subroot": pa.string(), "root": pa.string()})
    for header, nodes in _blocks(chain([first], batches)):
        rows = []
        for row, node in nodes:
            before, after = node.witness()
            rows.append((row["group"], row["at"], row["row"], node.digest, before + header["before"],
                         after + header["after"], header["subroot"], header["root"]))
        yield _batch(rows, schema)


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """nodes (group, digest, ...) with at, the place in their group, and size, the group's rows.

    They are sorted over all tasks, each of which numbers its own; sums over the tasks
    do the rest, so a group may be as large as the table.
    """
    ordered = nodes.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    ordered = durable(ordered.withColumn("place", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("part", F.shiftright("place", 33))
    runs = ordered.groupBy("group", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("group", "part", F.sum("rows").over(whole).alias("size"),
                       (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return ordered.join(runs, ["group", "part"]).withColumn("at", F.col("place") + F.col("shift")).drop(
        "place", "part", "shift")


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """Nodes as the tasks take them: block after block."""
    return nodes.repartition("group", "block").sortWithinPartitions("group", "block", "at")


def witnesses(nodes: DataFrame, one_tree: bool = False) -> DataFrame:
    """The numbered nodes (group, at, size, row, digest) with before, after, subroot and root.

    before and after hold the joined digests of the siblings on both sides, level by
    level from below.  The groups' roots are put into a tree themselves, unless all
    nodes are of one_tree.
    """
    block = F.floor(F.col("at") / BLOCK).alias("block")
    level, levels, roots = nodes, [], []
    while level is not None:
        levels.append(level)
        above = durable(_in_blocks(level.select("group", block, "at", "size", "digest")).mapInArrow(
            _roots, "group string, at long, size long, digest string"))
        roots.append(above.where("size = 1").select("group", "digest", F.lit(len(roots)).alias("level")))
        above = above.where("size > 1").withColumn("row", F.lit(None).cast("string"))
        level = None if above.isEmpty() else above
    known = reduce(DataFrame.unionByName, roots)
    none = F.array().cast("array<string>")
    if one_tree:
        known = known.select("group", "level", none.alias("before"), none.alias("after"),
                             F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    else:
        subroots = known.select(F.lit("").alias("group"), "digest", F.struct("group", "level").alias("row"))
        known = durable(witnesses(numbered(subroots, ["row"]), one_tree=True).select(
            "row.*", "before", "after", F.col("digest").alias("subroot"), "root"))
    found = None
    for depth in reversed(range(len(levels))):
        kind = levels[depth].schema["row"].dataType.simpleString()
        # A group whose root this level gives has one block here; a larger one's blocks are nodes of the level above.
        headers = known.where(F.col("level") == depth).select(
            "group", F.lit(0).cast("long").alias("block"), F.lit(1).cast("long").alias("size"), "before", "after",
            "subroot", "root")
        if found is not None:
            headers = headers.unionByName(found.select(
                "group", F.col("at").alias("block"), F.lit(BLOCK + 1).cast("long").alias("size"), "before", "after",
                "subroot", "root"))
        rows = levels[depth].select("group", block, "at", "size", "row", "digest").unionByName(
            headers.withColumn("at", F.lit(-1).cast("long")), allowMissingColumns=True)
        found = _in_blocks(rows).mapInArrow(
            _witnesses, f"group string, at long, row {kind}, digest string, before array<string>, "
                        "after array<string>, subroot string, root string")
        if depth:
            found = durable(found)
    return found


def siblings() -> Column:
    """SHA-256 of all siblings, from below and from left to right: names a proof."""
    return F.sha2(F.array_join(F.zip_with("before", "after", lambda b, a: F.concat(b, a)), ""), 256)


def folded(digest: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    return F.aggregate(F.zip_with("before", "after", lambda b, a: F.struct(b.alias("b"), a.alias("a"))), digest,
                       lambda below, level: F.sha2(F.concat(level["b"], below, level["a"]), 256))


def manifest(rows: DataFrame, group: Column, order: Column, digest: Column, extra: Column | None = None) -> DataFrame:
    """Per row: key (its order), digest, extra, before, after, subroot and root."""
    extra = F.lit(None).cast("string") if extra is None else extra
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("")).alias("group"),
                         F.struct(order.alias("key"), extra.alias("extra")).alias("row"), digest.alias("digest"))
    return witnesses(numbered(leaves, ["row.key", "digest"])).select(
        "row.*", "digest", "before", "after", "subroot", "root")


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """The manifest of a tables folder's documents, a tree for each source, tried on changed rows.

    In one of five documents the letters A-Z are made lower-case before its proof is
    checked; such a row is verified only if that leaves it as it was.
    """
    docs = table(spark, tables, "documents")
    fields = {name: F.col(name) for name in FIELDS}
    changed = fields | {"text": F.translate("text", UPPER, LOWER)}
    tried = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = manifest(docs, F.col("source"), F.col("doc_id"), leaf(list(fields.values())),
                    F.when(tried, leaf(list(changed.values()))))
    return rows.withColumn("folded_root", folded(F.coalesce("extra", "digest"))).select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        siblings().alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
