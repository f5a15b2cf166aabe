"""Find the nearest vectors with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector then goes to the leaf it reaches.
A query visits leaves best bin first: a priority queue holds the branches passed by,
nearest centre on top.  How many leaves it takes is measured: CALIBRATION queries are
compared with all vectors, and visits widen until RECALL of their true neighbours lie
in visited leaves.  The sample's own vectors in those leaves tell how far away the last
neighbour can be at most, so that a leaf returns few candidates that others beat.

Distances are Euclidean, in double precision.  Defined results: vectors that are null,
all zero, of an unusual length, or hold a null or a number that isn't finite take no
part; equal distances go by id; rows that repeat an id are candidates each, but a query
once; without queries or candidates there are no rows; other columns play no part.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decanter.llm.shared import durable, table

NEIGHBOURS = 10
#: Vectors that the tree is fitted on, at most; all of them if there are fewer.
SAMPLE = 40_000
BRANCHES = 8
#: Vectors of the sample in a leaf, at most.
LEAF = 100
#: Queries whose true neighbours say how many leaves to visit, and the share to reach.
CALIBRATION, RECALL = 100, 0.97
#: Neighbouring leaves that are searched in one step, and its number of vectors at most.
CELL, VECTORS = 8, 50_000
#: Queries whose visits one task plans.
QUERIES = 100


@dataclass
class Tree:
    """A node has centres and children, or is a leaf with a number."""

    centres: np.ndarray | None = None
    children: list[Tree] = field(default_factory=list)
    leaf: int = -1

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector reaches by the nearest centres."""
        if self.centres is None:
            return np.full(len(vectors), self.leaf)
        nearest = _nearest(vectors, self.centres)
        out = np.empty(len(vectors), "int64")
        for i, child in enumerate(self.children):
            own = nearest == i
            if own.any():
                out[own] = child.leaves_of(vectors[own])
        return out

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue, order = [(0.0, 0, self)], 0
        while queue:
            node = heapq.heappop(queue)[2]
            while node.centres is not None:
                away = ((node.centres - query) ** 2).sum(axis=1)
                best = int(away.argmin())
                for i, child in enumerate(node.children):
                    if i != best:
                        order += 1
                        heapq.heappush(queue, (float(away[i]), order, child))
                node = node.children[best]
            yield node.leaf


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def fit(vectors: np.ndarray, leaf: int = LEAF, branches: int = BRANCHES, seed: int = 7) -> tuple[Tree, int]:
    """A tree over vectors, and its number of leaves, numbered from left to right."""
    random, leaves = np.random.default_rng(seed), 0

    def node(own: np.ndarray) -> Tree:
        nonlocal leaves
        if len(own) > leaf:
            centres = own[random.choice(len(own), branches, replace=False)]
            for _ in range(10):
                near = _nearest(own, centres)
                centres = np.stack([own[near == i].mean(axis=0) if (near == i).any() else centres[i] for i in range(branches)])
            near = _nearest(own, centres)
            used = [i for i in range(branches) if (near == i).any()]
            if len(used) > 1:
                return Tree(centres[used], [node(own[near == i]) for i in used])
        leaves += 1
        return Tree(leaf=leaves - 1)

    root = node(vectors)
    return root, leaves


def usable(vector: Column) -> Column:
    """Whether a vector has a direction and a length."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype("f8")


def _search_cell(asked: pd.DataFrame, rows: pd.DataFrame, count: int) -> pd.DataFrame:
    """The nearest rows of each query among the leaves that it visits."""
    found = []
    if len(asked) and len(rows):
        ids, leaf, vectors = rows["id"].to_numpy(), rows["leaf"].to_numpy(), _matrix(rows["vector"])
        squares = (vectors**2).sum(axis=1)
        visited = np.zeros((len(asked), CELL), bool)
        for i, leaves in enumerate(asked["leaves"]):
            visited[i, np.asarray(leaves) % CELL] = True
        for at in range(0, len(asked), 64):
            query, own = asked["query"].to_numpy()[at : at + 64], _matrix(asked["vector"].iloc[at : at + 64])
            size = squares + (own**2).sum(axis=1)[:, None]
            near = size - 2 * own @ vectors.T
            near[~visited[at : at + 64][:, leaf % CELL] | (ids == query[:, None])] = np.inf
            last = np.partition(near, min(count, len(ids)) - 1, axis=1)[:, min(count, len(ids)) - 1]
            last = np.minimum(last, asked["bound"].to_numpy()[at : at + 64])
            # The product rounds; what could be among the nearest is measured exactly.
            i, j = np.nonzero((near <= last[:, None] + 1e-9 * size) & np.isfinite(near))
            exact = np.concatenate([np.sqrt(((own[i[k : k + 65536]] - vectors[j[k : k + 65536]]) ** 2).sum(axis=1))
                                    for k in range(0, max(1, len(i)), 65536)])
            order = np.lexsort((ids[j], exact, i))
            i, j, exact = i[order], j[order], exact[order]
            first = np.arange(len(i)) - np.searchsorted(i, i) < count
            found.append(pd.DataFrame({"query": query[i], "id": ids[j], "leaf": leaf[j], "score": exact})[first])
    return pd.concat(found) if found else pd.DataFrame({"query": [], "id": [], "leaf": [], "score": []})


@dataclass
class Sample:
    """The vectors that the tree was fitted on, and their leaves."""

    ids: np.ndarray
    vectors: np.ndarray
    leaves: np.ndarray

    def bound(self, query: int, vector: np.ndarray, visited: list[int], count: int) -> float:
        """A square distance within which count vectors of the visited leaves lie."""
        own = np.isin(self.leaves, visited) & (self.ids != query)
        if own.sum() < count:
            return float("inf")
        away = ((self.vectors[own] - vector) ** 2).sum(axis=1)
        return float(np.partition(away, count - 1)[count - 1])


def search(rows: DataFrame, queries: DataFrame, tree: Tree, sample: Sample, visits: int, parts: dict[int, int],
           count: int) -> DataFrame:
    """Rows (query, rank, id, leaf, score): the nearest of each query in its first `visits` leaves.

    rows has the columns id, vector, leaf, cell and part; parts says into how many parts
    large cells are cut.
    """
    shared = queries.sparkSession.sparkContext.broadcast((tree, sample, parts))  # SAMPLE vectors at most

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, sample, parts = shared.value
        for batch in batches:
            for query, vector in zip(batch["id"], batch["vector"]):
                visited = list(islice(tree.visits(vector), visits))
                bound, cells = sample.bound(query, vector, visited, count), {}
                for leaf in visited:
                    cells.setdefault(leaf // CELL, []).append(leaf)
                out = [(query, vector, bound, own, cell, part) for cell, own in cells.items() for part in range(parts.get(cell, 0))]
                yield pd.DataFrame(out, columns=["query", "vector", "bound", "leaves", "cell", "part"])

    sent = queries.select("id", "vector").mapInPandas(
        send, "query long, vector array<double>, bound double, leaves array<long>, cell long, part long")
    near = sent.groupBy("cell", "part").cogroup(rows.groupBy("cell", "part")).applyInPandas(
        lambda asked, own: _search_cell(asked, own, count), "query long, id long, leaf long, score double")
    order = Window.partitionBy("query").orderBy("score", "id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def nearest(vectors: DataFrame, queries: Column, identity: str = "vec_id", vector: str = "embedding",
            count: int = NEIGHBOURS, recall: float = RECALL, sample: int = SAMPLE) -> DataFrame:
    """Rows (query_id, rank, vec_id, score) for the rows of vectors where `queries` holds."""
    spark = vectors.sparkSession
    rows = vectors.select(vectors[identity].cast("long").alias("id"), vectors[vector].cast("array<double>").alias("vector"),
                          queries.alias("asks")).where(F.col("id").isNotNull() & usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, total = rows.where(F.size("vector") == sizes[0]["size"]), sizes[0]["count"]
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    chosen = rows.where(place <= int((1 << 30) * min(1, sample / total)))
    taken = chosen.select("id", "vector").toPandas()
    matrix = _matrix(taken["vector"]) if len(taken) else np.zeros((0, sizes[0]["size"]))
    tree, leaves = fit(matrix)
    fitted = Sample(taken["id"].to_numpy("int64"), matrix, tree.leaves_of(matrix))
    shared = spark.sparkContext.broadcast(tree)

    def place_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=shared.value.leaves_of(_matrix(batch["vector"])))

    placed = durable(rows.mapInPandas(place_rows, "id long, vector array<double>, asks boolean, leaf long").withColumn(
        "cell", F.floor(F.col("leaf") / CELL)))
    # One row for each cell, of which the sample's size bounds the number.
    cells = {row["cell"]: row["count"] for row in placed.groupBy("cell").count().collect()}
    most = min(VECTORS, max(64, 2 * total // len(cells)))
    parts = {cell: -(-size // most) for cell, size in cells.items()}
    known = spark.createDataFrame(list(parts.items()), "cell long, parts long")
    dealt = placed.join(F.broadcast(known), "cell").select(
        "id", "vector", "leaf", "cell", F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"))
    asked = durable(placed.where("asks").select("id", "vector").dropDuplicates(["id"]))
    asked = asked.repartition(1 + asked.count() // QUERIES, "id")
    tried = durable(asked.orderBy(F.xxhash64("id"), "id").limit(CALIBRATION))
    truth = search(dealt, tried, tree, fitted, leaves, parts, count).select("query", "leaf").toPandas()
    visits = leaves
    if len(truth):
        ranks = {row["id"]: {leaf: i for i, leaf in enumerate(tree.visits(np.asarray(row["vector"])))} for row in tried.collect()}
        needed = np.sort([ranks[query][leaf] + 1 for query, leaf in zip(truth["query"], truth["leaf"])])
        visits = int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)])
    found = search(dealt, asked, tree, fitted, visits, parts, count)
    return found.select(F.col("query").alias("query_id"), F.col("rank").cast("int").alias("rank"),
                        F.col("id").alias("vec_id"), "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest neighbours of every hundredth vector of a tables folder."""
    vectors = table(spark, tables, "embeddings")
    return nearest(vectors, F.pmod(vectors["vec_id"], F.lit(100)) == 0)
