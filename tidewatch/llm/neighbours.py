"""Approximate nearest neighbours by cosine with a forest of random-projection trees.

The trees are fitted on a bounded sample and every vector is filed in one leaf
of each tree.  A query walks all trees through one shared priority queue, so
the leaves closest to it are opened first, whichever tree they are in.  The
vectors in the opened leaves are then ranked by their exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.store import materialize, unit_hash


@dataclass(frozen=True)
class Forest:
    """Inner node ``i`` splits by ``normals[i]`` at ``offsets[i]``; children below 0 are leaf ``-1 - child``."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    roots: list[int]
    leaf_rows: np.ndarray

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of every row in every tree."""
        out = np.empty((len(x), len(self.roots)), np.int64)
        for tree, root in enumerate(self.roots):
            at = np.full(len(x), root)
            while (inner := np.flatnonzero(at >= 0)).size:
                node = at[inner]
                right = np.einsum("ij,ij->i", x[inner], self.normals[node]) > self.offsets[node]
                at[inner] = self.children[node, right.astype(int)]
            out[:, tree] = -1 - at
        return out

    def search(self, q: np.ndarray, rows: int) -> list[int]:
        """Leaves to open for one query: nearest first, until they hold about ``rows`` vectors."""
        sides = self.normals @ q - self.offsets
        queue = [(-np.inf, root) for root in self.roots]
        opened, total = [], 0.0
        while queue and total < rows:
            margin, node = heapq.heappop(queue)
            if node < 0:
                opened.append(-1 - node)
                total += self.leaf_rows[-1 - node]
                continue
            side = float(sides[node])
            near, far = int(side > 0), int(side <= 0)
            heapq.heappush(queue, (margin, int(self.children[node, near])))
            heapq.heappush(queue, (max(margin, abs(side)), int(self.children[node, far])))
        return opened


def grow_forest(sample: np.ndarray, trees: int, leaf_size: float, scale: float, seed: int = 0) -> Forest:
    """Split the sample at the median between two random points until leaves are small.

    ``scale`` is how many vectors each sample row stands for.
    """
    random = np.random.default_rng(seed)
    normals, offsets, children, leaf_rows, roots = [], [], [], [], []

    def grow(rows: np.ndarray) -> int:
        if len(rows) * scale > leaf_size and len(rows) > 1:
            for _ in range(4):
                a, b = sample[random.choice(rows, 2, replace=False)]
                normal = a - b
                length = np.linalg.norm(normal)
                if length == 0:
                    continue
                normal = normal / length
                side = sample[rows] @ normal
                right = side > np.median(side)
                if 0 < right.sum() < len(rows):
                    node = len(normals)
                    normals.append(normal)
                    offsets.append(float(np.median(side)))
                    children.append([0, 0])
                    children[node] = [grow(rows[~right]), grow(rows[right])]
                    return node
        leaf_rows.append(len(rows) * scale)
        return -len(leaf_rows)

    for _ in range(trees):
        roots.append(grow(np.arange(len(sample))))
    width = sample.shape[1]
    return Forest(np.array(normals, np.float32).reshape(-1, width), np.array(offsets, np.float32),
                  np.array(children, np.int64).reshape(-1, 2), roots, np.array(leaf_rows))


def matrix(vectors: pd.Series, dtype: type = np.float32) -> np.ndarray:
    return np.array(vectors.tolist(), dtype)


def unit(x: np.ndarray) -> np.ndarray:
    """Rows of length 1.  Squares are added in double precision, where those of a ``float`` neither vanish nor overflow."""
    return (x / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)).astype(x.dtype)


def usable(vector: str) -> F.Column:
    """Vectors with components that are all finite numbers, not all of them zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def query_blocks(visits: DataFrame, block_queries: int) -> tuple[DataFrame, DataFrame]:
    """Divide the queries that open a leaf into blocks of about ``block_queries``.

    ``visits`` has the array ``leaves`` per ``query``.  Returns a row with
    ``leaf`` and ``block`` for every opened leaf of a query, and the number of
    ``blocks`` of every opened leaf.
    """
    opened = visits.withColumn("leaf", F.explode("leaves")).drop("leaves")
    blocks = opened.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_queries)).cast("int").alias("blocks"))
    # The forest is grown on a bounded sample, which bounds the number of leaves.
    asked = opened.join(F.broadcast(blocks), "leaf").withColumn(
        "block", F.pmod(F.xxhash64("query"), "blocks").cast("int")).drop("blocks")
    return asked, blocks


def nearest_neighbours(vectors: DataFrame, is_query: F.Column, k: int = 5, key: str = "vec_id",
                       vector: str = "embedding", trees: int = 4, leaf_size: int = 1024, search_rows: int = 8192,
                       search_share: float = 1.0, sample_rows: int = 50_000, seed: int = 0,
                       block_queries: int = 4096) -> DataFrame:
    """The ``k`` nearest other rows found for every query row.

    Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``, the cosine in
    double precision; ties go to the smaller key.  Vectors that are null, zero
    or hold null or non-finite components take no part.  Equal vectors are
    filed once with their ``k + 1`` smallest keys, which is all that any query
    can need, so a common vector does not fill a leaf.  Vectors of another length
    than most distinct ones have take no part either.

    A query opens leaves until they hold ``search_rows`` entries or the share
    ``search_share`` of all vectors, whichever is more; a vector counts once
    in every tree.  Vectors without structure need a share near 1 for a recall
    of 0.9 (with repeats, that is about 60% of the vectors).  Where neighbours
    are much closer than the rest, 0 keeps the work per query constant.

    The queries that open a leaf are ranked in blocks of about ``block_queries``,
    each with the leaf's vectors in a group of its own, so a group doesn't grow
    with the number of queries.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("v"), is_query.alias("is_query"))
    rows = rows.where(F.col("id").isNotNull() & usable("v"))
    first = Window.partitionBy("v").orderBy("id")
    distinct = materialize(
        rows.select("id", "v").withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
        .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    lengths = distinct.groupBy(F.size("v").alias("length")).agg(F.count(F.lit(1)).alias("vectors"))
    usual = lengths.orderBy(F.desc("vectors"), "length").first()
    length, count = usual or (0, 0)
    rows, distinct = (table.where(F.size("v") == length) for table in (rows, distinct))
    share = min(1.0, sample_rows / max(count, 1))
    sample = distinct.where(unit_hash("v", seed=seed) < share).select("v").toPandas()
    if sample.empty:
        sample = distinct.select("v").limit(sample_rows).toPandas()
    queries = rows.where("is_query").groupBy("v").agg(F.min("id").alias("query"))
    results = "query long, id long, score double"
    if sample.empty:
        found = vectors.sparkSession.createDataFrame([], results)
    else:
        to_open = max(search_rows, search_share * count)
        points = matrix(sample["v"])
        order = np.lexsort(points.T)
        forest = grow_forest(unit(points[order]), trees, leaf_size, count / len(points), seed)

        def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for leaf in forest.leaves(unit(matrix(batch["v"]))).T if len(batch) else []:
                    yield batch.assign(leaf=leaf)

        def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    opened = [forest.search(q, to_open) for q in unit(matrix(batch["v"]))]
                    yield batch.assign(leaves=opened)

        def rank(asked: pd.DataFrame, filed: pd.DataFrame) -> pd.DataFrame:
            if asked.empty or filed.empty:
                return pd.DataFrame({"query": [], "id": [], "score": []}).astype({"query": "int64", "id": "int64"})
            members, ids = unit(matrix(filed["v"], np.float64)), filed["ids"].tolist()
            smallest, parts = filed["ids"].str[0].to_numpy(), []
            for start in range(0, len(asked), 256):
                block = asked.iloc[start:start + 256]
                scores = unit(matrix(block["v"], np.float64)) @ members.T
                for query, row in zip(block["query"], scores, strict=True):
                    top = np.lexsort((smallest, -row))[:k + 1] if len(row) <= 64 else best(row, smallest, k + 1)
                    parts += [(query, item, row[at]) for at in top for item in ids[at]]
            return pd.DataFrame(parts, columns=["query", "id", "score"])

        item, v = distinct.schema["ids"].dataType.simpleString(), distinct.schema["v"].dataType.simpleString()
        visits = materialize(queries.mapInPandas(visit, f"v {v}, query long, leaves array<long>"), "visits")
        asked, blocks = query_blocks(visits, block_queries)
        filed = (distinct.mapInPandas(file, f"v {v}, ids {item}, leaf long").join(F.broadcast(blocks), "leaf")
                 .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks"))
        group = ["leaf", "block"]
        found = asked.groupBy(*group).cogroup(filed.groupBy(*group)).applyInPandas(rank, results)
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    top = (found.groupBy("query", "id").agg(F.max("score").alias("score"))
           .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
           .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("top")))
    members = rows.where("is_query").select(F.col("id").alias("query_id"), "v").join(queries, "v").drop("v")
    others = F.slice(F.filter("top", lambda t: t["id"] != F.col("query_id")), 1, k)
    return (members.join(top, "query").select("query_id", F.posexplode(others).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias(key), F.col("hit.score").alias("score")))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores; ties go to the smaller id."""
    least = np.partition(scores, -k)[-k]
    ahead = np.flatnonzero(scores >= least)
    return ahead[np.lexsort((ids[ahead], -scores[ahead]))][:k]
