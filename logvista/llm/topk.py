"""Exact search for the highest inner products, with cover trees over queries and data."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logvista.llm.common import stored, table

RESULTS = 10
SCALE = 1024
#: Numbers in a block of vectors, of queries as of data; each pair of blocks is one task's work.
BLOCK_NUMBERS = 1 << 23
LEAF = 1024
CHILDREN = 16
#: Rows that a group of queries is compared with at once.
SCORED_ROWS = 4096
#: Score of a place that no row has taken yet.
NONE = -(2**63) + 1
#: Whole numbers up to here are exact in double precision.
EXACT = 2.0**53


@dataclass
class CoverTree:
    """Nodes ``0..`` as arrays: node ``i`` holds points ``start[i]``..``end[i]`` of ``order``.

    They all lie within ``radius[i]`` of ``centre[i]``. Its children are the nodes
    ``first[i]``..``last[i]``, none for a leaf.
    """

    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    size: np.ndarray

    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.first == self.last)


def _spread(points: np.ndarray, apart: float, random: np.random.Generator) -> np.ndarray:
    """Some of the points, picked at random, that lie farther than ``apart`` from each other."""
    free, picked = random.permutation(len(points))[:8 * CHILDREN], []
    while len(free) and len(picked) < CHILDREN:
        picked.append(free[0])
        free = free[np.linalg.norm(points[free] - points[free[0]], axis=1) > apart]
    return points[picked]


def cover_tree(points: np.ndarray) -> CoverTree:
    """Divide points among centres that lie apart, and each part again.

    The centres of a node's children lie more than half its covering radius apart,
    and each point goes to the nearest. Picking them at random keeps the tree flat
    where all points are about equally far from each other.
    """
    random, order = np.random.default_rng(7), np.arange(len(points))
    spans, centres, radii, children = [(0, len(points))], [points[0]], [], []
    for start, end in spans:  # grows while it is read
        own = points[order[start:end]]
        radii.append(np.linalg.norm(own - centres[len(radii)], axis=1).max())
        first = len(spans)
        if end - start > LEAF and radii[-1] > 0:
            among = _spread(own, radii[-1] / 2, random)
            part = ((among**2).sum(1) - 2 * own @ among.T).argmin(1)
            order[start:end] = order[start:end][np.argsort(part, kind="stable")]
            sizes = np.bincount(part, minlength=len(among))
            ends = start + np.cumsum(sizes)
            spans += [(int(e - n), int(e)) for e, n in zip(ends, sizes) if n]
            centres += list(among[sizes > 0])
        children.append((first, len(spans)))
    (start, end), (first, last), centre = np.array(spans).T, np.array(children).T, np.array(centres)
    return CoverTree(order, start, end, first, last, centre, np.array(radii), np.linalg.norm(centre, axis=1))


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``start[i]``..``end[i]``, one range after the other."""
    size = end - start
    return np.repeat(end - np.cumsum(size), size) + np.arange(size.sum())


def _exact_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Inner products of any whole numbers; beyond the range of long they stop at its ends."""
    whole = [np.array([[int(x) for x in row] for row in side], object) for side in (queries, data)]
    return np.clip(whole[0] @ whole[1].T, NONE + 1, 2**63 - 1).astype(np.int64)


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` highest inner products of every query with rows of another id; ties go to smaller ids.

    Both sides are indexed, and both trees are walked down together. A pair of nodes
    is left out when no points within their radii can reach the worst k-th score
    known for the node's queries. At first these scores come from the leaf that
    looks best for each group of queries.
    """
    asked, there = cover_tree(queries), cover_tree(data)
    query_ids, queries, ids, data = query_ids[asked.order], queries[asked.order], ids[there.order], data[there.order]
    small = np.abs(queries).max() * np.abs(data).max() * queries.shape[1] < EXACT
    products = (lambda a, b: a @ b.T) if small else _exact_products
    reached = np.full(len(queries), NONE)  # a score that k rows reach, for each query
    found = []

    def promising(q: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The data nodes that may matter to queries of node ``q``, and the highest products possible there."""
        reach_q, reach_d = asked.size[q] + asked.radius[q], there.size[nodes] + there.radius[nodes]
        most = (there.centre[nodes] @ asked.centre[q] + asked.radius[q] * there.size[nodes]
                + there.radius[nodes] * reach_q + 1e-9 * reach_q * reach_d + 1)
        near = most >= reached[asked.start[q]:asked.end[q]].min()
        return nodes[near], most[near]

    def score(q: int, nodes: np.ndarray, most: np.ndarray) -> None:
        """Compare the queries of a leaf with the points of leaves, the most promising ones first."""
        rows = slice(asked.start[q], asked.end[q])
        row, name, value = (np.empty(0, np.int64) for _ in range(3))
        best_first = np.argsort(-most, kind="stable")
        nodes, most = nodes[best_first], most[best_first]
        while len(nodes) and most[0] >= reached[rows].min():
            count = 1 + np.searchsorted(np.cumsum(there.end[nodes] - there.start[nodes]), SCORED_ROWS)
            points = _ranges(there.start[nodes[:count]], there.end[nodes[:count]])
            nodes, most = nodes[count:], most[count:]
            scores = products(queries[rows], data[points])
            i, j = np.nonzero(scores >= reached[rows, None])
            other = query_ids[rows][i] != ids[points[j]]
            i, j = i[other], j[other]
            row, name = np.append(row, i), np.append(name, ids[points[j]])
            value = np.append(value, scores[i, j].astype(np.int64))
            order = np.lexsort((name, -value, row))
            rank = np.arange(len(order)) - np.searchsorted(row[order], row[order])
            row, name, value = (x[order[rank < k]] for x in (row, name, value))
            last = rank[rank < k] == k - 1
            reached[rows.start + row[last]] = value[last]
        found.append((query_ids[rows][row], name, value))

    leaves = there.leaves()
    leaves = leaves[there.end[leaves] - there.start[leaves] >= k]
    for q in asked.leaves() if len(leaves) else []:
        rows, best = slice(asked.start[q], asked.end[q]), leaves[(there.centre[leaves] @ asked.centre[q]).argmax()]
        points = slice(there.start[best], there.end[best])
        scores = products(queries[rows], data[points]).astype(np.int64)
        scores[query_ids[rows, None] == ids[points]] = NONE
        reached[rows] = np.partition(scores, -k, axis=1)[:, -k]

    todo = [(0, np.zeros(1, np.int64))]
    while todo:
        q, nodes = todo.pop()
        nodes, most = promising(q, nodes)
        is_leaf = asked.first[q] == asked.last[q]
        while (wide := (there.first[nodes] < there.last[nodes]) & (is_leaf | (there.radius[nodes] >= asked.radius[q]))).any():
            below = promising(q, _ranges(there.first[nodes[wide]], there.last[nodes[wide]]))
            nodes, most = np.append(nodes[~wide], below[0]), np.append(most[~wide], below[1])
        if is_leaf:
            score(q, nodes, most)
        else:
            todo += [(child, nodes) for child in range(asked.first[q], asked.last[q])]
    return pd.DataFrame({c: np.concatenate(x) for c, x in zip(("query_id", "vec_id", "score"), zip(*found))})


def top_products(queries: DataFrame, data: DataFrame, k: int = RESULTS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the best ``k`` rows for each query.

    Both tables have ``vec_id`` and ``vector`` (whole numbers as array<double>, all
    of one length). They are dealt into blocks of bounded size, and every block of
    queries meets every block of data in a task of its own; the best of each pair
    are merged. Rows that carry the query's id are no candidates. A query
    finds fewer than ``k`` rows only if there are no more.
    """
    blocks = lambda df: 1 + (df.agg(F.sum(F.size("vector"))).first()[0] or 0) // BLOCK_NUMBERS
    of_data, of_queries = blocks(data), blocks(queries)
    dealt = lambda df, own, count, other, other_count: df.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("long").alias(own),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long"))).alias(other), "vec_id", "vector")
    asked = dealt(queries, "q", of_queries, "d", of_data).groupBy("q", "d")
    there = dealt(data, "d", of_data, "q", of_queries).groupBy("q", "d")

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        left = left.drop_duplicates("vec_id")
        matrix = lambda side: np.concatenate(side.pop("vector").to_list()).reshape(len(side), -1)
        return search(left["vec_id"].to_numpy(), matrix(left), right["vec_id"].to_numpy(), matrix(right), k)

    found = asked.cogroup(there).applyInPandas(meet, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def scaled(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``: components times ``scale``, rounded down; unusable vectors left out.

    Vectors that are null or hold a null or non-finite component take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where("embedding is not null").where(finite).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: _floor(x.cast("double") * scale)).alias("vector"))


def _floor(x):
    """Round down but stay in double precision; large doubles are whole numbers already."""
    return F.when(F.abs(x) < EXACT, F.floor(F.when(F.abs(x) < EXACT, x)).cast("double")).otherwise(x)


def top_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest ``embeddings`` by inner product for every hundredth vector."""
    vectors = stored(scaled(table(spark, folder, "embeddings")), "vectors")
    return top_products(vectors.where("vec_id % 100 = 0"), vectors)
