"""Near-duplicate embeddings, found with an inverted multi-index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logvista.llm.common import connected_components, smallest_reachable, stored, table

LEAST_COSINE = 0.93
#: Vectors that the codebooks are fitted on, at most; all vectors are indexed.
SAMPLE_VECTORS = 20_000
#: Share of neighbours at the least cosine whose cells the search must visit.
TARGET_RECALL = 0.99
#: Vectors wanted in a cell of the product grid.
CELL_VECTORS = 64
MOST_CENTRES = 512
#: Vectors of one cell's left centre that meet in a task, about; more are split into tiles.
TILE_VECTORS = 8192
#: Pairs of vectors compared at once.
COMPARED_PAIRS = 1 << 21


@dataclass
class MultiIndex:
    """Two codebooks, one for each half of a vector; their product is the grid of cells.

    A search visits cells in order of their distance, the sum of the squared
    distances to both halves' centres, as far as ``reach``.
    """

    left: np.ndarray
    right: np.ndarray
    reach: float = np.inf

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = vectors.shape[1] // 2
        return _squares(vectors[:, :half], self.left), _squares(vectors[:, half:], self.right)

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b = self.distances(vectors)
        return a.argmin(1), b.argmin(1)


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


def _centres(points: np.ndarray, count: int, random: np.random.Generator) -> np.ndarray:
    """k-means; empty clusters keep their old centre."""
    centres = points[random.choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(10):
        own = _squares(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        sizes = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def fit_index(sample: np.ndarray, vectors: int, least_cosine: float, recall: float, seed: int = 7) -> MultiIndex:
    """Fit codebooks, and the reach that finds ``recall`` of neighbours at just the least cosine.

    For the reach, sample vectors get an invented neighbour each, turned away by
    the angle of the least cosine in a random direction.
    """
    random = np.random.default_rng(seed)
    half = sample.shape[1] // 2
    count = int(np.clip(np.sqrt(vectors / CELL_VECTORS), 2, MOST_CENTRES))
    index = MultiIndex(_centres(sample[:, :half], count, random), _centres(sample[:, half:], count, random))
    some = sample[random.choice(len(sample), min(len(sample), 4000), replace=False)]
    away = random.normal(size=some.shape)
    away -= (away * some).sum(1, keepdims=True) * some
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    i, j = index.cells(least_cosine * some + np.sqrt(1 - least_cosine**2) * away)
    a, b = index.distances(some)
    rows = np.arange(len(some))
    index.reach = float(np.quantile(a[rows, i] + b[rows, j], recall))
    return index


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def _usable(vector: Column) -> Column:
    """Not null, finite throughout and not zero."""
    size = F.aggregate(vector, F.lit(0.0), lambda s, x: s + F.abs(x.cast("double")))
    return F.coalesce((size > 0) & (size < float("inf")) & ~F.isnan(size), F.lit(False))


def tiled(placed: DataFrame, sizes: DataFrame, tile: int) -> DataFrame:
    """Split the groups (``label``, ``cell``) of more than ``tile`` rows into tiles of bounded size.

    The rows of such a group are dealt into parts, and tile (a, b) compares the
    guests of part a with those at home in part b. So every pair meets once, and
    no group of near-copies is gathered in one task. ``sizes`` counts the ``rows`` of
    each group; those too large are at most one for every ``tile`` rows, so they can
    be broadcast. Adds ``a``, ``b`` and ``part``.
    """
    large = sizes.where(F.col("rows") > tile).select(
        F.col("label").alias("l"), F.col("cell").alias("c"), F.ceil(F.col("rows") / tile).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    pair = lambda a, b: F.struct(a.cast("int").alias("a"), b.cast("int").alias("b"))
    others = F.sequence(F.lit(0), parts - 1)
    as_guest = F.transform(others, lambda other: pair(F.col("part"), other))
    at_home = F.transform(F.filter(others, lambda other: (F.col("left") == F.col("cell")) & (other != F.col("part"))),
                          lambda other: pair(other, F.col("part")))
    return (placed.join(F.broadcast(large), (F.col("label") == F.col("l")) & (F.col("cell") == F.col("c")), "left")
            .withColumn("part", F.pmod(F.xxhash64("rep"), parts).cast("int"))
            .select(*placed.columns, "part", F.explode(F.concat(as_guest, at_home)).alias("tile"))
            .select(*placed.columns, "part", "tile.*"))


def link_vectors(rows: DataFrame, least_cosine: float = LEAST_COSINE, recall: float = TARGET_RECALL) -> DataFrame:
    """Links between distinct vectors of equal label with at least the given cosine.

    ``rows`` has ``label``, ``rep`` (id), ``copies`` and ``embedding``, all usable
    and of one length per label and table. Every vector is put in its cell of the
    grid and also sent to the cells within its reach, grouped by the cell's left
    centre; there it is compared with the vectors at home. A link found from either
    side is counted once. Returns partial sums: ``node`` with ``links`` (linked
    vectors, copies counted), and pairs ``node``, ``other`` that connect what is linked.
    """
    total = rows.count()
    schema = "label int, cell int, left int, right int, visits array<int>, rep long, copies long, vector binary"
    if not total:
        return rows.sparkSession.createDataFrame([], "node long, other long, links long")
    sample = np.array([r[0] for r in rows.orderBy(F.xxhash64("rep")).limit(SAMPLE_VECTORS).select("embedding").collect()], np.float64)
    index = fit_index(sample / np.linalg.norm(sample, axis=1, keepdims=True), total, least_cosine, recall)

    def reached(column: pd.Series) -> tuple[np.ndarray, ...]:
        """Unit vectors, their distances to both halves' centres, and the left centres within reach."""
        vectors = np.array(column.tolist(), np.float64)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        a, b = index.distances(vectors)
        near = a + b.min(1)[:, None] <= index.reach
        near[np.arange(len(a)), a.argmin(1)] = True
        return vectors, a, b, near

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                at, cell = np.nonzero(reached(frame["embedding"])[-1])
                yield pd.DataFrame({"label": frame["label"].to_numpy()[at], "cell": cell}).value_counts().reset_index(name="rows")

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            vectors, a, b, near = reached(frame.pop("embedding"))
            left, right = a.argmin(1), b.argmin(1)
            at, cell = np.nonzero(near)
            visited = b[at] <= (index.reach - a[at, cell])[:, None]
            home = cell == left[at]
            visited[home, right[at][home]] = True
            raw = [v.tobytes() for v in vectors]
            yield frame.iloc[at].assign(cell=cell, left=left[at], right=right[at], vector=[raw[r] for r in at],
                                        visits=[np.flatnonzero(v) for v in visited])[
                ["label", "cell", "left", "right", "visits", "rep", "copies", "vector"]]

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        vectors, cell = _matrix(frame["vector"]), int(frame["cell"].iloc[0])
        rep, copies, left, right = (frame[c].to_numpy() for c in ("rep", "copies", "left", "right"))
        is_guest, is_home = frame["part"] == frame["a"], (left == cell) & (frame["part"] == frame["b"]).to_numpy()
        visits = frame["visits"][is_guest]
        if not len(visits) or not is_home.any():
            return pd.DataFrame({"node": [], "other": [], "links": []}, dtype="int64")
        guests = np.repeat(np.flatnonzero(is_guest), visits.map(len))
        visited = np.concatenate(visits.to_list())
        links, a, b = np.zeros(len(frame), np.int64), [], []
        for column in np.unique(right[is_home]):
            home, here = np.flatnonzero(is_home & (right == column)), guests[visited == column]
            x, y = index.distances(vectors[home])
            step = max(1, COMPARED_PAIRS // len(home))
            for start in range(0, len(here), step):
                some = here[start:start + step]
                i, at = np.nonzero(vectors[some] @ vectors[home].T >= least_cosine)
                i, j = some[i], home[at]
                mutual = x[at, left[i]] + y[at, right[i]] <= index.reach
                mutual |= (left[i] == cell) & (right[i] == column)
                once = (rep[i] != rep[j]) & (~mutual | (rep[i] < rep[j]))
                i, j = i[once], j[once]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                label = smallest_reachable(len(frame), i, j)
                tied = np.flatnonzero(label != np.arange(len(frame)))
                a.append(tied)
                b.append(label[tied])
        some = np.flatnonzero(links)
        a, b = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (a, b))
        return pd.concat([pd.DataFrame({"node": rep[some], "other": None, "links": links[some]}),
                          pd.DataFrame({"node": rep[a], "other": rep[b], "links": 0})]).astype({"other": "Int64"})

    sizes = (rows.select("label", "embedding").mapInPandas(count, "label int, cell int, rows long")
             .groupBy("label", "cell").agg(F.sum("rows").alias("rows")))
    placed = rows.select("label", "rep", "copies", "embedding").mapInPandas(place, schema)
    return tiled(placed, sizes, TILE_VECTORS).groupBy("label", "cell", "a", "b").applyInPandas(compare, "node long, other long, links long")


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id``, ``embedding``, ``label``.

    Equal vectors of a label form one class that is searched once; they link with
    each other and share their links. A component is named by its smallest id, and
    that vector is kept. Vectors without a label, null, zero, or with null or
    non-finite components link with nothing. Vectors of other lengths than the most common one
    of the table are compared among themselves only.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), "embedding")
    usable = vectors.where("label is not null").where(_usable(F.col("embedding")))
    classes = stored(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "classes")
    parts = None
    for (length,) in classes.select(F.size("embedding")).distinct().collect():
        found = link_vectors(classes.where(F.size("embedding") == length), least_cosine)
        parts = found if parts is None else parts.union(found)
    if parts is None:
        parts = vectors.sparkSession.createDataFrame([], "node long, other long, links long")
    found = stored(parts, "vector-links")
    links = found.groupBy(F.col("node").alias("linked")).agg(F.sum("links").alias("links"))
    part_of = connected_components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    known = (classes.join(links, F.col("rep") == F.col("linked"), "left").join(part_of, F.col("rep") == F.col("node"), "left")
             .select(F.col("label").alias("l"), F.col("embedding").alias("e"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "rep").alias("component")))
    component = F.coalesce("component", "vec_id")
    return (vectors.join(known, (F.col("label") == F.col("l")) & (F.col("embedding") == F.col("e")), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    (F.col("vec_id") == component).alias("kept")))


def near_duplicate_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all ``embeddings`` of equal label."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
