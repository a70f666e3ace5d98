"""Cluster vectors around k centroids, with every assignment found by Orchard's search.

Each centroid keeps a list of the others, nearest first.  The search for a vector's nearest
centroid walks down the list of the best one so far.  Whenever it meets a closer one, it goes on
with that one's list; centroids it has seen are passed over.  It ends once the next centroid lies
strictly beyond twice the distance between the vector and the best one, as none from there on can
be as near.  So the result is the nearest centroid, found by comparing with few of them.

Vectors lie on a grid of integers, so distances, sums and centroids are exact and do not depend on
how the data are spread.  A task sends one sum per centroid.  The centroids, their k * k distances
and the sums of a round are all that the driver holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.text import written

ROWS = 4096  # vectors that are searched for at once


def on_grid(vectors: DataFrame, width: int, scale: int = 1024) -> DataFrame:
    """(vec_id, point) with every component x of `embedding` as the integer floor(scale * x).

    Left out are vectors that are null, do not have `width` components or hold a null or
    non-finite one, and those too long for squared distances to fit into 64 bits.  Repeated rows
    stay; other columns are not carried.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("point")).where(F.size("point") == width)
    rows = rows.where(F.forall("point", lambda x: F.coalesce(F.abs(x) < isqrt((1 << 59) // width), F.lit(False))))
    return rows.withColumn("point", F.transform("point", lambda x: F.floor(x).cast("int")))


def first_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k points whose ids have the smallest hashes, null ids last; fewer if there are fewer."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r.point for r in points.orderBy(order.asc_nulls_last(), "point").limit(k).collect()], dtype=np.int64)


def squared(differences: np.ndarray) -> np.ndarray:
    return np.einsum("nd,nd->n", differences, differences)


class Orchard:
    """Exact search among some centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.between = np.stack([squared(centroids - c) for c in centroids])
        order = np.argsort(self.between, axis=1, kind="stable")
        self.lists = order[order != np.arange(len(centroids))[:, None]].reshape(len(centroids), -1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """The nearest centroid of each point, ties to the smaller number, the squared distances, and how many were computed."""
        n, k = len(points), len(self.centroids)
        best, place = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
        distance, computed = squared(points - self.centroids[0]), n
        seen = np.zeros((n, k), dtype=bool)
        seen[:, 0] = True
        open_ = np.arange(n if k > 1 else 0)
        while len(open_):
            other = self.lists[best[open_], place[open_]]
            within = self.between[best[open_], other] <= 4 * distance[open_]
            open_, other = open_[within], other[within]
            place[open_] += 1
            new = ~seen[open_, other]
            asked, other = open_[new], other[new]
            seen[asked, other] = True
            found, computed = squared(points[asked] - self.centroids[other]), computed + len(asked)
            closer = (found < distance[asked]) | ((found == distance[asked]) & (other < best[asked]))
            asked = asked[closer]
            best[asked], distance[asked], place[asked] = other[closer], found[closer], 0
            open_ = open_[place[open_] < k - 1]
        return best, distance, computed


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            piece = batch.slice(start, ROWS)
            yield piece, piece.column("point").flatten().to_numpy().reshape(piece.num_rows, -1).astype(np.int64)


def assign(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance) with each point's nearest centroid and the squared distance to it."""
    search = Orchard(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, rows in _pieces(batches):
            cluster, distance, _ = search.nearest(rows)
            yield pa.RecordBatch.from_arrays([piece.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return points.mapInArrow(run, "vec_id bigint, cluster int, distance bigint")


def moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of the points nearest to it, rounded down; those without points stay."""
    search = Orchard(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for _, rows in _pieces(batches):
            cluster = search.nearest(rows)[0]
            np.add.at(sums, cluster, rows)
            counts += np.bincount(cluster, minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(counts[some]), pa.array(list(sums[some]), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    parts = points.mapInArrow(run, "cluster int, n bigint, total array<bigint>").select("cluster", "n", F.posexplode("total").alias("at", "total"))
    means = parts.groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    centroids = centroids.copy()
    for row in means.collect():  # one number per centroid and component
        centroids[row["cluster"], row["at"]] = int(row["total"]) // row["n"]
    return centroids


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, width: int = 64, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Cluster rows of (vec_id, embedding): (vec_id, cluster, distance) for each, and the centroids.

    `on_grid` says which vectors take part and in which form.  In each round every vector goes to
    its nearest centroid, ties to the smaller number, and the centroids move to the means.  Equal
    starting points leave all but the first of them empty.  Without vectors there are no centroids.
    """
    points = written(on_grid(vectors, width), "points")
    centroids = first_centroids(points, k, seed)
    if not len(centroids):
        return points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        before, centroids = centroids, moved(points, centroids)
        if np.array_equal(before, centroids):  # further rounds would change nothing
            break
    return written(assign(points, centroids), "clusters"), centroids
