"""Exact nearest vectors by inner product over a pivot-distance index.

Vectors get one more component that makes all their norms equal, so that a
larger inner product means a smaller distance.  Every vector is keyed by its
nearest pivot and its distance to it; a pivot's vectors fall into rings
(annuli) of growing distance.  A query looks into its closest rings first
and then only into those that the triangle inequality can't exclude.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.components import stored
from lakeshore.shipping import ship_by_value
from lakeshore.sources.tables import read_table

#: Pivots grow with the square root of the table, within these bounds.
PIVOTS = 16, 256
RINGS = 8
#: Vectors a pivot that pivots and ring borders are chosen from, about.
SAMPLE = 250
#: Vectors packed into one row, and queries compared with them at a time.
PACK = 2048
#: Relative slack for rounding in distances.
SLACK = 1e-9

PACKED = "ring int, ids binary, vectors binary, low double, high double"
FOUND = "query_id long, vec_id long, score long"


class Index(NamedTuple):
    """Pivots, the squared norm all vectors are raised to, and ring borders."""

    pivots: np.ndarray
    norm: float
    borders: np.ndarray


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """List column as rows of whole numbers, padded with zeros to ``width``."""
    sizes = np.asarray(column.value_lengths()).astype(np.int64)
    out = np.zeros((len(sizes), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = \
        np.asarray(column.flatten())
    return out


def raised(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Add the component that lifts each squared norm to ``norm``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(norm - (vectors ** 2).sum(axis=1), 0))])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


def build_index(vectors: DataFrame, width: int, norm: float) -> Index:
    """Choose pivots far apart within a sample, and rings of equal share."""
    n = vectors.count()
    n_pivots = min(max(PIVOTS[0], int((n / PACK) ** 0.5)), PIVOTS[1])
    chance = F.shiftrightunsigned(F.xxhash64("vec_id"), 11) / F.lit(float(1 << 53))
    sample = vectors.where(chance * n < SAMPLE * n_pivots).orderBy("vec_id").toArrow()
    points = raised(matrix(sample.column("vector").combine_chunks(), width), norm)
    if not len(points):
        points = np.zeros((1, width + 1))
    # Rounding puts equal vectors slightly apart, so a pivot is sought among different ones.
    distinct = np.unique(points, axis=0)
    chosen, nearest = [0], distances(distinct, distinct[:1])[:, 0]
    while len(chosen) < min(n_pivots, len(distinct)):
        nearest[chosen] = -1
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(distinct, distinct[chosen[-1:]])[:, 0])
    own = distances(points, distinct[chosen]).argmin(axis=1)
    pivots = distinct[chosen][np.unique(own)]
    apart = distances(points, pivots)
    own = apart.argmin(axis=1)
    borders = np.stack([np.quantile(apart[own == k, k], np.arange(1, RINGS) / RINGS) for k in range(len(pivots))])
    return Index(pivots, norm, borders)


def pack_rings(vectors: DataFrame, index: Index, width: int) -> DataFrame:
    """One row for up to ``PACK`` vectors of a ring, with their distance range."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def pack(ring: int) -> pa.RecordBatch:
            ids, rows, apart = (np.concatenate(x) for x in zip(*waiting.pop(ring)))
            return pa.RecordBatch.from_pydict({
                "ring": pa.array([ring], pa.int32()), "ids": pa.array([ids.tobytes()], pa.binary()),
                "vectors": pa.array([rows.tobytes()], pa.binary()), "low": [float(apart.min())], "high": [float(apart.max())]})

        for batch in batches:
            for at in range(0, batch.num_rows, PACK):
                part = batch.slice(at, PACK)
                ids, rows = np.asarray(part.column("vec_id")), matrix(part.column("vector"), width)
                apart = distances(raised(rows, index.norm), index.pivots)
                own = apart.argmin(axis=1)
                apart = apart[np.arange(len(own)), own]
                rings = own * RINGS + (apart[:, None] > index.borders[own]).sum(axis=1)
                for ring in np.unique(rings):
                    there = rings == ring
                    waiting.setdefault(int(ring), []).append((ids[there], rows[there], apart[there]))
                    if sum(len(x[0]) for x in waiting[int(ring)]) >= PACK:
                        yield pack(int(ring))
        for ring in list(waiting):
            yield pack(ring)

    return vectors.mapInArrow(place, PACKED)


def visits(queries: DataFrame, index: Index, rings: np.ndarray, width: int, k: int, first: bool) -> DataFrame:
    """Queries packed for every ring they have to look into.

    ``rings`` has a row (ring, low, high, members) for each filled ring.  The
    first visit goes to the closest rings that together hold ``k`` other
    vectors; the second to all others within ``reach``, the distance of the
    k-th best vector found so far.
    """
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PACK):
                part = batch.slice(at, PACK)
                ids, rows = np.asarray(part.column("vec_id")), matrix(part.column("vector"), width)
                lifted = np.column_stack([rows, np.zeros(len(rows))])
                apart = distances(lifted, index.pivots)[:, rings[:, 0].astype(np.int64) // RINGS]
                gap = np.maximum(np.maximum(apart - rings[:, 2], rings[:, 1] - apart), 0)
                order = np.argsort(gap, axis=1, kind="stable")
                before = np.cumsum(rings[:, 3][order], axis=1) - rings[:, 3][order]
                near = np.empty(gap.shape, bool)
                np.put_along_axis(near, order, before <= k, axis=1)
                if not first:
                    floor = np.asarray(part.column("kth").fill_null(np.iinfo(np.int64).min)).astype(np.float64)
                    reach = np.sqrt(np.maximum((rows ** 2).sum(axis=1) + index.norm - 2 * floor, 0))
                    near = ~near & (gap <= reach[:, None] * (1 + SLACK) + SLACK * np.sqrt(index.norm))
                for ring in np.flatnonzero(near.any(axis=0)):
                    there = near[:, ring]
                    yield pa.RecordBatch.from_pydict({
                        "ring": pa.array([int(rings[ring, 0])], pa.int32()), "query_ids": pa.array([ids[there].tobytes()], pa.binary()),
                        "queries": pa.array([rows[there].tobytes()], pa.binary())})

    return queries.mapInArrow(route, "ring int, query_ids binary, queries binary")


def compare(visited: DataFrame, packed: DataFrame, width: int, k: int) -> DataFrame:
    """The k best vectors of each pack for each query that visits it."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors, query_ids, queries in zip(*(batch.column(c) for c in ("ids", "vectors", "query_ids", "queries"))):
                ids, query_ids = (np.frombuffer(x.as_buffer(), np.int64) for x in (ids, query_ids))
                vectors, queries = (np.frombuffer(x.as_buffer()).reshape(-1, width) for x in (vectors, queries))
                order = np.argsort(ids, kind="stable")
                ids, scores = ids[order], np.rint(queries @ vectors[order].T)
                scores[query_ids[:, None] == ids] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                top = np.take_along_axis(scores, best, axis=1)
                there = np.isfinite(top)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.broadcast_to(query_ids[:, None], best.shape)[there]), pa.array(ids[best][there]),
                     pa.array(top[there].astype(np.int64))], ["query_id", "vec_id", "score"])

    return visited.join(packed, "ring").select("ids", "vectors", "query_ids", "queries").mapInArrow(score, FOUND)


def best_of(found: DataFrame, k: int) -> DataFrame:
    """The k highest scores of each query, ties to the smaller id."""
    ranked = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("low"), "vec_id"))), 1, k)
    return found.groupBy("query_id").agg(ranked.alias("best"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have ``vec_id`` and ``vector``, a list of whole numbers as
    doubles whose products stay below 2**53.  A query doesn't find vectors of
    its own id.  Shorter vectors count as padded with zeros; null vectors and
    those with null or non-finite components take no part.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors, queries = (df.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").where("vec_id is not null and vector is not null")
                        .where(sound) for df in (vectors, queries))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    width, norm = vectors.unionByName(queries).agg(F.max(F.size("vector")), F.max(square)).first()
    width, norm = max(width or 1, 1), float(norm or 0)
    index = build_index(vectors, width, norm)
    packed = stored(pack_rings(vectors, index, width), "rings")
    # At most RINGS rows a pivot, however many vectors there are.
    members = F.sum(F.octet_length("ids") / 8)
    rings = np.array([tuple(row) for row in packed.groupBy("ring").agg(F.min("low"), F.max("high"), members).orderBy("ring").collect()],
                     float).reshape(-1, 4)
    near = stored(compare(visits(queries, index, rings, width, k, True), packed, width, k), "near")
    kth = best_of(near, k).select(F.col("query_id").alias("vec_id"), (-F.try_element_at("best", F.lit(k))["low"]).alias("kth"))
    rest = compare(visits(queries.join(kth, "vec_id", "left"), index, rings, width, k, False), packed, width, k)
    best = best_of(near.unionByName(rest).distinct(), k)
    return best.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.low")).alias("score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Five best matches of every fiftieth embedding among all others."""
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, folder, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


ship_by_value(__name__)
