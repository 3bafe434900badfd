"""Exact and approximate k-nearest-neighbour search in rate-feature space.

Exact search works on distinct vectors, since many bookings share all their rates. The
reference vectors are put into cells around pivots, at most the square root of their number,
and each cell is cut into rings by distance to its pivot (see ``CellIndex``). A query first
looks into its own ring. Its k-th distance there is a radius, and the triangle inequality
then rules out every ring that must lie beyond it. A last ranking over what both searches
found gives the answer. Tasks hold one ring and a block of queries, both in small groups of
close vectors, and compare only groups whose boxes are near enough.
For inputs where even that is too much, ``approximate_neighbours`` looks only into the cells
nearest to each query.

Distances are Euclidean over features rounded to six decimals, with
squared differences added in feature order; ties go to the smaller
reference id, so results do not depend on how rows were partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 2000
# Exact search compares every vector with the bounds of all rings, so it takes fewer and larger ones.
EXACT_BLOCK_ROWS = 16_000
GROUP_ROWS = 64  # vectors that a task compares, or passes over, together
FIRST_ROWS = 1024  # vectors that give a group of queries its first limit
ROUND_DIGITS = 6
# Bounds are compared with this much slack, so that rounding errors never rule out a ring.
SLACK = 1e-9

_TILE_SCHEMA = "qid long, rid long, distance double"
_RESULT_SCHEMA = "qid long, rank int, rid long, distance double"


def _rounded(df: DataFrame, id_col: str, features: str = "features") -> DataFrame:
    """Rows (_id, _f) without those whose features contain NULL."""
    return df.select(F.col(id_col).cast("long").alias("_id"),
                     F.transform(features, lambda x: F.round(x, ROUND_DIGITS)).alias("_f")).where(
                         ~F.exists("_f", lambda x: x.isNull()))


@dataclass
class CellIndex:
    """Pivots, and per ring its cell, its inner and outer distance to the pivot, its rows and its box.

    Both grow with the square root of the reference rows, so the index fits into every task.
    """

    pivots: np.ndarray
    cell: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    rows: np.ndarray
    low: np.ndarray  # per ring the smallest value of each feature
    high: np.ndarray

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return pivot_distances(vectors, self.pivots)

    def lower_bounds(self, to_pivots: np.ndarray) -> np.ndarray:
        """Per vector and ring, a distance that none of the ring's rows comes below.

        A row lies between the inner and the outer distance from its pivot, and it is at least as
        close to its own pivot as to the one nearest to the vector.
        """
        own = to_pivots[:, self.cell]
        beyond = (own - to_pivots.min(axis=1)[:, None]) / 2
        return np.maximum(np.maximum(own - self.outer, self.inner - own), beyond)

    def nearest_possible(self, vectors: np.ndarray, to_pivots: np.ndarray) -> np.ndarray:
        """The same, or more where the ring's box lies farther away.

        Vectors that are far from all rows are about as far from every pivot, so that only boxes tell
        rings apart.
        """
        return np.maximum(self.lower_bounds(to_pivots), box_distances(vectors, vectors, self.low, self.high))


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = np.zeros((len(vectors), len(pivots)))
    for j in range(pivots.shape[1]):
        squares += (vectors[:, j, None] - pivots[None, :, j]) ** 2
    return np.sqrt(squares)


def box_distances(low: np.ndarray, high: np.ndarray, others_low: np.ndarray, others_high: np.ndarray) -> np.ndarray:
    """Distance between each box low..high and each of the others, 0 where they meet."""
    squares = np.zeros((len(low), len(others_low)))
    for j in range(low.shape[1]):
        gap = np.maximum(others_low[None, :, j] - high[:, j, None], low[:, j, None] - others_high[None, :, j])
        squares += np.maximum(gap, 0) ** 2
    return np.sqrt(squares)


def _matrices(vectors: pd.Series, width: int) -> Iterator[np.ndarray]:
    """The vectors in blocks whose distances to ``width`` points take a few megabytes."""
    step = max(1, (1 << 20) // max(1, width))
    for start in range(0, len(vectors), step):
        yield np.stack(vectors.iloc[start:start + step].to_numpy()).astype(np.float64)


def _drawn(vectors: DataFrame, count: int) -> np.ndarray:
    """``count`` of the distinct vectors, chosen by hash."""
    rows = vectors.orderBy(F.xxhash64("_f"), "_f").limit(count).collect()
    return np.array([row["_f"] for row in rows], dtype=np.float64)


def build_index(points: DataFrame, ring_rows: int = DEFAULT_BLOCK_ROWS, cell_rows: int = 1) -> tuple[CellIndex, DataFrame]:
    """The index of distinct reference vectors (_id, _f, ...), and the vectors with their ``ring``.

    Cells hold about ``cell_rows`` vectors, or more where there would be too many cells.
    """
    count = points.count()
    pivots = _drawn(points.select("_f"), max(1, min(math.isqrt(count), count // cell_rows)))

    @F.pandas_udf("cell int, reach double")
    def nearest_pivot(vectors: pd.Series) -> pd.DataFrame:
        found = []
        for block in _matrices(vectors, len(pivots)):
            far = pivot_distances(block, pivots)
            found.append(pd.DataFrame({"cell": far.argmin(axis=1), "reach": far.min(axis=1)}))
        return pd.concat(found)

    placed = points.withColumn("_at", nearest_pivot("_f"))
    outward = Window.partitionBy("_at.cell").orderBy("_at.reach", "_id")
    # Rings of at least the square root of the rows keep the index as small as the pivots.
    part = F.floor((F.row_number().over(outward) - 1) / max(ring_rows, math.isqrt(count)))
    placed = placed.withColumn("_part", part.cast("int")).checkpoint(eager=True)
    values = [F.col("_f")[j] for j in range(pivots.shape[1])]
    rings = (placed.groupBy(F.col("_at.cell").alias("cell"), "_part").agg(
        F.min("_at.reach").alias("inner"), F.max("_at.reach").alias("outer"), F.count(F.lit(1)).alias("rows"),
        F.array(*map(F.min, values)).alias("low"), F.array(*map(F.max, values)).alias("high"))
        .orderBy("cell", "_part").collect())
    index = CellIndex(pivots, *[np.array([r[name] for r in rings])
                                for name in ("cell", "inner", "outer", "rows", "low", "high")])
    names = points.sparkSession.createDataFrame([(r["cell"], r["_part"], i) for i, r in enumerate(rings)],
                                                "_cell int, _ring_part int, ring int")
    at_ring = (F.col("_at.cell") == F.col("_cell")) & (F.col("_part") == F.col("_ring_part"))
    return index, placed.join(F.broadcast(names), at_ring).select(*points.columns, "ring")


def own_ring(queries: DataFrame, index: CellIndex, k: int) -> DataFrame:
    """Queries (_id, _f) with the ``ring`` to search first and a ``radius`` that holds k rows for sure."""
    @F.pandas_udf("ring int, radius double")
    def first(vectors: pd.Series) -> pd.DataFrame:
        found = []
        for block in _matrices(vectors, len(index.cell)):
            far = index.distances(block)
            # The pivots are reference rows themselves.
            radius = np.partition(far, k - 1, axis=1)[:, k - 1] if k <= far.shape[1] else np.full(len(far), np.inf)
            found.append(pd.DataFrame({"ring": index.nearest_possible(block, far).argmin(axis=1), "radius": radius}))
        return pd.concat(found)

    return queries.withColumn("_first", first("_f")).select("_id", "_f", "_first.ring", "_first.radius")


def other_rings(queries: DataFrame, index: CellIndex) -> DataFrame:
    """Queries (_id, _f, ring, radius) once per further ring that may hold a row within their radius.

    Other columns are kept.
    """
    @F.pandas_udf("array<int>")
    def within(vectors: pd.Series, rings: pd.Series, radii: pd.Series) -> pd.Series:
        found, start = [], 0
        for block in _matrices(vectors, len(index.cell)):
            part = slice(start, start + len(block))
            start += len(block)
            reached = index.nearest_possible(block, index.distances(block)) <= radii.to_numpy()[part, None] + SLACK
            reached[np.arange(len(block)), rings.to_numpy()[part]] = False
            found += [np.flatnonzero(row) for row in reached]
        return pd.Series(found)

    kept = [c for c in queries.columns if c not in ("ring", "radius")]
    return queries.select(*kept, F.explode(within("_f", "ring", "radius")).alias("ring"))


def _close_groups(vectors: np.ndarray) -> list[np.ndarray]:
    """Row numbers in groups of close vectors, halved along their widest feature until small enough."""
    large, groups = [np.arange(len(vectors))], []
    while large:
        rows = large.pop()
        if len(rows) <= GROUP_ROWS:
            groups.append(rows)
            continue
        part = vectors[rows]
        order = np.argpartition(part[:, np.ptp(part, axis=0).argmax()], len(rows) // 2)
        large += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return groups


def _left(q: np.ndarray) -> np.ndarray:
    """``_left(q) @ _right(r).T`` are the squared distances, but for rounding: |q|^2 + |r|^2 - 2 q r."""
    return np.column_stack([-2 * q, np.ones(len(q)), (q * q).sum(axis=1)])


def _right(r: np.ndarray) -> np.ndarray:
    return np.column_stack([r, (r * r).sum(axis=1), np.ones(len(r))])


def _best(at: np.ndarray, there: np.ndarray, distance: np.ndarray, k: int) -> np.ndarray:
    """Which k pairs are best for each ``at``, in order; ties go to the smaller ``there``."""
    order = np.lexsort((there, distance, at))
    at = at[order]
    return order[np.arange(len(at)) - np.searchsorted(at, at) < k]


def _tile_top_k(k: int):
    def run(queries: pd.DataFrame, refs: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if not queries.empty and not refs.empty:
            q = np.stack(queries["_f"].to_numpy()).astype(np.float64)
            r = np.stack(refs["_f"].to_numpy()).astype(np.float64)
            qid, rid = queries["_id"].to_numpy(np.int64), refs["_id"].to_numpy(np.int64)
            within = queries["within"].to_numpy(np.float64) + SLACK
            groups = _close_groups(r)
            low, high = (np.array([pick(r[g], axis=0) for g in groups]) for pick in (np.min, np.max))
            sizes = np.array([len(g) for g in groups])
            left, right = _left(q), _right(r)
            rounding = 1e-13 * (np.fmax.reduce(left[:, -1]) + np.fmax.reduce(right[:, -2]))
            for asked in _close_groups(q):
                part, reach = q[asked], within[asked]
                apart = box_distances(part.min(axis=0)[None], part.max(axis=0)[None], low, high)[0]
                nearest = np.argsort(apart, kind="stable")
                nearest = nearest[:np.searchsorted(np.cumsum(sizes[nearest]), max(k, FIRST_ROWS)) + 1]
                if not apart[nearest[0]] <= reach.max():
                    continue
                if sizes[nearest].sum() >= k:
                    squares = left[asked] @ right[np.concatenate([groups[g] for g in nearest])].T
                    kth = np.partition(squares, k - 1, axis=1)[:, k - 1]
                    reach = np.fmin(np.sqrt(np.maximum(kth, 0) + rounding) + SLACK, reach)
                near = np.concatenate([groups[g] for g in np.flatnonzero(apart <= reach.max())])
                # The matrix product only leaves out what is too far away; the others get their exact distance.
                close = left[asked] @ right[near].T <= (reach * reach + rounding)[:, None]
                at, there = np.divmod(np.flatnonzero(close), len(near))
                at, there = asked[at], near[there]
                squares = np.zeros(len(at))
                for j in range(q.shape[1]):
                    squares += (q[at, j] - r[there, j]) ** 2
                distance = np.sqrt(squares)  # ranked by distance, as squares can differ where distances are equal
                keep = np.flatnonzero(distance <= within[at])
                keep = keep[_best(at[keep], rid[there[keep]], distance[keep], k)]
                found.append((qid[at[keep]], rid[there[keep]], distance[keep]))
        return pd.DataFrame(dict(zip(("qid", "rid", "distance"), map(np.concatenate, zip(*found)))))
    return run


def _searched(queries: DataFrame, points: DataFrame, k: int, block_rows: int) -> DataFrame:
    """The k best points of its ring for each query row, as far as they lie ``within`` its distance.

    Both sides have _id, _f and ring.
    """
    blocks = queries.groupBy("ring").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("_blocks"))
    blocks = F.broadcast(blocks)  # a row per ring, as in the index
    dealt = queries.join(blocks, "ring").withColumn("_block", F.pmod(F.xxhash64("_id"), F.col("_blocks")).cast("int"))
    copied = points.join(blocks, "ring").withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return (dealt.select("_id", "_f", "within", "ring", "_block").groupBy("ring", "_block")
            .cogroup(copied.select("_id", "_f", "ring", "_block").groupBy("ring", "_block"))
            .applyInPandas(_tile_top_k(k), _TILE_SCHEMA))


def _first_of_each(rows: DataFrame) -> DataFrame:
    """Each distinct vector (_f) with its smallest id (_id)."""
    return rows.groupBy("_f").agg(F.min("_id").alias("_id")).checkpoint(eager=True)


def _distinct_vectors(rows: DataFrame, ids: int) -> DataFrame:
    """Each distinct vector (_f) with its smallest id (_id) and its ``ids`` smallest ones (_ids)."""
    rank = F.row_number().over(Window.partitionBy("_f").orderBy("_id"))
    return rows.withColumn("_n", rank).where(F.col("_n") <= ids).groupBy("_f").agg(
        F.min("_id").alias("_id"), F.array_sort(F.collect_list("_id")).alias("_ids")).checkpoint(eager=True)


def _ranked(rows: DataFrame, asked: DataFrame, points: DataFrame, found: DataFrame, k: int,
            exclude_self: bool = False) -> DataFrame:
    """The k best reference rows of every query row, from pairs of distinct vectors (qid, rid, distance).

    Each of the k best rows has one of the k vectors that are best by (distance, smallest id).
    """
    wanted = k + 1 if exclude_self else k
    best = Window.partitionBy("qid").orderBy("distance", "rid")
    vectors = found.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= wanted)
    near = vectors.join(points.select(F.col("_id").alias("rid"), "_ids"), "rid").select(
        F.col("qid").alias("_first"), "distance", F.explode("_ids").alias("_rid"))
    near = near.groupBy("_first").agg(F.array_sort(F.collect_list(F.struct("distance", "_rid"))).alias("_near"))
    answers = asked.select("_f", F.col("_id").alias("_first")).join(near, "_first").select("_f", "_near")
    others = F.filter("_near", lambda n: n["_rid"] != F.col("_id")) if exclude_self else F.col("_near")
    return (rows.join(answers, "_f").select(F.col("_id").alias("qid"), F.posexplode(F.slice(others, 1, k)))
            .select("qid", (F.col("pos") + 1).alias("rank"), F.col("col._rid").alias("rid"),
                    F.col("col.distance").alias("distance")))


def nearest_neighbours(queries: DataFrame, refs: DataFrame, k: int = 5, query_id: str = "qid",
                       ref_id: str = "rid", features: str = "features", exclude_self: bool = False,
                       block_rows: int = EXACT_BLOCK_ROWS) -> DataFrame:
    """Exact k nearest reference rows per query row: (qid, rank, rid, distance).

    Rows whose features contain NULL are left out. With ``exclude_self`` a row
    is not its own neighbour.
    """
    rows = _rounded(queries, query_id, features)
    wanted = k + 1 if exclude_self else k  # the row itself may take one place
    points = _distinct_vectors(_rounded(refs, ref_id, features), wanted)
    own = points.select(F.col("_f").alias("_f"), F.col("_id").alias("_id"))  # new columns, as both sides are joined
    asked = own if queries is refs and query_id == ref_id else _first_of_each(rows)
    if points.isEmpty() or asked.isEmpty():
        return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    index, placed = build_index(points.select("_id", "_f"), block_rows, 2 * block_rows)
    starts = own_ring(asked, index, wanted).withColumn("within", F.col("radius")).checkpoint(eager=True)
    near = _searched(starts, placed, wanted, block_rows).checkpoint(eager=True)
    kth = near.groupBy(F.col("qid").alias("_id")).agg(
        F.when(F.count(F.lit(1)) >= wanted, F.max("distance")).alias("_kth"))
    radius = F.least("radius", F.coalesce("_kth", F.lit(math.inf)))
    reached = starts.join(kth, "_id", "left").select("_id", "_f", "ring", radius.alias("radius"), radius.alias("within"))
    visits = other_rings(reached, index).checkpoint(eager=True)
    found = near.union(_searched(visits, placed, wanted, block_rows))
    return _ranked(rows, asked, points, found, k, exclude_self)


def approximate_neighbours(queries: DataFrame, refs: DataFrame, k: int = 5, query_id: str = "qid",
                           ref_id: str = "rid", features: str = "features", probes: int = 12,
                           block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Approximate k nearest neighbours: (qid, rank, rid, distance).

    A query looks into the ``probes`` rings that may come closest to it and into
    further ones until they hold ``k`` rows, so it gets ``k`` neighbours whenever
    there are as many.
    """
    rows = _rounded(queries, query_id, features)
    points, asked = _distinct_vectors(_rounded(refs, ref_id, features), k), _first_of_each(rows)
    if points.isEmpty() or asked.isEmpty():
        return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    index, placed = build_index(points.select("_id", "_f"), block_rows, 2 * block_rows)

    @F.pandas_udf("array<int>")
    def visited(vectors: pd.Series) -> pd.Series:
        found = []
        for block in _matrices(vectors, len(index.cell)):
            far = index.distances(block)
            order = np.lexsort((far[:, index.cell], index.nearest_possible(block, far)), axis=1)
            enough = (np.cumsum(index.rows[order], axis=1) < k).sum(axis=1) + 1
            found += [ring[:max(probes, n)] for ring, n in zip(order, enough, strict=True)]
        return pd.Series(found)

    visits = asked.select("_id", "_f", F.lit(math.inf).alias("within"),
                          F.explode(visited("_f")).alias("ring")).checkpoint(eager=True)
    return _ranked(rows, asked, points, _searched(visits, placed, k, block_rows), k)
