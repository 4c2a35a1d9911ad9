"""Exact nearest vectors by inner product, with most candidates ruled out by pivots.

The distances of every vector to some pivots are computed once.  Together they
fix the vector's projection on the space that the pivots span, and the length
of what is left of it.  Two projections and two lengths bound an inner product
from above.  A query looks at candidates in order of that bound and stops when
no later one can enter its result; what it must beat from the start is its
result among a few hundred vectors.

Vectors are packed into blocks, each block of queries meets each block of
candidates in one task, and the best few of every meeting are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyfeed.session import materialize

QUERIES, CANDIDATES, STEP = 512, 2048, 64
#: Vectors that every query is compared with first.
FIRST = 512
#: The limit of a query that has not met enough vectors yet.
NONE = np.iinfo(np.int64).min


class Pivots:
    """What the distances to ``pivots`` (one a row) tell about other vectors."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots.astype(float)
        left, sizes, _ = np.linalg.svd(self.pivots, full_matrices=False)
        # Directions in which the pivots hardly differ would only add rounding errors.
        clear = sizes > 1e-3 * max(sizes.max(initial=0.0), 1e-300)
        self.turn = left[:, clear] / sizes[clear]

    def place(self, x: np.ndarray) -> np.ndarray:
        """Each vector's projection, then the length of the rest; the products of two such rows bound inner products."""
        x = x.astype(float)
        squares = (x ** 2).sum(axis=1)
        far = np.stack([((x - p) ** 2).sum(axis=1) for p in self.pivots], axis=1)
        seen = (squares[:, None] + (self.pivots ** 2).sum(axis=1) - far) / 2 @ self.turn
        return np.column_stack([seen, np.sqrt(np.maximum(squares - (seen ** 2).sum(axis=1), 0))])


def first_limits(ids: np.ndarray, x: np.ndarray, first_ids: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th best score of each query among the ``first`` vectors, which its result cannot fall below."""
    if len(first) < k:
        return np.full(len(x), NONE)
    scores = np.where(ids[:, None] == first_ids, NONE, x @ first.T)
    return np.partition(scores, len(first) - k, axis=1)[:, -k]


def best_of_block(query: int, q: np.ndarray, limit: int, bounds: np.ndarray, ids: np.ndarray, x: np.ndarray,
                  k: int) -> tuple[np.ndarray, int]:
    """``(-score, id)`` of up to ``k`` candidates that may be in the query's result, and how many were scored."""
    order = np.flatnonzero((bounds >= limit) & (ids != query))
    order = order[np.argsort(-bounds[order])]
    top, scored = np.zeros((0, 2), np.int64), 0
    for lo in range(0, len(order), STEP):
        if len(top) == k and bounds[order[lo]] < -top[-1, 0]:
            break
        near = order[lo:lo + STEP]
        scored += len(near)
        top = np.concatenate([top, np.stack([-(x[near] @ q), ids[near]], axis=1)])
        top = top[np.lexsort((top[:, 1], top[:, 0]))[:k]]
    return top, scored


def upper_bounds(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """No inner product of a query and a candidate is above its bound, rounding included."""
    sizes = np.sqrt((q ** 2).sum(axis=1))[:, None] * np.sqrt((c ** 2).sum(axis=1))
    return q @ c.T + 1e-9 * sizes + 1


def _pack(pivots: Pivots, width: int, first_ids: np.ndarray, first: np.ndarray, k: int):
    """One row for a block: ids, whole-number vectors, their places among the pivots, and limits where ``k`` is not 0."""
    def run(table: pa.Table) -> pa.Table:
        lengths = np.array([len(v) for v in table.column("v")])
        x = np.zeros((table.num_rows, width), np.int64)
        x[np.arange(width) < lengths[:, None]] = table.column("v").combine_chunks().flatten().to_numpy()
        ids = table.column("vec_id").to_numpy()
        limits = first_limits(ids, x, first_ids, first, k) if k else np.zeros(0, np.int64)
        return pa.table({"block": table.column("block")[:1], **{n: pa.array([m.tobytes()], pa.binary()) for n, m in (
            ("ids", ids), ("vectors", x), ("places", pivots.place(x)), ("limits", limits))}})
    return run


def _best(k: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in b.to_pylist():
                qi, limits, ci = (np.frombuffer(r[n], np.int64) for n in ("q_ids", "q_limits", "ids"))
                q, c = (np.frombuffer(r[n], np.int64).reshape(-1, width) for n in ("q_vectors", "vectors"))
                bounds = upper_bounds(*(np.frombuffer(r[n], float).reshape(len(i), -1) for n, i in (
                    ("q_places", qi), ("places", ci))))
                out = []
                for i, query in enumerate(qi):
                    top, _ = best_of_block(query, q[i], limits[i], bounds[i], ci, c, k)
                    out.append(np.column_stack([np.full(len(top), query), top[:, 1], -top[:, 0]]))
                found = np.concatenate(out)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found.T], ["query_id", "vec_id", "score"])
    return run


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 5, scale: float = 256.0, pivots: int = 48) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` other vectors with the largest inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; rows that meet the SQL
    condition ``is_query`` are the queries.  Components become whole numbers,
    ``floor(scale * x)``, and scores are exact as long as they fit 64 bits;
    equal scores go to the smaller ``vec_id``.  Vectors that are null or hold a
    null, infinite or undefined component take no part, nor do rows without an
    id; shorter vectors count as filled up with zeros.  Rows with a query's own
    id are never its result.  Fewer than ``k`` others give fewer rows.  A
    repeated row takes a rank for each time it stands there; a query whose id
    repeats is answered once, for the smallest of its vectors.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    own = materialize(vectors.where(F.col("vec_id").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v"), F.expr(is_query).alias("asks")), "whole-vectors")
    rows, asking, width = own.agg(F.count("*"), F.count_if("asks"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    width = max(width, 1)
    picked = own.orderBy(F.xxhash64("vec_id"), "vec_id", "v").limit(max(FIRST, pivots)).select("vec_id", "v").collect()
    first = np.zeros((len(picked), width), np.int64)
    for i, r in enumerate(picked):
        first[i, :len(r["v"])] = r["v"]
    first_ids = np.array([r["vec_id"] for r in picked], np.int64)
    table = Pivots(first[:pivots] if picked else np.zeros((1, width)))

    def blocks(of: DataFrame, count: int, size: int, limits: int) -> DataFrame:
        return of.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(-(-max(count, 1) // size)))).groupBy(
            "block").applyInArrow(_pack(table, width, first_ids, first, limits),
                                  "block long, ids binary, vectors binary, places binary, limits binary")

    asked = blocks(own.where("asks").groupBy("vec_id").agg(F.min("v").alias("v")), asking, QUERIES, k).select(
        F.col("block").alias("q"), *[F.col(c).alias(f"q_{c}") for c in ("ids", "vectors", "places", "limits")])
    against = blocks(own, rows, CANDIDATES, 0).drop("limits").withColumn("q", F.explode(F.sequence(
        F.lit(0), F.lit(-(-max(asking, 1) // QUERIES) - 1)).cast("array<long>")))
    meetings = against.join(asked, "q").repartition("block", "q")
    found = meetings.mapInArrow(_best(k, width), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
