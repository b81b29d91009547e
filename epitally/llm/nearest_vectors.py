"""Exact search for the highest inner products, through distances to pivots.

Components become whole numbers, floor(1024 * x), so scores are exact and the
same in every run. Every vector is filed under its nearest pivot and, by its
distance from it, in one of a few annuli. The triangle inequality bounds how
near a query can be to anything in an annulus, and with the largest norm in
it also how high the inner product can get:

    q.x = (|q|^2 + |x|^2 - d(q, x)^2) / 2

A query first reads its most promising annuli until it has ``k`` scores, and
then only those that could still beat the lowest of them. Nothing is skipped
that could enter the result; on vectors without structure that is everything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitally.workspace import materialize

#: One component is this many steps to the unit.
SCALE = 1024
PIVOTS = 16
ANNULI = 8
#: Vectors, and queries, that one task multiplies at once.
BLOCK_ROWS = 1024

Batches = Iterator[pa.RecordBatch]


def _whole(vectors: DataFrame) -> DataFrame:
    """vec_id, dimension and packed whole-number components of the usable ``vectors``."""

    def pack(batches: Batches) -> Batches:
        for batch in batches:
            lists = batch.column(1)
            first = lists.offsets.to_numpy()
            values = np.floor(SCALE * lists.values.to_numpy(zero_copy_only=False))
            packed = [values[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(first)), pa.array(packed, pa.binary())],
                names=["vec_id", "size", "vector"],
            )

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return usable.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).mapInArrow(
        pack, "vec_id long, size int, vector binary"
    )


def _matrix(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype=np.float64).reshape(len(packed), -1)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1)[None] - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    sizes = batch.column(1).to_numpy()
    for size in np.unique(sizes):
        yield int(size), batch.filter(pa.array(sizes == size))


def _filed(whole: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Add each vector's nearest pivot, distance from it and squared norm."""

    def file(batches: Batches) -> Batches:
        for batch in batches:
            for size, part in _by_size(batch):
                rows = _matrix(part.column(2).to_pylist())
                pivot, distance = np.zeros(len(rows), dtype=np.int64), np.zeros(len(rows))
                if size in pivots:
                    every = _distances(rows, pivots[size])
                    pivot = every.argmin(1)
                    distance = every.min(1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(pivot), pa.array(distance), pa.array((rows**2).sum(1))],
                    names=["vec_id", "size", "vector", "pivot", "distance", "norm"],
                )

    return whole.mapInArrow(
        file, "vec_id long, size int, vector binary, pivot long, distance double, norm double"
    )


def _visits(queries: DataFrame, pivots: dict[int, np.ndarray], annuli: np.ndarray, k: int, seeded: bool) -> DataFrame:
    """Which annuli each query reads: at first the likeliest that hold enough
    vectors; once it has a ``least`` score, all others that could reach it."""

    def visit(batches: Batches) -> Batches:
        for batch in batches:
            for size, part in _by_size(batch):
                own = annuli[annuli["size"] == size]
                rows = _matrix(part.column(2).to_pylist())
                norms = (rows**2).sum(1)
                gap = np.zeros((len(rows), len(own)))
                if size in pivots:
                    away = _distances(rows, pivots[size])[:, own["pivot"]]
                    # A little less than the true gap, for rounding in square roots.
                    gap = np.maximum(0, np.maximum(away - own["far"], own["near"] - away) - 1e-3)
                best = (norms[:, None] + own["norm"] - gap**2) / 2 + 1
                order = np.argsort(-best, axis=1, kind="stable")
                before = np.cumsum(own["rows"][order], axis=1) - own["rows"][order]
                first = np.zeros(best.shape, dtype=bool)
                np.put_along_axis(first, order, before <= k, axis=1)
                least = np.full(len(rows), -np.inf)
                if seeded:
                    least = part.column(3).to_numpy(zero_copy_only=False)
                    first = ~first & (best >= np.where(np.isnan(least), -np.inf, least)[:, None])
                at, cell = np.nonzero(first)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(at)),
                        part.column(2).take(pa.array(at)),
                        pa.array(own["cell"][cell]),
                        pa.array(np.nan_to_num(least[at], nan=-np.inf)),
                    ],
                    names=["query_id", "vector", "cell", "least"],
                )

    return queries.mapInArrow(visit, "query_id long, vector binary, cell long, least double")


def _multiplied(visits: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """Each query's best ``k`` scores within each block of the annuli it visits."""
    part = F.pmod(F.xxhash64("query_id"), F.ceil(F.col("queries") / BLOCK_ROWS))
    sizes = visits.groupBy("cell").agg(F.count("*").alias("queries"))
    asked = (
        visits.join(F.broadcast(sizes), "cell")
        .groupBy("cell", part.alias("part"))
        .agg(F.collect_list(F.struct("query_id", "least", "vector")).alias("asked"))
    )

    def multiply(batches: Batches) -> Batches:
        for batch in batches:
            for asked, held in zip(batch.column(0), batch.column(1), strict=True):
                asked, held = asked.values, held.values
                ids = held.field("vec_id").to_numpy()
                names, least = asked.field("query_id").to_numpy(), asked.field("least").to_numpy()
                scores = _matrix(asked.field("vector").to_pylist()) @ _matrix(held.field("vector").to_pylist()).T
                scores[names[:, None] == ids[None]] = -np.inf
                found = []
                for i, row in enumerate(scores):
                    hits = np.flatnonzero((row >= least[i]) & (row > -np.inf))
                    if len(hits) > k:
                        hits = hits[np.lexsort((ids[hits], -row[hits]))[:k]]
                    found.append(np.stack([np.full(len(hits), i), hits]))
                at, hits = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[at]), pa.array(ids[hits]), pa.array(scores[at, hits].astype(np.int64))],
                    names=["query_id", "vec_id", "score"],
                )

    return asked.join(blocks, "cell").select("asked", "held").mapInArrow(
        multiply, "query_id long, vec_id long, score long"
    )


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def highest_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each of ``queries``.

    Both hold ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``; ties go to the smaller vec_id, and a query's
    own vec_id is left out. Vectors that are null or hold a null or non-finite
    component take no part, nor do rows without a vec_id. Vectors are compared
    with those of their own length. Repeated queries are answered once. Scores
    are exact below 2**53.
    """
    whole = materialize(_whole(vectors), "whole-vectors")
    sample = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = {r.size: _matrix([p.vector for p in sample if p.size == r.size]) for r in sample}
    filed = materialize(_filed(whole, pivots), "filed-vectors")
    reach = (filed.agg(F.max("distance")).first()[0] or 0.0) + 1.0
    ring = F.floor(F.col("distance") * ANNULI / reach)
    cell = (F.col("size").cast("long") * PIVOTS + F.col("pivot")) * ANNULI + ring
    filed = filed.withColumn("cell", cell)
    # At most PIVOTS * ANNULI rows for each length of vector.
    found = filed.groupBy("cell", "size", "pivot").agg(
        F.min("distance"), F.max("distance"), F.max("norm"), F.count("*")
    )
    fields = [("cell", "i8"), ("size", "i8"), ("pivot", "i8"), ("near", "f8"), ("far", "f8"), ("norm", "f8"), ("rows", "i8")]
    annuli = np.array([tuple(r) for r in found.collect()], dtype=fields)
    blocks = materialize(
        filed.join(F.broadcast(found.select("cell", F.ceil(F.col("count(1)") / BLOCK_ROWS).alias("parts"))), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("held"))
        .select("cell", "held"),
        "vector-blocks",
    )
    asked = materialize(_whole(queries).dropDuplicates(["vec_id"]), "queries")
    first = materialize(_multiplied(_visits(asked, pivots, annuli, k, False), blocks, k), "first-hits")
    least = _ranked(first, k).groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min("score").cast("double")).alias("least")
    )
    rest = _visits(asked.join(least, "vec_id", "left"), pivots, annuli, k, True)
    hits = first.unionByName(_multiplied(rest, blocks, k))
    return _ranked(hits, k).select("query_id", "rank", "vec_id", "score")
