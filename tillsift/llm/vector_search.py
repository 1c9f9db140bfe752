"""Approximate nearest neighbours by learned partitions.

The neighbour graph of a bounded sample is cut into balanced parts, and a
small classifier learns to name the parts in which a vector's neighbours lie.
Every vector is stored in its most probable part; a query visits its several
most probable parts, where exact inner products rank the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillsift.llm.shared import stored

SAMPLE = 6000
BLOCK_ROWS = 4096


@dataclass
class Router:
    """A one-layer network from a vector to part probabilities; ``probes`` parts are visited."""

    hidden: np.ndarray
    out: np.ndarray
    probes: int

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        size = np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.maximum(vectors / np.maximum(size, 1e-300) @ self.hidden, 0) @ self.out


def usable(vectors: DataFrame) -> DataFrame:
    """``id`` and ``vector`` in double precision, without null, empty or zero vectors and those with a null or non-finite component."""
    vector = F.col("embedding").cast("array<double>")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col("vec_id").alias("id"), vector.alias("vector")).filter(~bad & F.exists("vector", lambda x: x != 0))


def balanced_parts(neighbours: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 12, seed: int = 1) -> np.ndarray:
    """Cut a neighbour graph into parts of nearly equal size with many neighbours inside.

    Points move to the part that holds most of their neighbours and their
    nearest centre, strongest wishes first, as long as there is room.
    """
    rng = np.random.default_rng(seed)
    room = int(np.ceil(1.1 * len(vectors) / parts))
    centres = vectors[rng.choice(len(vectors), parts, replace=False)]
    votes = np.zeros((len(vectors), parts))
    for _ in range(rounds):
        wish = votes + 2 * vectors @ centres.T
        part = np.full(len(vectors), -1)
        free = np.full(parts, room)
        order = np.argsort(-wish, axis=1)
        waiting = np.argsort(-wish.max(axis=1))
        for choice in range(parts):
            left = []
            for point in waiting:
                want = order[point, choice]
                if free[want]:
                    part[point], free[want] = want, free[want] - 1
                else:
                    left.append(point)
            waiting = left
            if not left:
                break
        member = np.eye(parts)[part]
        centres = member.T @ vectors
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
        votes = member[neighbours].mean(axis=1)
    return part


def learn(sample: np.ndarray, parts: int, recall: float = 0.97, near: int = 20, seed: int = 2) -> Router:
    """Partition the sample's neighbour graph and train the router on it.

    The number of parts to visit is the smallest that reaches ``recall`` of
    the neighbours of sample points that were held out of training.
    """
    rng = np.random.default_rng(seed)
    scaled = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    near = min(near, len(sample) - 1)
    likeness = scaled @ sample.T
    np.fill_diagonal(likeness, -np.inf)
    neighbours = np.argpartition(-likeness, near - 1, axis=1)[:, :near] if near else np.zeros((len(sample), 0), int)
    if parts == 1 or near == 0:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros((1, 1)), 1)
    part = balanced_parts(neighbours, scaled, parts)
    goal = 0.5 * np.eye(parts)[part] + 0.5 * np.eye(parts)[part][neighbours].mean(axis=1)
    held = rng.random(len(sample)) < 0.2
    rows = np.flatnonzero(~held)
    weights = [rng.normal(0, 0.3, (sample.shape[1], 128)), rng.normal(0, 0.1, (128, parts))]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, 601):
        pick = rng.choice(rows, 256)
        inner = np.maximum(scaled[pick] @ weights[0], 0)
        logits = inner @ weights[1]
        share = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (share / share.sum(axis=1, keepdims=True) - goal[pick]) / len(pick)
        grads = [scaled[pick].T @ ((error @ weights[1].T) * (inner > 0)), inner.T @ error]
        for w, g, m, v in zip(weights, grads, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    router = Router(weights[0], weights[1], parts)
    scores = router.scores(sample)
    home = scores.argmax(axis=1)
    rank = np.argsort(np.argsort(-scores[held], axis=1), axis=1)
    needed = np.sort(np.take_along_axis(rank, home[neighbours[held]], axis=1), axis=None)
    if len(needed):
        router.probes = int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1
    return router


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(queries: DataFrame, vectors: DataFrame, k: int, parts: int = 16) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, itself excepted.

    Both tables have ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller vec_id.
    The router learns from at most 6000 vectors chosen by a hash of their id;
    every vector is stored and searchable.  Vectors that are null, zero or
    hold a null or non-finite component take no part on either side.
    """
    stored_vectors = stored(usable(vectors), "vectors")
    total = stored_vectors.count()
    place = F.pmod(F.xxhash64(F.lit(9), "id"), F.lit(1_000_000))
    sample = stored_vectors.filter(place < min(1.0, 0.9 * SAMPLE / max(total, 1)) * 1_000_000).select("vector").limit(SAMPLE).toArrow()["vector"].combine_chunks() if total else []
    router = learn(_matrix(sample), min(parts, max(1, len(sample) // 50))) if len(sample) else Router(np.zeros((1, 1)), np.zeros((1, 1)), 1)
    shared = queries.sparkSession.sparkContext.broadcast(router)

    def route(visits: int | None):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    scores = shared.value.scores(_matrix(batch.column("vector")))
                    chosen = np.argsort(-scores, axis=1)[:, : visits or shared.value.probes]
                    yield batch.append_column("parts", pa.array(list(chosen.astype(np.int32)), pa.list_(pa.int32())))

        return assign

    schema = "id bigint, vector array<double>, parts array<int>"
    # A part is cut into blocks of bounded size, and each query visits all blocks of its parts.
    blocks = 1 + total // (parts * BLOCK_ROWS)
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    homes = stored_vectors.mapInArrow(route(1), schema).select("id", "vector", F.col("parts")[0].alias("part"), block.alias("block"))
    visits = usable(queries).mapInArrow(route(None), schema).select("id", "vector", F.explode("parts").alias("part")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[], [], []]
        if len(left) and len(right):
            ids, matrix = right["id"].to_numpy(), _matrix(right["vector"].combine_chunks())
            order = np.argsort(ids)
            ids, matrix = ids[order], matrix[order]
            for at in range(0, len(left), 256):
                part = left.slice(at, 256)
                wanted = _matrix(part["vector"].combine_chunks())
                scores = wanted @ matrix.T
                own = part["id"].to_numpy()
                scores[own[:, None] == ids[None, :]] = -np.inf
                least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                for row, query in enumerate(own):
                    near = np.flatnonzero((scores[row] >= least[row] - 1e-9 * abs(least[row])) & (scores[row] > -np.inf))
                    exact = (matrix[near] * wanted[row]).sum(axis=1)
                    best = np.lexsort((near, -exact))[:k]
                    for column, values in zip(found, (np.full(len(best), query), ids[near[best]], exact[best])):
                        column.append(values)
        kinds = (np.int64, np.int64, np.float64)
        return pa.table({n: np.concatenate(c).astype(t) if c else np.zeros(0, t) for n, c, t in zip(("query_id", "vec_id", "score"), found, kinds)})

    found = visits.groupBy("part", "block").cogroup(homes.groupBy("part", "block")).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
