"""Near-duplicate vectors by navigable small-world graphs, one per shard.

Each shard of vectors gets a hierarchical graph.  Every vector searches every
shard's graph, exact cosines confirm what it finds, and linked vectors form
components.  Inside a component all cosines are then computed block by block,
so the number of links is exact.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.llm.components import connected_components
from tillsift.llm.shared import open_store, stored, work_path
from tillsift.llm.vector_search import _matrix, usable

LINKS = 16
COSINE = 0.95
SHARD_ROWS = 50_000
BLOCK_ROWS = 2_000


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors, built and searched many points at a time."""

    def __init__(self, vectors: np.ndarray, beam: int = 48, seed: int = 4):
        self.vectors = vectors.astype(np.float32)
        self.beam = beam
        count = len(vectors)
        levels = np.random.default_rng(seed).geometric(1 - 1 / LINKS, count) - 1
        order = np.argsort(-levels, kind="stable")  # top levels first, so each level grows from the one above
        self.vectors, self.order, levels = self.vectors[order], order, levels[order]
        self.sizes = [int((levels >= level).sum()) for level in range(levels[0] + 1)] if count else []
        self.graphs = [np.full((size, 2 * LINKS), -1, np.int32) for size in self.sizes]
        for level in range(len(self.sizes) - 1, -1, -1):
            done = 0
            while done < self.sizes[level]:
                upto = min(self.sizes[level], max(2 * LINKS, min(2 * done, done + 2048)))
                self._insert(level, done, upto)
                done = upto

    def _insert(self, level: int, done: int, upto: int) -> None:
        new = np.arange(done, upto)
        fresh = self.vectors[new] @ self.vectors[new].T  # points of one batch also see each other
        np.fill_diagonal(fresh, -2)
        kept = min(LINKS, len(new) - 1)
        near = np.argpartition(-fresh, kept - 1, axis=1)[:, :kept] if kept else np.zeros((len(new), 0), int)
        points, scores = near + done, np.take_along_axis(fresh, near, axis=1)
        if done:
            old, old_scores = self._search(self.vectors[new], level, self.beam, done)
            points, scores = np.concatenate([points, old], axis=1), np.concatenate([scores, old_scores], axis=1)
        self.graphs[level][new, :LINKS] = self._spread(points, scores, LINKS)
        self._link_back(level, new)

    def _spread(self, points: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
        """Pick near points that are not nearer to one another than to the new point; fill up with the nearest left."""
        order = np.argsort(-scores, axis=1)
        points, scores = np.take_along_axis(points, order, axis=1), np.take_along_axis(scores, order, axis=1)
        result = np.full((len(points), most), -1, np.int32)
        for at in range(0, len(points), 512):
            p, s = points[at : at + 512], scores[at : at + 512]
            among = np.matmul(self.vectors[p], self.vectors[p].transpose(0, 2, 1))
            chosen = np.zeros(p.shape, bool)
            for i in range(p.shape[1]):
                nearest = np.where(chosen, among[:, i], -2).max(axis=1)
                chosen[:, i] = (s[:, i] > nearest) & (s[:, i] > -2) & (chosen.sum(axis=1) < most)
            rank = np.argsort(np.where(s <= -2, 2, np.where(chosen, 0, 1)), axis=1, kind="stable")[:, :most]
            picked = np.take_along_axis(p, rank, axis=1)
            result[at : at + 512, : picked.shape[1]] = np.where(np.take_along_axis(s, rank, axis=1) > -2, picked, -1)
        return result

    def _link_back(self, level: int, new: np.ndarray) -> None:
        graph = self.graphs[level]
        source, target = np.repeat(new, LINKS), graph[new, :LINKS].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        touched, first, count = np.unique(target, return_index=True, return_counts=True)
        width = int(count.max()) if len(count) else 0
        for at in range(0, len(touched), 1024):
            rows = slice(at, at + 1024)
            incoming = np.full((len(touched[rows]), min(width, 4 * LINKS)), -1)
            for i in range(incoming.shape[1]):
                has = count[rows] > i
                incoming[has, i] = source[first[rows][has] + i]
            points = np.concatenate([graph[touched[rows]], incoming], axis=1)
            ranked = np.sort(points, axis=1)
            ranked[:, 1:][ranked[:, 1:] == ranked[:, :-1]] = -1
            scores = np.where(ranked >= 0, np.einsum("nd,nmd->nm", self.vectors[touched[rows]], self.vectors[ranked]), -2)
            graph[touched[rows]] = self._spread(ranked, scores, 2 * LINKS)

    def _search(self, wanted: np.ndarray, level: int, beam: int, limit: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Nearest ``beam`` points of a level for many vectors at once, coming down from the top."""
        entry = np.zeros((len(wanted), 1), np.int64)
        for upper in range(len(self.graphs) - 1, level, -1):
            entry = self._walk(wanted, upper, entry, 4, self.sizes[upper])[0]
        return self._walk(wanted, level, entry, beam, limit or self.sizes[level])

    def _walk(self, wanted, level, entry, beam, limit):
        found = np.full((len(wanted), beam), -1, np.int64)
        scores = np.full((len(wanted), beam), -2, np.float32)
        open_ = np.zeros((len(wanted), beam), bool)
        entry = entry[:, :beam]
        found[:, : entry.shape[1]] = np.where(entry < limit, entry, -1)
        scores[:, : entry.shape[1]] = np.where(found[:, : entry.shape[1]] >= 0, np.einsum("nd,nmd->nm", wanted, self.vectors[entry]), -2)
        open_[:] = scores > -2
        active = np.arange(len(wanted))
        while len(active):
            best = np.where(open_[active], scores[active], -3).argmax(axis=1)
            open_[active, best] = False
            steps = self.graphs[level][found[active, best]].astype(np.int64)
            steps[(steps >= limit) | (steps[:, :, None] == found[active][:, None, :]).any(axis=2)] = -1
            near = np.where(steps >= 0, np.einsum("nd,nmd->nm", wanted[active], self.vectors[steps]), -2)
            points, marks = np.concatenate([found[active], steps], axis=1), np.concatenate([scores[active], near], axis=1)
            opens = np.concatenate([open_[active], near > -2], axis=1)
            top = np.argpartition(-marks, beam - 1, axis=1)[:, :beam]
            found[active], scores[active] = np.take_along_axis(points, top, axis=1), np.take_along_axis(marks, top, axis=1)
            open_[active] = np.take_along_axis(opens, top, axis=1)
            active = active[open_[active].any(axis=1)]
        return found, scores

    def search(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found, scores = self._search(wanted.astype(np.float32), 0, self.beam)
        return np.where(found >= 0, self.order[found], -1), scores

    def audit(self, least: float, sample: int = 256) -> float:
        """Share of a sample that finds all vectors at ``least`` or above, as far as the beam holds them."""
        rows = np.random.default_rng(6).choice(len(self.vectors), min(sample, len(self.vectors)), replace=False)
        true = self.vectors[rows] @ self.vectors.T >= least
        found, scores = self._search(self.vectors[rows], 0, self.beam)
        hits = ((scores >= least) & (found >= 0)).sum(axis=1)
        return float((hits >= np.minimum(true.sum(axis=1), self.beam)).mean())


def _units(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors scaled to length 1, safely for very large and very small components."""
    rows = _matrix(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _save_shards(vectors: DataFrame, folder: str, shards: int) -> list[str]:
    """Build, audit and save one graph per shard in the shared folder; returns the files."""

    def build(rows: pa.Table) -> pa.Table:
        exact = _units(rows["vector"])
        graph = SmallWorld(exact)
        while graph.beam and graph.audit(COSINE) < 0.995:
            # Wider beams find more, at more work per search; with none, all vectors are compared.
            graph.beam = 2 * graph.beam if graph.beam < 1024 else 0
        system, root = open_store(folder)
        system.create_dir(root, recursive=True)
        name = f"{rows['shard'][0].as_py()}-{uuid.uuid4().hex}.npz"
        data = io.BytesIO()
        np.savez(data, ids=rows["id"].to_numpy(), exact=exact, order=graph.order, beam=graph.beam, **{f"graph{i}": g for i, g in enumerate(graph.graphs)})
        with system.open_output_stream(f"{root}/{name}") as out:
            out.write(data.getvalue())
        return pa.table({"path": [f"{folder}/{name}"]})

    sharded = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    return [r["path"] for r in stored(sharded.groupBy("shard").applyInArrow(build, "path string"), "graphs").collect()]


def _load(path: str) -> tuple[np.ndarray, np.ndarray, SmallWorld]:
    """A saved shard: its ids, its exact vectors and its graph."""
    system, name = open_store(path)
    with system.open_input_stream(name) as source:
        data = np.load(io.BytesIO(source.read()))
    graph = SmallWorld.__new__(SmallWorld)
    graph.order, graph.beam = data["order"], int(data["beam"])
    graph.vectors = data["exact"][graph.order].astype(np.float32)
    graph.graphs = [data[f"graph{i}"] for i in range(sum(n.startswith("graph") for n in data.files))]
    graph.sizes = [len(g) for g in graph.graphs]
    return data["ids"], data["exact"], graph


def _shard_links(wanted: np.ndarray, exact: np.ndarray, graph: SmallWorld) -> Iterator[tuple[int, np.ndarray]]:
    """Places of wanted vectors, each with the places of all vectors of a shard that it links with.

    A search that returns links only may have left out more of them, so such a
    vector is compared with the whole shard, block by block.
    """
    full = np.ones(len(wanted), bool)
    if graph.beam:
        found, scores = graph.search(wanted)
        near = (scores >= COSINE - 1e-4) & (found >= 0)
        full = near.all(axis=1)
        row, column = np.nonzero(near & ~full[:, None])
        other = found[row, column]
        link = np.einsum("nd,nd->n", wanted[row], exact[other]) >= COSINE
        places, starts = np.unique(row[link], return_index=True)
        yield from zip(places.tolist(), np.split(other[link], starts[1:]))
    rest = np.flatnonzero(full)
    for at in range(0, len(rest), 128):
        block = rest[at : at + 128]
        for place, cosines in zip(block.tolist(), wanted[block] @ exact.T):
            yield place, np.flatnonzero(cosines >= COSINE)


def _found_links(vectors: DataFrame, files: list[str]) -> DataFrame:
    """Links (a, b) that join what searching every shard with every vector links.

    Vectors of a shard that earlier links of the same task have joined are
    named by one of them, so a dense group gives about one link per member.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined: dict[str, np.ndarray] = {}
        for batch in (b for b in batches if len(b)):
            wanted, own = _units(batch.column("vector")), batch.column("id").to_numpy()
            for path in files:
                ids, exact, graph = _load(path)
                groups = joined.setdefault(path, np.arange(len(ids)))
                for at in range(0, len(own), 1024):
                    left, right = [], []
                    for place, others in _shard_links(wanted[at : at + 1024], exact, graph):
                        heads = np.unique(groups[others])
                        left.append(np.full(len(heads), own[at + place]))
                        right.append(ids[heads])
                        if len(heads) > 1:
                            groups[np.isin(groups, heads)] = heads[0]
                    if left:
                        a, b = np.concatenate(left), np.concatenate(right)
                        yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return vectors.mapInArrow(search, "a bigint, b bigint")


def _count_links(left: pa.Table, right: pa.Table) -> pa.Table:
    """Links of the left vectors among the right ones of the same component."""
    if not len(left) or not len(right):
        return pa.table({"id": np.zeros(0, np.int64), "n": np.zeros(0, np.int64)})
    left, right = left.sort_by("component"), right.sort_by("component")
    x, y, ids, others = _units(left["vector"]), _units(right["vector"]), left["id"].to_numpy(), right["id"].to_numpy()
    of, among = left["component"].to_numpy(), right["component"].to_numpy()
    total = np.zeros(len(ids), np.int64)
    for component in np.unique(of):
        mine = slice(*np.searchsorted(of, [component, component + 1]))
        theirs = slice(*np.searchsorted(among, [component, component + 1]))
        total[mine] = ((x[mine] @ y[theirs].T >= COSINE) & (ids[mine, None] != others[None, theirs])).sum(axis=1)
    return pa.table({"id": ids, "n": total})


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """Group vectors whose cosine is 0.95 or more.

    Reads ``vec_id`` and ``embedding``.  Returns one row per vector:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest vec_id reachable by links) and ``kept``.  Vectors that are null,
    zero or hold a null or non-finite component link with nothing.
    """
    spark = vectors.sparkSession
    units = stored(usable(vectors), "vectors")
    total = units.count()
    files = _save_shards(units, work_path(spark, "small-worlds"), 1 + total // SHARD_ROWS) if total else []
    tasks = max(1, min(2 * spark.sparkContext.defaultParallelism, total // 1000), total // 100_000)
    groups = stored(connected_components(stored(_found_links(units.repartition(tasks, "id"), files), "links")), "groups")

    # All links of a vector lie in its component.  Small components share a
    # task; large ones are compared block by block.
    sizes = groups.groupBy("component_id").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    together = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component_id"), F.lit(1 + total // BLOCK_ROWS))).otherwise(-1 - F.pmod("component_id", F.lit(1 << 40)))
    members = (
        groups.join(sizes, "component_id").join(units, "id")
        .select("id", "vector", F.col("component_id").alias("component"), together.alias("task"), F.pmod(F.xxhash64("id"), "blocks").alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    )
    left = members.groupBy("task", "own", "other")
    right = members.toDF("id", "vector", "component", "task", "other", "own").groupBy("task", "own", "other")
    counts = left.cogroup(right).applyInArrow(_count_links, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n_links"))
    return (
        vectors.select(F.col("vec_id").alias("id"))
        .join(groups, "id", "left").join(counts, "id", "left")
        .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
