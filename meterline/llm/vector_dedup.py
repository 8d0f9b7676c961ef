"""Near-duplicate vectors by navigable small-world graphs, one per shard.

Equal vectors first become one entry. Entries are dealt to shards of bounded size, and each shard
builds a hierarchical graph: every vector links to near but mutually distant neighbours, and a few
vectors also stand on sparser upper levels, where a search begins. Graphs are stored once in the shared
scratch folder. Each search task loads them one after another and looks its own entries up in every one. A search keeps a beam of the best entries seen; while the beam's end is still above
the wanted cosine, or an audit of some queries against the whole shard finds too few of the true
links, the beam is doubled. Found pairs are confirmed by cosine in double precision.

Searches run side by side: one step expands the best open entry of every query of a block.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.components import connected_components, spanning_links
from meterline.session import cut_lineage, read_table, scratch_path
from meterline.sources.arrow_files import open_folder

SHARD_ROWS = 50_000
QUERY_ROWS = 12_000
NEIGHBOURS = 16
BUILD_BEAM = 48
FIRST_BEAM = 32
AUDITED = 48
RECALL = 0.995
QUERIES_AT_ONCE = 2048
#: Opening one entry of a beam takes about as long as comparing this many entries in one product.
WHOLE_SHARD = 256


def cosines_of_pairs(left: np.ndarray, a: np.ndarray, right: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of the unit vectors ``left[a]`` and ``right[b]``, for a part of the pairs at a time."""
    parts = [
        np.einsum("nd,nd->n", left.take(a[i : i + 4096], axis=0), right.take(b[i : i + 4096], axis=0))
        for i in range(0, len(a), 4096)
    ]
    return np.concatenate(parts or [np.zeros(0)])


class Graph:
    """A hierarchical small-world graph over unit vectors; level 0 holds all of them."""

    def __init__(self, vectors: np.ndarray, seed: int = 5):
        self.vectors = vectors.astype(np.float32)
        n = len(vectors)
        height = np.random.default_rng(seed).geometric(1 - 1 / NEIGHBOURS, n) - 1
        self.order = np.argsort(-height, kind="stable")  # upper levels are prefixes of this order
        self.vectors = self.vectors[self.order]
        height = height[self.order]
        self.sizes = [int((height >= level).sum()) for level in range(height[0] + 1)] if n else []
        self.links = [np.full((size, 2 * NEIGHBOURS), -1, dtype=np.int32) for size in self.sizes]
        for level in range(len(self.sizes)):
            self._build(level)

    def _build(self, level: int) -> None:
        """Insert the level's vectors in growing batches, each searched in the graph so far."""
        size, links = self.sizes[level], self.links[level]
        done = min(size, 256)
        self._connect(links, np.arange(done), np.broadcast_to(np.arange(done), (done, done)))
        while done < size:
            stop = min(size, done + min(done, 1024))
            new = np.arange(done, stop)
            found, _ = self._beam(links, self.vectors[new], np.zeros((len(new), 1), dtype=np.int32), BUILD_BEAM, done)
            near = self.vectors[new] @ self.vectors[new].T
            k = min(NEIGHBOURS, len(new))
            beside = new[np.argpartition(-near, k - 1, axis=1)[:, :k]]
            self._connect(links, new, np.hstack([found, beside]))
            done = stop

    def _connect(self, links: np.ndarray, new: np.ndarray, candidates: np.ndarray) -> None:
        """Link new entries to diverse candidates, and those back, keeping the nearest when full."""
        back_from, back_to = [], []
        for start in range(0, len(new), 256):
            own, near = new[start : start + 256], candidates[start : start + 256]
            cosine = np.einsum("qd,qcd->qc", self.vectors[own], self.vectors[near])
            cosine[(near < 0) | (near == own[:, None])] = -2
            best = np.argsort(-cosine, axis=1)[:, : 3 * NEIGHBOURS]
            near, cosine = np.take_along_axis(near, best, 1), np.take_along_axis(cosine, best, 1)
            between = np.einsum("qad,qbd->qab", self.vectors[near], self.vectors[near])
            chosen = np.zeros(near.shape, dtype=bool)
            count = np.zeros(len(near), dtype=int)
            for c in range(near.shape[1]):
                closer = (between[:, c, :c] > cosine[:, c, None]) & chosen[:, :c]
                chosen[:, c] = (cosine[:, c] > -2) & ~closer.any(axis=1) & (count < NEIGHBOURS)
                count += chosen[:, c]
            # The nearest entries are linked in any case, so tight groups stay whole.
            chosen[:, :4] |= cosine[:, :4] > -2
            row, column = np.nonzero(chosen)
            back_from.append(own[row])
            back_to.append(near[row, column])
        a, b = np.concatenate(back_from), np.concatenate(back_to)
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        touched = np.flatnonzero(np.bincount(source))
        old = links[touched]
        source = np.concatenate([source, np.repeat(touched, old.shape[1])])
        target = np.concatenate([target, old.ravel()])
        both = np.sort((source.astype(np.int64) << 32 | target)[target >= 0])
        both = both[np.diff(both, prepend=-1) > 0]  # each pair once
        source, target = both >> 32, both & 0xFFFFFFFF
        cosine = cosines_of_pairs(self.vectors, source, self.vectors, target)
        target = target[np.lexsort([-cosine, source])]  # the sources are in order already
        _, begins, count = np.unique(source, return_index=True, return_counts=True)
        place = np.arange(len(source)) - np.repeat(begins, count)
        count = np.repeat(count, count)
        width = links.shape[1]
        # A full entry keeps its nearest half and an even choice of the others.
        far = width // 2 + ((place - width // 2) * (width - width // 2)) // np.maximum(count - width // 2, 1)
        slot = np.where((count > width) & (place >= width // 2), far, place)
        links[touched] = -1
        links[source[::-1], slot[::-1]] = target[::-1]

    def _beam(
        self, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best entries for each query: numbers (-1 where fewer) and cosines."""
        parts = [
            self._search(links, queries[i : i + 512], entries[i : i + 512], beam, size) for i in range(0, len(queries), 512)
        ]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _search(self, links, queries, entries, beam, size):
        q = len(queries)
        ids = np.full((q, beam), -1, dtype=np.int32)
        cosines = np.full((q, beam), -2, dtype=np.float32)
        opened = np.zeros((q, beam), dtype=bool)
        seen = np.zeros((q, size + 1), dtype=bool)  # the last column stands for "no entry"
        seen[:, size] = True
        fresh = entries[:, :beam]
        live = np.arange(q)
        while len(live):
            rows = live[:, None]
            fresh = np.sort(np.where((fresh < 0) | (fresh >= size), size, fresh), axis=1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = size
            fresh[seen.take(rows * (size + 1) + fresh)] = size
            seen[rows, fresh] = True
            # Most neighbours were met before: only new entries are compared, in as few columns as hold them.
            fresh = np.sort(fresh, axis=1)[:, : max(1, (fresh < size).sum(axis=1).max())]
            known = fresh == size
            row, column = np.nonzero(~known)
            cosine = np.full(fresh.shape, -2, dtype=np.float32)
            cosine[row, column] = cosines_of_pairs(queries, live[row], self.vectors, fresh[row, column])
            all_ids = np.hstack([ids[live], np.where(known, -1, fresh)])
            all_cosines = np.hstack([cosines[live], cosine])
            all_opened = np.hstack([opened[live], known])
            best = np.argpartition(-all_cosines, beam - 1, axis=1)[:, :beam]
            ids[live] = np.take_along_axis(all_ids, best, 1)
            cosines[live] = np.take_along_axis(all_cosines, best, 1)
            opened[live] = np.take_along_axis(all_opened, best, 1) | (ids[live] < 0)
            score = np.where(opened[live], -3, cosines[live])
            # Each step opens the two best unopened entries of every query.
            top = np.argpartition(-score, 1, axis=1)[:, :2] if beam > 1 else np.zeros((len(live), 1), dtype=int)
            usable = np.take_along_axis(score, top, 1) > -3
            going = usable.any(axis=1)
            live, top, usable = live[going], top[going], usable[going]
            opened[live[:, None], top] = True
            fresh = np.where(usable[:, :, None], links[ids[live[:, None], top]], -1).reshape(len(live), top.shape[1] * links.shape[1])
        return ids, cosines

    def nearest(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Descend the levels, then search level 0 with the full beam; original numbers."""
        entries = np.zeros((len(queries), 1), dtype=np.int32)
        for level in range(len(self.sizes) - 1, 0, -1):
            found, cosine = self._beam(self.links[level], queries, entries, 4, self.sizes[level])
            entries = found
        ids, cosines = self._beam(self.links[0], queries, entries, beam, self.sizes[0])
        return np.where(ids >= 0, self.order[np.maximum(ids, 0)], -1), cosines


def search_wider(
    graph: Graph, vectors: np.ndarray, queries: np.ndarray, near: float, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, entry) found from a first beam, doubled for queries whose beam ends above ``near``.

    A beam that would open so many entries that comparing all of them costs less becomes the whole shard.
    """
    found_q, found_e, waiting = [], [], np.arange(len(queries))
    while len(waiting) and (beam <= FIRST_BEAM or WHOLE_SHARD * beam < len(vectors)):
        ids, cosines = graph.nearest(queries[waiting].astype(np.float32), beam)
        cut_off = cosines.min(axis=1) >= near
        row, column = np.nonzero((cosines >= near) & (ids >= 0) & ~cut_off[:, None])
        found_q.append(waiting[row])
        found_e.append(ids[row, column])
        waiting, beam = waiting[cut_off], max(2 * beam, FIRST_BEAM + 1)
    for start in range(0, len(waiting), 128):
        own = waiting[start : start + 128]
        row, entry = np.nonzero(queries[own] @ vectors.T >= near)
        found_q.append(own[row])
        found_e.append(entry)
    return np.concatenate(found_q), np.concatenate(found_e)


def linked(graph: Graph, vectors: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, entry) of cosine ``least`` or more; ``vectors`` are the graph's, in double precision."""
    audited = np.unique(np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int))
    true_links = (queries[audited] @ vectors.T >= least).sum()
    beam = min(FIRST_BEAM, len(vectors))
    while True:
        q, e = search_wider(graph, vectors, queries, least - 1e-5, beam)
        exact = cosines_of_pairs(queries, q, vectors, e)
        q, e = q[exact >= least], e[exact >= least]
        if np.isin(q, audited).sum() >= RECALL * true_links or beam >= len(vectors):
            return q, e
        beam = min(max(2 * beam, FIRST_BEAM + 1), len(vectors))


def unit_vectors(rows: pd.DataFrame) -> np.ndarray:
    """Vectors of equal length scaled to unit length in double precision."""
    vectors = np.stack(rows.vector.to_numpy()).astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_graphs(root: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Store a shard's graphs under ``root``, one for each vector length, with the ids, copies and vectors they hold."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        folder, names = open_folder(root), []
        folder.create_dir(".", recursive=True)
        for _, own in rows.groupby(rows.vector.map(len)):
            own = own.sort_values("id")
            vectors = unit_vectors(own)
            names.append(uuid.uuid4().hex)  # a repeated task writes files of its own
            with folder.open_output_stream(names[-1]) as out:
                pickle.dump((own.id.to_numpy(), own.copies.to_numpy(), vectors, Graph(vectors)), out, protocol=5)
        return pd.DataFrame({"name": names})

    return build


def _search_graphs(root: str, names: list[str], least: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Look a task's entries up in every stored graph, holding one graph at a time."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        queries, folder = pd.concat(parts), open_folder(root)
        lengths = queries.vector.map(len)
        for name in names:
            with folder.open_input_stream(name) as stored:
                others, copies, vectors, graph = pickle.load(stored)
            own = queries[lengths == vectors.shape[1]]
            # A part of the queries at a time, so that one large group never holds all its pairs in memory.
            for start in range(0, len(own), QUERIES_AT_ONCE):
                part = own.iloc[start : start + QUERIES_AT_ONCE]
                ids = part.id.to_numpy()
                q, e = linked(graph, vectors, unit_vectors(part), least)
                links = np.bincount(q, copies[e], minlength=len(ids)).astype(np.int64)
                yield pd.DataFrame({"a": ids, "b": ids, "links": links})
                pairs = np.array(spanning_links(ids[q], others[e]), np.int64).reshape(-1, 2)
                yield pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1], "links": 0})

    return search


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.9) -> DataFrame:
    """Groups of vectors whose cosine is at least ``least``.

    Returns one row per input row: vec_id, n_links (other vectors linked directly), component_id
    (least vec_id reachable) and kept (whether it is that one). A vector that is null, zero, or holds
    null or non-finite parts links with nothing, and so does a row without vec_id. Vectors of
    different lengths never link.
    """
    parts = F.col("embedding").cast("array<double>")
    valid = (F.size(parts) > 0) & F.forall(parts, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    valid = F.coalesce(valid, F.lit(False)) & F.exists(parts, lambda x: x != 0) & F.col("vec_id").isNotNull()
    entry = F.when(valid, F.xxhash64(parts))
    rows = cut_lineage(embeddings.select("vec_id", F.coalesce(parts, F.array().cast("array<double>")).alias("vector"), entry.alias("entry")))
    counts = rows.where("entry is not null").groupBy("entry").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    counts = cut_lineage(counts)
    first = rows.where("entry is not null").join(counts.select("entry", "first", "copies"), "entry").where("vec_id = first")
    entries = cut_lineage(first.dropDuplicates(["entry"]).select(F.col("first").alias("id"), "copies", "vector"))
    lone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    total = entries.count()
    if not total:
        return lone
    shards = -(-total // SHARD_ROWS)
    blocks = max(-(-total // QUERY_ROWS), min(-(-total // QUERIES_AT_ONCE), embeddings.sparkSession.sparkContext.defaultParallelism))
    root = scratch_path(embeddings.sparkSession, "vector-graphs")
    shard = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards)).cast("int")
    graphs = entries.withColumn("shard", shard).groupBy("shard").applyInPandas(_build_graphs(root), "name string")
    names = sorted(row["name"] for row in graphs.collect())  # one name a graph
    asked = entries.select("id", "vector").repartition(blocks, "id")
    found = asked.mapInPandas(_search_graphs(root, names, least), "a long, b long, links long")
    found = cut_lineage(found)
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    components = connected_components(found.where("a != b").select("a", "b"))
    labels = counts.join(links, "first", "left").join(components.withColumnRenamed("node", "first"), "first", "left")
    labels = cut_lineage(labels.select("entry", F.greatest(F.col("links") - 1, F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")))
    return rows.join(labels, "entry", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), least=0.9)
