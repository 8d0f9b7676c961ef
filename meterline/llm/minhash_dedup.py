"""Near-duplicate documents by MinHash candidates, sequential Bayesian pruning and exact checks.

Two documents are near-duplicates when their sets of five-word shingles overlap by at least the
asked similarity. The search runs in these steps:

1. Documents with the same shingle set become one node, however many copies there are.
2. Each node gets a MinHash signature, cut into bands; nodes that agree on a band share a bucket.
3. In each bucket every node is compared with the bucket's least node. Nodes linked so far need no
   further comparison, so a large group of true near-copies costs about one comparison a node.
4. The nodes outside the bucket's main component are then compared with all others of the bucket,
   in blocks of bounded size spread over tasks. Pairs are never written out here: a first pass finds
   the nodes that any signature leaves in doubt, a second compares their full sets inside the block
   and returns only as many links as join the linked nodes.

A comparison reads the two signatures in batches and stops as soon as the posterior probability of
reaching the similarity falls below ``MISS``. Survivors are checked on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.components import connected_components, spanning_links
from meterline.llm.textblocks import block_words, text_blocks, window_hashes
from meterline.session import cut_lineage, read_table

SHINGLE_WORDS = 5
BANDS, ROWS = 20, 6
HASHES = BANDS * ROWS
BATCHES = (24, 48, 84, HASHES)
MISS = 1e-5
LEFT_BLOCK, RIGHT_BLOCK = 128, 512
MATRIX_SHINGLES = 2048
BROADCAST_IDS = 1_000_000  # 16 bytes each

_rng = np.random.default_rng(20)
_FLIPS = _rng.integers(1, 2**32, HASHES, dtype=np.uint32)
_FACTORS = _rng.integers(1, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)


def least_matches(percent: int) -> list[int]:
    """Matches needed after each batch for the similarity to stay possible.

    With a uniform prior, m matches among n hashes leave a similarity of at least t with the
    probability that a binomial of n + 1 trials of chance t is at most m.
    """
    t, needed = percent / 100, []
    for n in BATCHES:
        chance, m = 0.0, -1
        while chance < MISS:
            m += 1
            chance += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        needed.append(m)
    return needed


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; empty for a text without words."""
    for block in text_blocks(column):
        words = block_words(block, lower=True)
        for i in range(len(block)):
            yield np.unique(window_hashes(words.hashes[words.bounds[i] : words.bounds[i + 1]], SHINGLE_WORDS))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum of each hash function over the set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, dtype=np.uint32)
    for start in range(0, len(values), 512):
        part = (values[start : start + 512, None] ^ _FLIPS) * _FACTORS
        np.minimum(least, part.min(axis=0), out=least)
    return least


def fingerprint(shingles: np.ndarray) -> int | None:
    """A 63-bit number for a set; null for an empty one."""
    if not len(shingles):
        return None
    return int(shingles.sum() ^ (np.bitwise_xor.reduce(shingles) << np.uint64(1))) >> 1


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: set size, node (a 63-bit fingerprint of the set; null if empty) and signature."""
    for batch in batches:
        nodes, sizes, signatures = [], [], []
        for shingles in shingle_sets(batch["text"]):
            sizes.append(len(shingles))
            nodes.append(fingerprint(shingles))
            signatures.append(signature(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(signatures, pa.binary())],
            ["doc_id", "text_key", "n_shingles", "node", "signature"],
        )


def shared_shingles(sets: pa.Array, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of sets ``i`` with sets ``j``, by products of membership matrices."""
    sizes = np.diff(sets.offsets.to_numpy())
    _, code, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1  # a shingle of one set alone is in no intersection
    owner, common = np.repeat(np.arange(len(sets)), sizes), times[code] > 1
    owner, code = owner[common], number[code[common]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    (left, at_left), (right, at_right) = (np.unique(x, return_inverse=True) for x in (i, j))
    shared = np.zeros(len(i))
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, MATRIX_SHINGLES):
        part = slice(*np.searchsorted(code, [low, low + MATRIX_SHINGLES]))
        holds = np.zeros((len(sets), MATRIX_SHINGLES), dtype=np.float32)
        holds[owner[part], code[part] - low] = 1
        shared += (holds[left] @ holds[right].T)[at_left, at_right]
    return shared


def _compare(
    needed: list[int], result: str, percent: int = 0
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare left with right members of each block; blocks arrive whole and in order.

    ``result`` says what to return of the pairs whose signatures allow the similarity: "pairs",
    "nodes" (the nodes of any such pair), or "links" (after an exact check against ``percent``, as
    many as join the linked nodes).
    """

    def survivors(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        node = block["node"].to_numpy()
        group = block["component"].to_numpy()
        left = block["is_left"].to_numpy()
        prints = np.frombuffer(b"".join(block["signature"].to_pylist()), dtype=np.uint32).reshape(-1, HASHES)
        a, b = np.flatnonzero(left), np.flatnonzero(~left)
        i, j = np.nonzero(group[a][:, None] != group[b][None, :])
        i, j = a[i], b[j]
        matches, start = np.zeros(len(i), dtype=int), 0
        for stop, least in zip(BATCHES, needed, strict=True):
            matches += (prints[i, start:stop] == prints[j, start:stop]).sum(axis=1)
            keep = matches >= least
            i, j, matches, start = i[keep], j[keep], matches[keep], stop
        if result == "links" and len(i):
            sets = block["shingles"].combine_chunks()
            sizes = np.diff(sets.offsets.to_numpy())
            shared = shared_shingles(sets, i, j)
            keep = 100 * shared >= percent * (sizes[i] + sizes[j] - shared)
            i, j = i[keep], j[keep]
        return np.minimum(node[i], node[j]), np.maximum(node[i], node[j])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def flush(table: pa.Table) -> pa.RecordBatch:
            keys = np.stack([table[k].to_numpy() for k in ("bucket", "left_block", "right_block")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            found = [survivors(table.slice(x, y - x)) for x, y in zip([0, *cuts], [*cuts, len(table)], strict=True)]
            a, b = (np.concatenate([pair[k] for pair in found]) for k in (0, 1))
            if result == "nodes":
                return pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate([a, b])))], ["node"])
            pairs = np.unique(np.stack([a, b], axis=1), axis=0)
            if result == "links":
                pairs = np.array(spanning_links(pairs[:, 0], pairs[:, 1]), dtype=np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            waiting.append(batch)
            table = pa.Table.from_batches(waiting)
            last = [table[k][-1].as_py() for k in ("bucket", "left_block", "right_block")]
            keys = [table[k].to_numpy() for k in ("bucket", "left_block", "right_block")]
            same = np.all([k == v for k, v in zip(keys, last, strict=True)], axis=0)
            done = len(table) - int(same.sum())
            if done:
                yield flush(table.slice(0, done))
            waiting = table.slice(done).to_batches()
        if waiting:
            yield flush(pa.Table.from_batches(waiting))

    return run


def _candidates(
    members: DataFrame, leaders: DataFrame, sketches: DataFrame, needed: list[int], result: str = "pairs", percent: int = 0
) -> DataFrame:
    """Compare members of buckets with each bucket's left side; see ``_compare`` for the result.

    ``sketches`` has each node's signature, and for "links" its shingles; they join the members last.

    ``leaders``: bucket, members, lefts (how many are on the left) and main (the component, or the
    node, that the left side is chosen by). Left members are dealt to blocks and repeated for every
    right block, and the other way round, so no task holds more than one block of each.
    """
    rows = members.join(leaders, "bucket").withColumn("on_left", F.expr("main_is_left = (main = key)"))
    blocks = lambda count, size: F.ceil(F.col(count) / size).cast("int")
    own = lambda count, size: F.pmod(F.xxhash64("node"), blocks(count, size)).cast("int")
    every = lambda count, size: F.explode(F.sequence(F.lit(0), blocks(count, size) - 1))
    columns = ["bucket", "node", "component", "is_left"]
    left = rows.where("on_left").select("*", F.lit(True).alias("is_left"), own("lefts", LEFT_BLOCK).alias("left_block"))
    right = rows.select("*", F.lit(False).alias("is_left"), own("members", RIGHT_BLOCK).alias("right_block"))
    dealt = left.select(*columns, "left_block", every("members", RIGHT_BLOCK).alias("right_block")).unionByName(
        right.select(*columns, every("lefts", LEFT_BLOCK).alias("left_block"), "right_block")
    )
    keys = ["bucket", "left_block", "right_block"]
    schema = "node long" if result == "nodes" else "a long, b long"
    sorted_blocks = dealt.join(sketches, "node").repartition(*keys).sortWithinPartitions(*keys)
    return sorted_blocks.mapInArrow(_compare(needed, result, percent), schema).distinct()


def _full_sets(wanted: DataFrame, documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """The shingle sets of the wanted nodes, each made from its first document.

    Up to ``BROADCAST_IDS`` wanted ids travel to the texts; more are joined by a shuffle of both.
    """

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Another text may have the same doc_id, so the set must match the node.
            found = zip(batch["node"].to_pylist(), shingle_sets(batch["text"]), strict=True)
            rows = [(node, s.view(np.int64)) for node, s in found if fingerprint(s) == node]
            arrays = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["node", "shingles"])

    ids = cut_lineage(wanted.join(nodes, "node"))
    few = ids.count() <= BROADCAST_IDS
    texts = documents.join(F.broadcast(ids) if few else ids, "doc_id").select("node", "text")
    sets = texts.mapInArrow(whole_sets, "node long, shingles array<long>")
    return cut_lineage(sets.dropDuplicates(["node"]))


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs whose full shingle sets overlap by at least ``percent``."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    counted = both.select("a", "b", shared.alias("shared"), (F.size("a_set") + F.size("b_set")).alias("total"))
    return cut_lineage(
        counted.where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b")
    )


def _links(pairs: DataFrame, documents: DataFrame, first: DataFrame, percent: int) -> DataFrame:
    """Confirmed links that join the same nodes as all confirmed pairs.

    Each node is first checked against its least partner. Of the other pairs only those count whose
    nodes don't share a partner yet, so a large group of near-copies costs one check a node.
    """
    pairs = cut_lineage(pairs)
    sets = _full_sets(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), documents, first)
    links = _confirm(pairs.groupBy("b").agg(F.min("a").alias("a")), sets, percent)
    held = lambda name: links.select(F.col("b").alias(name), F.col("a").alias(f"{name}_with"))
    open_pairs = pairs.join(held("a"), "a", "left").join(held("b"), "b", "left").where(
        F.coalesce("a_with", "a") != F.coalesce("b_with", "b")
    )
    return links.unionByName(_confirm(open_pairs.select("a", "b"), sets, percent))


def _others(members: DataFrame) -> DataFrame:
    """Buckets with several components; the nodes outside the largest one form the left side."""
    sizes = members.groupBy("bucket", "component").count()
    rest = sizes.groupBy("bucket").agg(
        F.sum("count").alias("members"),
        (F.sum("count") - F.max("count")).alias("lefts"),
        F.max_by("component", F.struct("count", "component")).alias("main"),
    )
    return cut_lineage(rest.where("lefts > 0").withColumn("main_is_left", F.lit(False)))


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Find groups of near-duplicate documents.

    Returns one row per input row: doc_id, n_shingles, component_id (the least doc_id reachable
    over links, itself included), kept (whether it is that document) and text_key (a hash of the text,
    which tells rows with one doc_id apart). A text with fewer than
    five words is one shorter shingle; an empty or null text links with nothing. A row without a
    doc_id has no component and is kept. Of repeated rows with one doc_id all are kept or none.
    Sets are told apart by 64-bit hashes.
    """
    documents = documents.select("doc_id", "text")
    described = cut_lineage(
        documents.withColumn("text_key", F.xxhash64("text")).mapInArrow(
            _describe, "doc_id long, text_key long, n_shingles long, node long, signature binary"
        )
    )
    present = described.where("node is not null and doc_id is not null")
    first = cut_lineage(present.groupBy("node").agg(F.min("doc_id").alias("doc_id")))
    nodes = cut_lineage(
        present.join(first, ["node", "doc_id"]).select("node", "signature").dropDuplicates(["node"])
    )
    bands = F.array(*[
        F.xxhash64(F.lit(k), F.substring("signature", 1 + 4 * ROWS * k, 4 * ROWS)) for k in range(BANDS)
    ])
    members = cut_lineage(nodes.select("node", F.explode(bands).alias("bucket")))
    shared = members.groupBy("bucket").agg(F.count("*").alias("members"), F.min("node").alias("main")).where("members > 1")
    shared = cut_lineage(shared.select("*", F.lit(1).alias("lefts"), F.lit(True).alias("main_is_left")))
    members = cut_lineage(members.join(shared.select("bucket"), "bucket"))
    sketches = cut_lineage(nodes.join(members.select("node").distinct(), "node"))

    needed = least_matches(percent)
    start = members.select("*", F.col("node").alias("key"), F.col("node").alias("component"))
    links = _links(_candidates(start, shared, sketches, needed), documents, first, percent)
    # A node shares the component of the least node it is linked to; bands have most of these in common.
    found = links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component"))
    split = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = cut_lineage(split.withColumn("key", F.col("component")))
    doubtful = cut_lineage(_candidates(split, _others(split), sketches, needed, "nodes"))
    sets = _full_sets(doubtful, documents, first)
    split = cut_lineage(split.join(doubtful, "node"))
    more = _candidates(split, _others(split), sketches.join(sets, "node"), needed, "links", percent)
    found = connected_components(links.unionByName(more))

    grouped = first.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = cut_lineage(grouped.groupBy("component").agg(F.min("doc_id").alias("component_id")))
    labels = cut_lineage(grouped.join(least, "component").select("node", "component_id"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return described.join(labels, "node", "left").select(
        "doc_id",
        "n_shingles",
        own.alias("component_id"),
        F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept"),
        "text_key",
    )


def without_near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """The documents with one of each near-duplicate group left, the one with the least doc_id.

    Rows go one by one: of two texts with the same doc_id only the duplicate one is dropped, and of
    rows with equal doc_id and text one is left. Different texts of one group stay together where
    they share its least doc_id. All columns are kept.
    """
    key = ["doc_id", "text_key"]
    groups = cut_lineage(near_duplicates(documents, percent).select(*key, "kept"))
    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct("*").alias("row"))
    left = keyed.join(groups.where("not kept").select(*key).distinct(), key, "left_anti")
    repeated = cut_lineage(groups.where("kept and doc_id is not null").groupBy(*key).count().where("count > 1").select(*key))
    if not repeated.isEmpty():
        single = left.join(repeated, key, "left_semi").dropDuplicates(key)
        left = left.join(repeated, key, "left_anti").unionByName(single)
    return left.select("row.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, at 85 per cent of shared five-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)
