"""Ranked search over a term-document grid kept as K2-treaps.

Each task lays the impacts of its documents' terms on a grid, terms down and documents across, and
keeps it as a compressed quadtree: a level holds, for each cell that is not empty, which quarters are
filled and the greatest impact inside. For an item the rows of its terms are followed down together,
over halves and halves of the documents. The sum of the terms' weighted maxima bounds every score in
a range of documents, so the most promising ranges are opened first and the search ends when no range
can reach the scores found.

Items are taken in blocks of bounded size; the grid needs rows for the terms of a block only. What a
task returns is its best documents of each item.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.textblocks import block_words, text_blocks
from meterline.session import cut_lineage, read_table

BEST = 20
BLOCK_BYTES = 4_000_000
GRID_CELLS = 4_000_000
BEAM = 512

#: Bytes between terms: ASCII other than digits and letters. Other characters belong to terms.
TERM_BREAKS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
FILLED_BEFORE = np.array([[bin(mask & (1 << q) - 1).count("1") for q in range(4)] for mask in range(16)], dtype=np.int32)


class K2Treap:
    """A grid of positive values as a quadtree with the maximum of every cell that is not empty."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.depth = max(1, int(max(rows.max(), columns.max())).bit_length())
        cells = np.zeros(len(rows), dtype=np.int64)
        for bit in range(self.depth):
            cells |= ((rows >> bit & 1) << 2 * bit + 1) | ((columns >> bit & 1) << 2 * bit)
        order = np.argsort(cells)
        cells, greatest = cells[order], values[order]
        self.greatest, self.filled, self.first = [greatest], [], []
        for _ in range(self.depth):
            parents, quarters = cells >> 2, (cells & 3).astype(np.uint8)
            begins = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
            greatest = np.maximum.reduceat(greatest, begins)
            self.greatest.insert(0, greatest)
            self.filled.insert(0, np.bitwise_or.reduceat(np.uint8(1) << quarters, begins))
            self.first.insert(0, begins.astype(np.int32))
            cells = parents[begins]

    def open(self, level: int, nodes: np.ndarray, row_half: np.ndarray, column_half: int) -> np.ndarray:
        """The cells one level down in the given halves; -1 where there is none."""
        quarter = 2 * row_half + column_half
        filled = self.filled[level][nodes]
        below = self.first[level][nodes] + FILLED_BEFORE[filled, quarter]
        return np.where((nodes >= 0) & (filled >> quarter & 1 == 1), below, -1)

    def best(self, rows: np.ndarray, weights: np.ndarray, found: list[tuple[int, int]], ids: np.ndarray, k: int) -> None:
        """Update ``found``, a heap of (score, -id) of the best ``k``, with the grid's columns.

        A column's score is the weighted sum of its values in ``rows``. Ranges are opened in order of
        their bounds, up to ``BEAM`` neighbours in that order at once.
        """
        queue = [(0, 0, 0, np.zeros(1, dtype=np.int64), np.zeros((1, len(rows)), dtype=np.int32))]
        pushed = 0
        while queue:
            bound, _, level, columns, nodes = heapq.heappop(queue)
            if level and len(found) == k and -bound < found[0][0]:
                return
            half = rows >> self.depth - level - 1 & 1
            nodes = np.concatenate([self.open(level, nodes, half, side) for side in (0, 1)])
            columns = np.concatenate([2 * columns, 2 * columns + 1])
            level += 1
            bounds = np.where(nodes >= 0, self.greatest[level][nodes], 0) @ weights
            promising = bounds >= (found[0][0] if len(found) == k else 1)
            bounds, columns, nodes = bounds[promising], columns[promising], nodes[promising]
            if level == self.depth:
                for score, at in zip(bounds.tolist(), ids[columns].tolist(), strict=True):
                    if len(found) < k:
                        heapq.heappush(found, (score, -at))
                    elif (score, -at) > found[0]:
                        heapq.heapreplace(found, (score, -at))
                continue
            order = np.argsort(-bounds, kind="stable")
            for at in range(0, len(order), BEAM):
                part = order[at : at + BEAM]
                pushed += 1
                heapq.heappush(queue, (-int(bounds[part[0]]), pushed, level, columns[part], nodes[part]))


@dataclass
class Items:
    """A block of items: their distinct terms in order, and each item's terms with repeats."""

    keys: list
    terms: np.ndarray
    rows: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, keys: list, texts: list[str | None]) -> Items:
        hashes = []
        for block in text_blocks(pa.array(texts, pa.string())):
            words = block_words(block, lower=True, breaks=TERM_BREAKS)
            hashes += [words.hashes[a:b] for a, b in zip(words.bounds, words.bounds[1:])]
        terms = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, dtype=np.uint64)
        counted = [np.unique(np.searchsorted(terms, h), return_counts=True) for h in hashes]
        return cls(keys, terms, [c[0] for c in counted], [c[1] for c in counted])


def _postings(column: pa.Array, terms: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each block of texts: first row, terms in each text, and (row, term, occurrences)."""
    for block in text_blocks(column):
        words = block_words(block, lower=True, breaks=TERM_BREAKS)
        term = np.searchsorted(terms, words.hashes)
        known = np.flatnonzero(terms[np.minimum(term, len(terms) - 1)] == words.hashes)
        row = np.searchsorted(words.bounds, known, side="right") - 1
        cells, times = np.unique(row * len(terms) + term[known], return_counts=True)
        yield block.first, np.diff(words.bounds), cells // len(terms), cells % len(terms), times


def _statistics(documents: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each of ``terms``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms) + 2, dtype=np.int64)
        for batch in batches:
            for _, lengths, _, term, _ in _postings(batch["text"], terms):
                totals[:-2] += np.bincount(term, minlength=len(terms))
                totals[-2:] += [np.count_nonzero(lengths), lengths.sum()]
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], ["at", "n"])

    totals = np.zeros(len(terms) + 2, dtype=np.int64)
    counted = documents.select("text").mapInArrow(run, "at long, n long")
    for at, n in counted.groupBy("at").agg(F.sum("n")).collect():  # one row a term of the block
        totals[at] = n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def impact_divisors(lengths: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """How much a document's length damps its terms: 75 for none, 100 for the mean length."""
    return np.array([75 + 25 * n * documents // all_terms for n in lengths.tolist()], dtype=np.int64)


def _search(documents: DataFrame, items: Items, k: int) -> DataFrame:
    """Each task's best documents of each item: item (its number), doc_id, score."""
    n_documents, all_terms, holding = _statistics(documents, items.terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in holding.tolist()])
    shared = documents.sparkSession.sparkContext.broadcast((items.terms, items.rows, items.repeats, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, item_rows, repeats, weights = shared.value
        found: list[list[tuple[int, int]]] = [[] for _ in item_rows]
        waiting, ids, cells = [], [], 0

        def search_grid() -> None:
            columns, rows, impacts = (np.concatenate(part) for part in zip(*waiting, strict=True))
            if len(rows):
                grid = K2Treap(rows, columns, impacts)
                for wanted, times, heap in zip(item_rows, repeats, found, strict=True):
                    if len(wanted):
                        grid.best(wanted, weights[wanted] * times, heap, np.concatenate(ids), k)

        for batch in batches:
            base = sum(map(len, ids))
            ids.append(batch["doc_id"].to_numpy())
            for first, lengths, row, term, times in _postings(batch["text"], terms):
                damping = impact_divisors(lengths, n_documents, all_terms)[row]
                waiting.append((base + first + row, term, 1_000_000_000 * times // (1000 * times + 12 * damping)))
                cells += len(row)
            if cells >= GRID_CELLS:
                search_grid()
                waiting, ids, cells = [], [], 0
        if waiting:
            search_grid()
        rows = [(item, -at, score) for item, heap in enumerate(found) for score, at in heap]
        item, doc_id, score = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), pa.array(doc_id, pa.int64()), pa.array(score, pa.int64())],
            ["item", "doc_id", "score"],
        )

    return documents.mapInArrow(run, "item int, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents that match each item's text best: item_id, rank, doc_id, score.

    Terms are runs of digits, letters and characters beyond ASCII, with only A-Z lower-cased. Rare
    terms weigh more, repeats in a document count less and less, and long documents are damped.
    Ranks are unique, from 1; equal scores go by ascending doc_id. Documents that score nothing are
    left out, so an item without known terms (or a null text) returns no rows. Documents without a
    doc_id are left out of results and statistics; repeated rows are documents of their own, and
    repeated items are one item. Items with one item_id and different texts are ranked each for
    itself. Other columns are ignored.
    """
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    items = cut_lineage(items.select("item_id", "text").distinct())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    answers = None
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = held.collect()  # about BLOCK_BYTES of text
        asked = Items.of([r.item_id for r in rows], [r.text for r in rows])
        if not len(asked.terms):
            continue
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        best = _search(documents, asked, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = documents.sparkSession.createDataFrame(list(enumerate(asked.keys)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        named = best.join(names, "item").select("item_id", "rank", "doc_id", "score")
        answers = named if answers is None else answers.unionByName(named)
    if answers is None:
        return items.limit(0).select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    return answers


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents closest in wording to each benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
