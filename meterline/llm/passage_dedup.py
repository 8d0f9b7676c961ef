"""Removing passages that an earlier document already holds, by a count-min prefilter.

A window is a run of ``WINDOW`` consecutive words. Every word under a window that also starts in a
document with a smaller doc_id is removed, so each repeated passage stays in one document.

1. Each task counts its windows in a sparse count-min sketch; the merged sketches can only
   overestimate how many windows fall into a cell. Neighbouring windows mostly share their least
   run of ``ANCHOR`` words, and are counted under it: about a quarter of the counters do.
2. A second pass sends only the windows in cells counted twice or more through an exact grouping.
   A task first settles the windows that repeat among its own documents, so of a passage that very
   many documents share, one window a task is sent.

The merged sketch keeps one bit a cell, 32 MB for ``SKETCH_BITS`` = 28, whatever the input. Where it
fills up, more windows reach the exact grouping; none is ever lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.textblocks import block_words, mix, text_blocks, window_hashes
from meterline.session import read_table

WINDOW = 13
ANCHOR = 6
SKETCH_BITS = 28
CHUNK_BITS = 16
FLUSH = 2_000_000


@dataclass
class Windows:
    """Windows of a block of texts: hash, anchor, row of the batch and number of the first word."""

    hashes: np.ndarray
    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray


def text_windows(column: pa.Array) -> Iterator[Windows]:
    """All windows of the texts, in order; texts of fewer words have none."""
    for block in text_blocks(column):
        words = block_words(block)
        if len(words.hashes) < WINDOW:
            continue
        hashes = window_hashes(words.hashes, WINDOW)
        anchors, width = window_hashes(words.hashes, ANCHOR), 1
        while width < WINDOW - ANCHOR + 1:  # the least of 2, 4 and 8 neighbours
            anchors = np.minimum(anchors[:-width], anchors[width:])
            width *= 2
        first = np.arange(len(hashes))
        row = np.searchsorted(words.bounds, first, side="right") - 1
        whole = first + WINDOW <= words.bounds[row + 1]
        yield Windows(hashes[whole], anchors[whole], block.first + row[whole], (first - words.bounds[row])[whole])


def _cells(anchors: np.ndarray) -> np.ndarray:
    return (anchors & np.uint64((1 << SKETCH_BITS) - 1)).astype(np.int64)


def _pieces(places: np.ndarray, chunks: np.ndarray, of: np.ndarray) -> pa.Array:
    """Places inside their chunks as 16-bit numbers, one binary value for each chunk of ``of``."""
    offsets = 2 * np.append(np.searchsorted(chunks, of), len(chunks)).astype(np.int32)
    data = places.astype(np.uint16)
    return pa.Array.from_buffers(pa.binary(), len(of), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This task's sketch: for each chunk of cells the places counted, and those counted again."""

    def flush(waiting: list[np.ndarray]) -> pa.RecordBatch:
        cells, times = np.unique(np.concatenate(waiting), return_counts=True)
        chunks, places, again = cells >> CHUNK_BITS, cells & (1 << CHUNK_BITS) - 1, times > 1
        of = np.unique(chunks)
        return pa.RecordBatch.from_arrays(
            [pa.array(of.astype(np.int32)), _pieces(places, chunks, of), _pieces(places[again], chunks[again], of)],
            ["chunk", "counted", "again"],
        )

    waiting, size = [], 0
    for batch in batches:
        for found in text_windows(batch["text"]):
            fresh = np.ones(len(found.anchors), dtype=bool)
            fresh[1:] = (found.anchors[1:] != found.anchors[:-1]) | (found.rows[1:] != found.rows[:-1])
            waiting.append(_cells(found.anchors[fresh]))
            size += len(waiting[-1])
            if size >= FLUSH:
                yield flush(waiting)
                waiting, size = [], 0
    if size:
        yield flush(waiting)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sketches of each chunk, up to two, and keep a bit for each cell that reaches it."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counted, again in zip(*(batch[k].to_pylist() for k in ("chunk", "counted", "again")), strict=True):
            count = counts.setdefault(chunk, np.zeros(1 << CHUNK_BITS, dtype=np.uint8))
            places = np.frombuffer(counted, dtype=np.uint16)
            count[places] = np.minimum(count[places] + 1, 2)
            count[np.frombuffer(again, dtype=np.uint16)] = 2
    for chunk, count in counts.items():
        bits = np.packbits(count > 1, bitorder="little").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([bits], pa.binary())], ["chunk", "bits"])


def repeated_cells(documents: DataFrame) -> np.ndarray:
    """One bit for each cell of the merged sketch: whether it counted two windows or more."""
    sketches = documents.select("text").mapInArrow(_sketch, "chunk int, counted binary, again binary")
    merged = sketches.repartition("chunk").mapInArrow(_merge, "chunk int, bits binary")
    bits, width = np.zeros(1 << SKETCH_BITS - 3, dtype=np.uint8), 1 << CHUNK_BITS - 3
    for chunk, part in merged.toLocalIterator():
        bits[chunk * width : (chunk + 1) * width] = np.frombuffer(part, dtype=np.uint8)
    return bits


def _suspects(documents: DataFrame, cells: np.ndarray) -> DataFrame:
    """Windows that the sketch takes for repeated: key, doc_id, place and length.

    ``place`` holds the text's tag and the number of the first word. A window that a smaller doc_id
    of the same task holds too is settled: such windows come as runs with a ``length``. Others have
    length 0 and their hash as key.
    """
    shared = documents.sparkSession.sparkContext.broadcast(cells)

    def flush(waiting: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        hashes, docs, places = (np.concatenate(column) for column in zip(*waiting, strict=True))
        order = np.lexsort((docs, hashes))
        fresh = np.append(True, hashes[order][1:] != hashes[order][:-1])
        least = docs[order][np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
        settled = np.zeros(len(docs), dtype=bool)
        settled[order] = docs[order] > least
        at = np.flatnonzero(settled)
        begins = np.flatnonzero(np.append(True, (np.diff(places[at]) != 1) | (np.diff(docs[at]) != 0))) if len(at) else at
        lengths = np.diff(np.append(begins, len(at)))
        runs = at[begins]
        keys = np.concatenate([hashes[~settled], mix(hashes[runs] + docs[runs].view(np.uint64))])
        return pa.RecordBatch.from_arrays(
            [
                pa.array(keys.view(np.int64)),
                pa.array(np.concatenate([docs[~settled], docs[runs]])),
                pa.array(np.concatenate([places[~settled], places[runs]])),
                pa.array(np.concatenate([np.zeros(len(docs) - len(at), dtype=np.int64), lengths])),
            ],
            ["key", "doc_id", "place", "length"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        waiting, size = [], 0
        for batch in batches:
            ids, tags = batch["doc_id"].to_numpy(), batch["tag"].to_numpy()
            for found in text_windows(batch["text"]):
                cell = _cells(found.anchors)
                keep = (bits[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
                rows = found.rows[keep]
                waiting.append((found.hashes[keep], ids[rows], (tags[rows] << 32) + found.starts[keep]))
                size += len(rows)
                if size >= FLUSH:
                    yield flush(waiting)
                    waiting, size = [], 0
        if size:
            yield flush(waiting)

    return documents.where("doc_id is not null").select("doc_id", "tag", "text").mapInArrow(
        run, "key long, doc_id long, place long, length long"
    )


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out the words under the removed windows; ``removed`` holds first word and length."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            some, rows = batch.slice(at, 500), []
            for text, removed in zip(some["text"], some["removed"], strict=True):
                words = (text.as_py() or "").encode().split()
                total = len(words)
                if removed.is_valid:
                    runs = removed.values.to_numpy()
                    edges = np.bincount(runs & 0xFFFFFFFF, minlength=total + 1).astype(np.int64)
                    edges -= np.bincount((runs & 0xFFFFFFFF) + (runs >> 32) + WINDOW - 1, minlength=total + 1)
                    words = list(compress(words, np.cumsum(edges[:total]) == 0))
                rows.append((b" ".join(words), total, total - len(words)))
            text, total, gone = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [some["doc_id"], pa.array(text, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"],
            )


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Texts without the passages that a document with a smaller doc_id holds too.

    Words are runs of characters other than white space, compared unchanged. Returns one row per
    input row: doc_id, text (the kept words, joined by single blanks), n_words and n_removed (long).
    Windows are judged on the input texts. A null or empty text gives an empty one. Rows that share a
    doc_id remove nothing from each other. A row without doc_id keeps all its words and removes none
    elsewhere. Other columns are ignored. Windows are told apart by 64-bit hashes.
    """
    tag = F.xxhash64("text").bitwiseAND(F.lit(2**31 - 1))  # tells texts with one doc_id apart
    documents = documents.select(F.col("doc_id").cast("long"), "text", tag.alias("tag"))
    suspects = _suspects(documents, repeated_cells(documents))
    least = F.min(F.when(F.col("length") == 0, F.col("doc_id"))).over(Window.partitionBy("key"))
    repeated = suspects.withColumn("least", least).where("length > 0 or doc_id > least")
    run = F.col("place").bitwiseAND(F.lit(2**32 - 1)) + F.shiftleft(F.greatest("length", F.lit(1)), 32)
    removed = repeated.groupBy("doc_id", F.shiftright("place", 32).alias("tag")).agg(F.collect_list(run).alias("removed"))
    return documents.join(removed, ["doc_id", "tag"], "left").select("doc_id", "text", "removed").mapInArrow(
        _without, "doc_id long, text string, n_words long, n_removed long"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps: doc_id, n_words, n_removed and the kept words' SHA-256."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
