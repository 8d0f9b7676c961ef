"""Packing documents into fixed-length token sequences by length patterns.

Documents become token pieces of at most one sequence. How the pieces fit together depends on their
lengths alone: patterns of one to three lengths that fill a sequence are enumerated, non-negative
least squares fits how often each pattern should occur to match the histogram of lengths, and the
rounded counts are taken from the histogram. What remains is packed best fit. Histogram and plan are
bounded by the sequence length, not by the corpus. Each piece finds its sequence from its length and
its number among the pieces of that length.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.session import cut_lineage, read_table

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
CACHED_WORDS = 50_000


#: How the byte-level vocabulary cuts texts into units before merging bytes.
UNITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_MARK = {"<|endoftext|>": 50256}
_LOOSE_SPACE = re.compile(r"\s\s")


class WordTokens(dict):
    """Token ids of words as little-endian bytes, remembered up to a bound.

    A new unit starts at every single blank between visible characters, so a text without doubled
    or outer white space can be encoded word by word. ``path`` holds the vocabulary as ranks.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=UNITS, mergeable_ranks=ranks, special_tokens=END_MARK)

    def encode(self, text: str) -> bytes:
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self.encode(" " + word)
        return ids

    def text(self, text: str) -> bytes:
        """Token ids of a whole text."""
        if text[:1].isspace() or text[-1:].isspace() or _LOOSE_SPACE.search(text):
            return self.encode(text)
        first, *words = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One vocabulary per Python worker, kept from task to task."""
    return WordTokens(path)


def token_pieces(documents: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut each document's tokens, an end token included, into pieces of at most ``length``.

    Returns doc_id, piece (from 0), start (tokens before it), n_tokens, ids (unsigned 32-bit little
    endian), and part and place, which number the pieces of one length within a task. Only
    documents longer than a sequence are cut; their first piece takes the remainder. An empty or
    null text is a single end token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_path)
        end = np.array([END_OF_TEXT], dtype="<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), np.zeros(length + 1, dtype=np.int64)
        schema = pa.schema([
            ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()),
            ("ids", pa.binary()), ("part", pa.int64()), ("place", pa.int64()),
        ])
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                some = batch.slice(at, 500)
                for doc_id, text in zip(some["doc_id"].to_pylist(), some["text"].to_pylist(), strict=True):
                    ids = (tokens.text(text) if text else b"") + end
                    total = len(ids) // 4
                    cuts = [0, *range((total - 1) % length + 1, total + 1, length)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        rows.append((doc_id, piece, a, b - a, ids[4 * a : 4 * b], part, seen[b - a]))
                        seen[b - a] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)], schema=schema)
        tokens.clear()  # the worker may serve other jobs next

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, n_tokens long, ids binary, part long, place long"
    )


def fit_patterns(histogram: np.ndarray, patterns: list[tuple[int, ...]], rounds: int = 300) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest to the histogram in least squares.

    Projected gradient steps with momentum; each pattern touches at most three lengths.
    """
    lengths = np.zeros((len(patterns), 3), dtype=np.int64)
    for i, pattern in enumerate(patterns):
        lengths[i, : len(pattern)] = pattern
    there = lengths > 0
    wanted = histogram.astype(float)
    degree = np.bincount(lengths[there], minlength=len(histogram)).astype(float)
    step = 1 / (3 * max(degree.max(), 1.0))
    x = np.zeros(len(patterns))
    y, t = x.copy(), 1.0
    for _ in range(rounds):
        made = np.bincount(lengths.ravel(), np.repeat(y, 3), minlength=len(histogram))
        gradient = ((made - wanted)[lengths] * there).sum(axis=1)
        new = np.maximum(y - step * gradient, 0)
        after = (1 + (1 + 4 * t * t) ** 0.5) / 2
        y, x, t = new + (t - 1) / after * (new - x), new, after
    return x


def pattern_plan(histogram: np.ndarray) -> np.ndarray:
    """Pack a histogram of piece lengths into full-as-possible sequences.

    Index i of the histogram counts pieces of length i; the last index is the sequence length.
    Returns rows (length, first piece number, number of pieces, first sequence, offset): pieces of
    that length with those numbers go to consecutive sequences at that offset.
    """
    full = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    used = np.zeros_like(left)
    plan: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(pattern: tuple[int, ...], times: int) -> None:
        """Equal lengths of a pattern take separate runs of piece numbers."""
        nonlocal sequences
        if times <= 0:
            return
        offset = 0
        for size in pattern:
            plan.append((size, int(used[size]), times, sequences, offset))
            used[size] += times
            left[size] -= times
            offset += size
        sequences += times

    def possible(pattern: tuple[int, ...]) -> int:
        return min(int(left[size]) // pattern.count(size) for size in pattern)

    place((full,), int(left[full]))
    present = np.flatnonzero(left)
    patterns = [(int(a), int(full - a)) for a in present if a * 2 >= full and left[full - a]]
    thirds = present[:: max(1, len(present) // 64)]
    patterns += [
        (int(a), int(b), int(full - a - b))
        for a in present
        for b in thirds
        if a >= b >= full - a - b > 0 and left[full - a - b]
    ]
    if patterns:
        counts = fit_patterns(left, patterns)
        for i in np.argsort(-counts, kind="stable"):
            if counts[i] < 0.5:
                break
            place(patterns[i], min(int(counts[i] + 0.5), possible(patterns[i])))
    for size in range(full - 1, 0, -1):
        while left[size]:
            pattern, room = [size], full - size
            taken = {size: 1}
            while room:
                fits = np.flatnonzero(left[: room + 1] > [taken.get(i, 0) for i in range(room + 1)])
                if not len(fits):
                    break
                best = int(fits[-1])
                pattern.append(best)
                taken[best] = taken.get(best, 0) + 1
                room -= best
            place(tuple(pattern), possible(tuple(pattern)))
    return np.array(plan, dtype=np.int64).reshape(-1, 5)


def assign_sequences(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a sequence_id and its offset there; offsets of a sequence leave no gap.

    ``pieces`` must be stored (its part and place columns fixed) and hold n_tokens, part and place.
    """
    counts = cut_lineage(pieces.groupBy("n_tokens", "part").count())
    histogram = np.zeros(length + 1, dtype=np.int64)
    for row in counts.groupBy("n_tokens").agg(F.sum("count").alias("count")).collect():  # at most ``length`` rows
        histogram[row["n_tokens"]] = row["count"]
    plan = pattern_plan(histogram)
    plan = plan[np.lexsort([plan[:, 1], plan[:, 0]])]
    bounds = np.searchsorted(plan[:, 0], np.arange(length + 2))

    earlier = Window.partitionBy("n_tokens").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = cut_lineage(counts.select("n_tokens", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def locate(sizes: pa.Array, numbers: pa.Array) -> pa.Array:
        size, number = sizes.to_numpy(), numbers.to_numpy()
        found = np.empty((len(size), 2), dtype=np.int64)
        for own in np.unique(size):
            mine, rows = size == own, plan[bounds[own] : bounds[own + 1]]
            row = rows[np.searchsorted(rows[:, 1], number[mine], side="right") - 1]
            found[mine, 0] = row[:, 3] + number[mine] - row[:, 1]
            found[mine, 1] = row[:, 4]
        return pa.StructArray.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["sequence_id", "offset"])

    placed = pieces.join(before, ["n_tokens", "part"])
    placed = placed.withColumn("spot", locate("n_tokens", F.col("before") + F.col("place")))
    return placed.select(*[c for c in pieces.columns if c not in ("part", "place")], "spot.sequence_id", "spot.offset")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, which defaults to the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(documents: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents: doc_id, piece, start, n_tokens, ids, sequence_id and offset.

    Every row counts, repeated ones too, each with pieces of its own.
    """
    return assign_sequences(cut_lineage(token_pieces(documents, tokenizer_path, length)), length)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file())
    stored = cut_lineage(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return assign_sequences(stored).withColumnRenamed("n_tokens", "length")
