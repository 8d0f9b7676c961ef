"""Grouping spelling variants of words by pivotal grams.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Letter
pairs (bigrams) of all words are ranked by rarity; a word's gram prefix holds its three rarest, and
its pivots are two of these that share no letter, chosen for the least frequency by dynamic
programming. One edit can spoil one pivot only, so of two near words at least one has a pivot left
in the other's gram prefix.

The index joins pivots to gram prefixes. Around a gram that both words keep, the edit lies on one
side, so the other side is equal, and so is half of the edited side. These equal parts, with the
length of the shorter word, are the join key: they fix the gram's position, and even a gram that very
many words share brings few of them together. Every pair found is verified by its edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.session import cut_lineage

LEAST_LETTERS = 7
LEAST_COUNT = 2
LEAST_RATIO = 10
FLUSH = 300_000

# One byte a letter: in Latin-1 every other character becomes '?', which ends a word.
LONG_WORD = re.compile(rb"[A-Za-z\xC0-\xFF]{%d,}" % LEAST_LETTERS)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word in a task's texts; counts are sent on when many words wait."""

    def flush(counts: Counter) -> pa.RecordBatch:
        words = [word.decode("latin-1") for word in counts]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            if text.is_valid:
                counts.update(LONG_WORD.findall(text.as_py().encode("latin-1", "replace").lower()))
            if len(counts) >= FLUSH:
                yield flush(counts)
                counts.clear()
    if counts:
        yield flush(counts)


def word_counts(documents: DataFrame) -> DataFrame:
    """Words of at least seven letters that occur at least twice in all texts: word, n.

    A word is a whole run of Latin letters up to U+00FF; only A-Z are lower-cased.
    """
    counted = documents.select("text").mapInArrow(_count_words, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def pivots(prefix: list[tuple[int, int]]) -> tuple[int, int]:
    """Positions of the two grams without a common letter whose frequencies add up to the least.

    ``prefix``: (position, frequency) by position. Going through the positions, the cheapest gram
    that ends before the current one begins is all that needs remembering.
    """
    best, chosen, before = None, (0, 0), None
    for k, (place, cost) in enumerate(prefix):
        for earlier in prefix[max(0, k - 2) : k]:
            if earlier[0] <= place - 2 and (before is None or earlier[1] < before[1]):
                before = earlier
        if before is not None and (best is None or before[1] + cost < best):
            best, chosen = before[1] + cost, (before[0], place)
    return chosen


def equal_parts(word: bytes, place: int) -> Iterator[tuple[int, bytes, bytes]]:
    """What a near word that keeps the gram at ``place`` has in common with ``word``.

    Yields the length of the shorter word with the equal beginning and end: the gram's whole
    unedited side, and either the first or the last half of the edited one.
    """
    for shorter in (len(word), len(word) - 1):
        after = shorter - place - 2
        if after >= 0:
            half = after // 2
            yield shorter, word[: place + 2 + half], b""
            yield shorter, word[: place + 2], word[len(word) - (after - half) :]
        before = shorter - (len(word) - place)
        if before >= 0:
            half = before // 2
            yield shorter, word[:half], word[place:]
            yield shorter, b"", word[place - (before - half) :]


def _index(frequency: dict[bytes, int]):
    """Keys of each word's gram prefix; ``pivot`` marks those of its pivots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                keys, owners, marks = [], [], []
                some = batch.slice(at, 2000)
                for row, text in enumerate(some["word"].to_pylist()):
                    word = text.encode("latin-1")
                    grams = [(frequency[word[i : i + 2]], word[i : i + 2], i) for i in range(len(word) - 1)]
                    last = sorted(grams)[2][:2]
                    prefix = [(i, cost) for cost, gram, i in grams if (cost, gram) <= last]
                    chosen, parts = pivots(prefix), {}
                    for place, _ in prefix:
                        for part in equal_parts(word, place):
                            parts[part] = parts.get(part, False) or place in chosen
                    keys += [xxhash.xxh3_64_intdigest(b"%d %b %b" % part) >> 1 for part in parts]
                    marks += parts.values()
                    owners += [row] * len(parts)
                owned = some.take(pa.array(owners))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), owned["word"], owned["n"], pa.array(marks, pa.bool_())],
                    ["key", "word", "n", "pivot"],
                )

    return run


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, in both directions: word, n, near and near_n.

    ``words``: distinct words of at least four letters up to U+00FF, with their counts ``n``.
    """
    grams = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("gram"))
    # Two letters of at most 90 each: no more than 8,100 rows, whatever the number of words.
    frequency = {gram.encode("latin-1"): n for gram, n in grams.groupBy("gram").count().collect()}
    index = words.select("word", "n").mapInArrow(_index(frequency), "key long, word string, n long, pivot boolean")
    left = index.where("pivot").select("key", "word", "n")
    right = index.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = left.join(right, "key").where(F.levenshtein("word", "near", 1) == 1)
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return met.select(both.alias("pair")).select("pair.*").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow word -> form to the end: word, root. Each round doubles the steps taken.

    A form occurs at least ten times as often as its word, so chains are short and never closed.
    """
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(roots.join(further, "root", "left").select("word", "root", "next"))
        if moved.where("next is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Group the words of all texts with the usual spelling they are variants of.

    Returns one row per word of ``word_counts``: word, form (its most frequent near word, the first
    in code-point order among equals, if that is at least ten times as frequent; else null), root
    (the last form of the chain, the word itself if it has none), n, n_near (near words) and form_n.
    Null and empty texts have no words; repeated rows count each time; other columns are ignored.
    """
    words = cut_lineage(word_counts(documents))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best")
    )
    told = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.col("best.near").alias("form"), (-F.col("best.rarity")).alias("form_n"),
    )
    usual = F.col("form_n") >= LEAST_RATIO * F.col("n")
    told = cut_lineage(told.withColumns({"form": F.when(usual, F.col("form")), "form_n": F.when(usual, F.col("form_n"))}))
    roots = last_forms(told.where("form is not null"))
    return told.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
