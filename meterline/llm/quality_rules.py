"""Quality rules run as a short-circuit cascade, cheapest rejections first.

Counts that callers want for every document are taken for all. The remaining rules only decide
whether a document is kept, so a document that one rule rejects is not shown to the next. A sample
of texts tells each rule's cost and how many documents it rejects; rules run in the order of
rejections per second. The order changes the time, never the verdict.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.textblocks import Block, Words, block_words, text_blocks, window_hashes
from meterline.session import read_table

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of consecutive ranges; an empty range sums to zero."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def repeated_words(hashes: np.ndarray) -> int:
    """Words inside five-word windows that occur at least twice, the first occurrence included."""
    if len(hashes) < WINDOW:
        return 0
    _, place, times = np.unique(window_hashes(hashes, WINDOW), return_inverse=True, return_counts=True)
    covered = np.zeros(len(hashes) + 1, dtype=np.int64)
    starts = np.flatnonzero(times[place] > 1)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + WINDOW, -1)
    return int((np.cumsum(covered) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\v\f\r")]
    return len(lines) - len(set(lines))


def block_counts(block: Block, words: Words) -> dict[str, np.ndarray]:
    """The counts of every text in a block."""
    character = (block.data & 0xC0) != 0x80
    total = np.concatenate([[0], np.cumsum(character, dtype=np.int64)])
    data = block.data.tobytes()
    edges = list(zip(block.offsets[:-1], block.offsets[1:], strict=True))
    spans = list(zip(words.bounds[:-1], words.bounds[1:], strict=True))
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": _per_text(total[words.ends] - total[words.starts], words.bounds),
        "n_symbols": _per_text(SYMBOLS[block.data], block.offsets),
        "n_dup_lines": np.array([repeated_lines(data[a:b]) for a, b in edges]),
        "n_repeat_words": np.array([repeated_words(words.hashes[a:b]) for a, b in spans]),
    }


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Under ten words, or more than a fifth of the words in repeated windows."""
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


Rule = Callable[[bytes, dict[str, int]], bool]


def _odd_word_length(text: bytes, n: dict[str, int]) -> bool:
    return not 2 * n["n_words"] <= n["word_chars"] <= 20 * n["n_words"]


def _many_symbols(text: bytes, n: dict[str, int]) -> bool:
    return 5 * n["n_symbols"] > 2 * n["n_words"]


def _many_repeated_lines(text: bytes, n: dict[str, int]) -> bool:
    return 10 * n["n_dup_lines"] > 3 * (text.count(b"\n") + 1)


def _mostly_capitals(text: bytes, n: dict[str, int]) -> bool:
    capitals = len(text) - len(text.translate(None, bytes(range(65, 91))))
    return 2 * capitals > n["word_chars"]


def _few_letters(text: bytes, n: dict[str, int]) -> bool:
    others = text.translate(None, bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
    spaces = len(others) - len(others.translate(None, b" \t\n\v\f\r"))
    return 2 * (len(others) - spaces) > n["word_chars"]


def _shouting(text: bytes, n: dict[str, int]) -> bool:
    return 5 * text.count(b"!!") > n["n_words"]


def _too_compressible(text: bytes, n: dict[str, int]) -> bool:
    """Texts that shrink to a fifteenth say the same over and over."""
    return len(text) >= 500 and 15 * len(zlib.compress(text, 1)) < len(text)


def _narrow_alphabet(text: bytes, n: dict[str, int]) -> bool:
    """Less than 2.5 bits of entropy a byte; prose has about four."""
    times = np.bincount(np.frombuffer(text, dtype=np.uint8))
    share = times[times > 0] / max(len(text), 1)
    return float(-(share * np.log2(share)).sum()) < 2.5


RULES: dict[str, Rule] = {
    "odd_word_length": _odd_word_length,
    "many_symbols": _many_symbols,
    "many_repeated_lines": _many_repeated_lines,
    "mostly_capitals": _mostly_capitals,
    "few_letters": _few_letters,
    "shouting": _shouting,
    "too_compressible": _too_compressible,
    "narrow_alphabet": _narrow_alphabet,
}


def _texts(column: pa.Array) -> Iterator[tuple[bytes, dict[str, int]]]:
    for block in text_blocks(column):
        counts = block_counts(block, block_words(block))
        data = block.data.tobytes()
        for i in range(len(block)):
            yield data[block.offsets[i] : block.offsets[i + 1]], {k: int(v[i]) for k, v in counts.items()}


def rule_order(documents: DataFrame, sample_size: int, rules: dict[str, Rule] = RULES) -> list[str]:
    """Rule names by rejections per second, the most useful first.

    The sample holds up to ``sample_size`` documents, chosen by a hash of their ids. Tasks time the rules on them; only one row a rule comes back.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_texts(batch["text"]))
            seconds, rejected = [], []
            for rule in rules.values():
                begun = time.perf_counter()
                rejected.append(sum(rule(text, counts) for text, counts in rows))
                seconds.append(time.perf_counter() - begun)
            yield pa.RecordBatch.from_pydict({"rule": list(rules), "seconds": seconds, "rejected": rejected})

    ids = documents.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
    texts = documents.join(F.broadcast(ids.distinct()), "doc_id").select("text")  # at most ``sample_size`` ids
    measured = texts.mapInArrow(measure, "rule string, seconds double, rejected long").groupBy("rule")
    totals = {r.rule: (r.rejected + 0.5) / (r.seconds + 1e-9) for r in measured.agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()}
    return sorted(rules, key=lambda name: -totals.get(name, 0.0))


def quality_counts(documents: DataFrame, sample_size: int = 500) -> DataFrame:
    """Counts, base verdict and cascade verdict of every document.

    Returns doc_id, the five counts, base_failed, kept, and rejected_by: the rule that rejected
    the document first (``base``, a rule's name, or null). A null text has no words and fails the
    base rule. Repeated rows are judged row by row; an empty table gives an empty result. The order of the rules is estimated on at most ``sample_size`` texts; which rule is
    named may differ with it when several would reject, ``kept`` never does.
    """
    documents = documents.select("doc_id", "text")
    order = rule_order(documents, sample_size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                counts = block_counts(block, block_words(block))
                failed, data = base_failed(counts), block.data.tobytes()
                first = []
                for i in range(len(block)):
                    text = data[block.offsets[i] : block.offsets[i + 1]]
                    own = {k: int(v[i]) for k, v in counts.items()}
                    first.append("base" if failed[i] else next((r for r in order if RULES[r](text, own)), None))
                arrays = [batch["doc_id"].slice(block.first, len(block))]
                arrays += [pa.array(counts[name], pa.int64()) for name in COUNTS]
                arrays += [pa.array(failed), pa.array([name is None for name in first]), pa.array(first, pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *COUNTS, "base_failed", "kept", "rejected_by"])

    columns = ", ".join(f"{name} long" for name in ["doc_id", *COUNTS])
    return documents.mapInArrow(run, f"{columns}, base_failed boolean, kept boolean, rejected_by string")


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdicts of all documents."""
    return quality_counts(read_table(spark, tables_dir, "documents")).drop("rejected_by")
