"""Toxicity scores from a string-kernel support vector machine.

Two strings are alike when they share subsequences of four letters whose neighbours stand next to
each other or around one other character; a skipped character takes a little off the weight. So
"idiot" and "id1iot" stay close. Accented letters count as their base letters, letters of other
scripts share the 26 symbols, and combining accents and invisible characters are left out. The machine is trained on sentences, seen through
their kernel values with a set of landmark words (the Nyström method). Its decision is linear in
the subsequences of a sentence, so the landmarks fold into one weight per subsequence and scoring
is a table lookup per character. Labels belong to documents: in a toxic document at least one
sentence is toxic, and training settles which ones (multiple-instance learning).
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.labelled import held_out, training_sample
from meterline.llm.textblocks import IS_SPACE, Block, text_blocks
from meterline.session import read_table

#: Stands before and after every text, so that words at its edges count like those inside.
EDGE = 255
LEFT_OUT = 254
#: Letters are 1 to 26, white space and edges are 27; other characters are 0 and can only be skipped.
SYMBOLS = np.zeros(256, dtype=np.int32)
SYMBOLS[97:123] = SYMBOLS[65:91] = np.arange(1, 27)
SYMBOLS[IS_SPACE] = SYMBOLS[EDGE] = 27
BITS = 5
CODES = 1 << 4 * BITS
#: The parts of a code that hold a zero symbol name no subsequence.
GAPS = [(a, b, c) for a in (1, 2) for b in (1, 2) for c in (1, 2)]
SKIP_WEIGHT = 0.95
SENTENCE_LENGTH = 240
WINDOW = 16
PADDING = 26
SENTENCES_PER_TEXT = 6
COST = 5000.0
#: Sentences of toxic documents stay positive while they score above this share of clean sentences.
CLEAN_SHARES = (0.98, 0.99, 0.99)
#: Highest score of a model that learnt nothing, below the limit of 0.5 for toxic texts.
UNLEARNT = 0.25


@dataclass
class ToxicityModel:
    """Weight of every letter subsequence, the bias, and the sigmoid from margin to probability."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float


def folded_character(character: str) -> int:
    """The ASCII character that stands for a character; 0 for marks without one, ``LEFT_OUT`` for invisible ones."""
    if character.isascii():
        return ord(character)
    if character.isspace():
        return 32
    kind = unicodedata.category(character)
    if kind == "Cf" or unicodedata.combining(character) or "\ufe00" <= character <= "\ufe0f":
        return LEFT_OUT
    base = [c for c in unicodedata.normalize("NFKD", character.lower()) if not unicodedata.combining(c)]
    if base and base[0].isascii():
        return ord(base[0]) if base[0] != " " else 0
    return 97 + sum(map(ord, base)) % 26 if kind[0] in "LM" else 0


@cache
def folding() -> np.ndarray:
    """``folded_character`` of every code point up to the last letter; those above are invisible or private."""
    table = np.full(1 << 18, LEFT_OUT, dtype=np.uint8)
    table[:-1] = [folded_character(chr(code)) for code in range(len(table) - 1)]
    return table


def folded_block(block: Block) -> Block:
    """A block with one ASCII byte for each character instead of UTF-8."""
    data = block.data
    leads = np.flatnonzero(data >= 0xC0)
    if not len(leads) and not (data >= 0x80).any():
        return block
    first = data[leads].astype(np.int32)
    second, third, fourth = (np.append(data, [0, 0, 0])[leads + k].astype(np.int32) & 63 for k in (1, 2, 3))
    code = np.where(first < 0xE0, (first & 31) << 6 | second, (first & 15) << 12 | second << 6 | third)
    code = np.where(first < 0xF0, code, (first & 7) << 18 | second << 12 | third << 6 | fourth)
    folded = np.where(data < 0x80, data, LEFT_OUT).astype(np.uint8)
    folded[leads] = folding()[np.minimum(code, (1 << 18) - 1)]
    kept = folded != LEFT_OUT
    return Block(block.first, folded[kept], np.append(0, np.cumsum(kept))[block.offsets])


def padded_blocks(column: pa.Array) -> Iterator[Block]:
    """Folded blocks whose texts stand between edges, followed by zeros so that no window reaches the next text."""
    for block in map(folded_block, text_blocks(column)):
        lengths = np.diff(block.offsets)
        shift = np.arange(len(block) + 1) * PADDING
        data = np.zeros(len(block.data) + shift[-1], dtype=np.uint8)
        data[np.arange(len(block.data)) + np.repeat(shift[:-1] + 1, lengths)] = block.data
        offsets = block.offsets + shift
        data[offsets[:-1]] = data[offsets[:-1] + lengths + 1] = EDGE
        yield Block(block.first, data, offsets)


def folded_texts(texts: list[str]) -> list[str]:
    """Texts in the ASCII letters that the subsequences see."""
    return [
        block.data[start:end].tobytes().decode("ascii")
        for block in map(folded_block, text_blocks(text_array(texts)))
        for start, end in zip(block.offsets[:-1], block.offsets[1:], strict=True)
    ]


def subsequences(data: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each gap pattern: the code of the subsequence at every start position, and its weight.

    Texts end in zero bytes, so every position has a code; one that starts or steps on a skipped
    character holds a zero part.
    """
    symbols = np.zeros(len(data) + 8, dtype=np.int32)
    symbols[: len(data)] = SYMBOLS[data]
    pair = {gap: symbols[:-2] << BITS | symbols[gap : len(symbols) - 2 + gap] for gap in (1, 2)}
    high = {gap: codes[: len(data)] << 2 * BITS for gap, codes in pair.items()}
    for a, b, c in GAPS:
        yield high[a] | pair[c][a + b : a + b + len(data)], SKIP_WEIGHT ** (a + b + c - 3)


def names_subsequence(codes: np.ndarray) -> np.ndarray:
    """Whether all four symbols of a code are letters or white space, at least two of them letters."""
    parts = [codes >> shift * BITS & 31 for shift in range(4)]
    return np.all([p > 0 for p in parts], axis=0) & (sum((p < 27).astype(int) for p in parts) > 1)


def sentence_starts(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Start of every sentence, and per text the range of its sentences.

    A sentence ends at a line feed, or at ``.``, ``!`` or ``?`` before white space. Longer ones are
    cut at the first white space after each 240 characters. Every text has at least one, maybe empty.
    """
    data = block.data
    space = IS_SPACE[data]
    stop = (data == 46) | (data == 33) | (data == 63)
    cut = data == 10
    cut[:-1] |= stop[:-1] & space[1:]
    firsts = block.offsets[:-1]
    starts = np.unique(np.concatenate([firsts, np.flatnonzero(cut) + 1]))
    starts = starts[starts < max(len(data), 1)]
    gaps = np.flatnonzero(space)
    if len(gaps) and len(starts):
        owner = np.searchsorted(starts, gaps, side="right") - 1
        part = (gaps - starts[np.maximum(owner, 0)]) // SENTENCE_LENGTH
        new = (part[1:] > part[:-1]) & (owner[1:] == owner[:-1])
        more = gaps[1:][new] + 1
        starts = np.union1d(starts, more[more < len(data)])
    return starts, np.searchsorted(starts, block.offsets)


def best_windows(block: Block, weights: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per sentence the largest sum of weights over one window, and the sum of the window ending at each character.

    Windows look back, so those that end in the padding after a text see that text alone.
    """
    total = np.zeros(len(block.data) + WINDOW)
    for codes, weight in subsequences(block.data):
        total[WINDOW:] += np.float32(weight) * weights[codes]
    np.cumsum(total, out=total)
    sums = total[WINDOW:] - total[:-WINDOW]
    best = np.maximum.reduceat(sums, starts)
    return best, sums


def block_margins(block: Block, model: ToxicityModel) -> np.ndarray:
    """Largest sentence margin of each text; an empty text gets the bias."""
    starts, bounds = sentence_starts(block)
    best, _ = best_windows(block, model.weights, starts)
    return np.maximum.reduceat(best, bounds[:-1]) + model.bias


def text_array(texts: list[str]) -> pa.Array:
    return pa.array(texts, type=pa.large_string())


def landmark_words(sample: list[tuple[str, int]], count: int) -> dict[str, float]:
    """Words of folded texts whose share of documents differs most between the classes, and the most common ones.

    A word that mostly repeats the letters of one already taken is passed over. Each comes with its contrast: positive if it is commoner in toxic texts, larger if it is frequent.
    """
    # Most words occur once; a small table of hashed counts keeps them out of the exact ones.
    rough = np.zeros(1 << 20, dtype=np.int32)
    for text, _ in sample:
        slots = [crc32(word.encode()) & 0xFFFFF for word in set(re.findall(r"[a-z]{2,}", text.lower()))]
        np.add.at(rough, np.array(slots, dtype=int), 1)
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    sizes = [1, 1]
    for text, label in sample:
        words = set(re.findall(r"[a-z]{2,}", text.lower()))
        seen[label].update(word for word in words if rough[crc32(word.encode()) & 0xFFFFF] > 2)
        sizes[label] += 1
    share = {w: (seen[1][w] / sizes[1], seen[0][w] / sizes[0]) for w in seen[0] | seen[1] if seen[0][w] + seen[1][w] > 2}
    contrast = {w: (a - b) / (a + b + 0.02) ** 0.5 for w, (a, b) in share.items()}
    telling = sorted(share, key=lambda w: (-abs(contrast[w]), w))
    common = sorted(share, key=lambda w: (-sum(share[w]), w))
    chosen: dict[str, float] = {}
    seen_grams: set[str] = set()
    for source in (telling, common):
        most = len(chosen) + count // 2
        for word in source:
            grams = {word[i : i + 4] for i in range(max(len(word) - 3, 1))}
            if len(chosen) < most and 2 * len(grams & seen_grams) < len(grams):
                chosen[word] = contrast[word]
                seen_grams |= grams
    return chosen


def disguised(sample: list[tuple[str, int]], contrast: dict[str, float]) -> list[tuple[str, int]]:
    """Copies of toxic texts whose most telling words have a hyphen put between their letters."""
    limit = max(contrast.values()) / 2
    # Short words also stand inside many others.
    telling = "|".join(word if len(word) > 3 else rf"\b{word}\b" for word, value in contrast.items() if value > limit)

    def split(match: re.Match) -> str:
        middle = len(match[0]) // 2
        return f"{match[0][:middle]}-{match[0][middle:]}"

    return [(re.sub(telling, split, text, flags=re.IGNORECASE), 1) for text, label in sample if label]


def landmark_map(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Landmarks in subsequence space: codes they use, and a (code, landmark) matrix of unit columns."""
    cells: dict[tuple[int, int], float] = {}
    for j, word in enumerate(words):
        for codes, weight in subsequences(np.frombuffer(f" {word} ".encode(), dtype=np.uint8)):
            for k in codes[names_subsequence(codes)].tolist():
                cells[k, j] = cells.get((k, j), 0.0) + weight
    used = np.array(sorted({k for k, _ in cells}), dtype=np.int64)
    matrix = np.zeros((len(used), len(words)))
    for (k, j), value in cells.items():
        matrix[np.searchsorted(used, k), j] = value
    return used, matrix / np.maximum(np.linalg.norm(matrix, axis=0), 1e-12)


def fit_svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, w: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps on the primal; last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6

    def loss(w: np.ndarray) -> float:
        return float(w @ ridge @ w + cost @ np.maximum(0, 1 - y * (x @ w)) ** 2)

    now = loss(w)
    for _ in range(rounds):
        active = y * (x @ w) < 1
        a, c = x[active], cost[active]
        step = np.linalg.solve(ridge + (a * c[:, None].astype(a.dtype)).T @ a, a.T @ (c * y[active])) - w
        size = 1.0
        while size > 1e-3 and loss(w + size * step) > now:
            size /= 2
        before, now = now, min(now, loss(w + size * step))
        if now >= before * (1 - 1e-4):
            break
        w = w + size * step
    return w


def fit_sigmoid(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Logistic slope and shift from margins to the probability of label 1."""
    x, w = np.column_stack([margin, np.ones(len(margin))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (label - p) - 1e-3 * w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def window_features(
    blocks: list[Block], weights: np.ndarray, row_of: np.ndarray, reduced: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Landmark features of the best window in each text's strongest sentences, and the text's number."""
    features, owners, first = [], [], 0
    for block in blocks:
        starts, bounds = sentence_starts(block)
        best, sums = best_windows(block, weights, starts)
        text = np.repeat(np.arange(len(block)), np.diff(bounds))
        order = np.lexsort([-best, text])
        rank = np.arange(len(order)) - bounds[text[order]]
        kept = np.sort(order[rank < SENTENCES_PER_TEXT])
        ends = np.append(starts[1:], len(block.data))
        at = np.array([starts[i] + np.argmax(sums[starts[i] : ends[i]]) for i in kept])
        places = np.maximum(at[:, None] - np.arange(WINDOW), 0)
        x = np.zeros((len(kept), reduced.shape[1]), dtype=np.float32)
        for codes, weight in subsequences(block.data):
            row = row_of[codes[places]]
            line, column = np.nonzero(row >= 0)
            np.add.at(x, line, np.float32(weight) * reduced[row[line, column]].astype(np.float32))
        features.append(x)
        owners.append(text[kept] + first)
        first += len(block)
    return np.concatenate(features), np.concatenate(owners)


def train(sample: list[tuple[str, int]], landmarks: int = 200) -> ToxicityModel:
    """Fit on (text, label) pairs; where no word marks toxic texts, every text gets the same score.

    That score is the share of toxic texts, but at most ``UNLEARNT``: a model without evidence flags nothing.
    """
    labels = np.array([label for _, label in sample], dtype=float)
    sample = list(zip(folded_texts([text for text, _ in sample]), labels.astype(int).tolist(), strict=True))
    words = landmark_words(sample, landmarks) if 0 < labels.sum() < len(labels) else {}
    if max(words.values(), default=0.0) <= 0:
        share = min((labels.sum() + 1) / (len(labels) + 2), UNLEARNT)
        return ToxicityModel(np.zeros(CODES, dtype=np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    copies = int(labels.sum())
    sample = sample + disguised(sample, words)
    labels = np.array([label for _, label in sample], dtype=float)
    used, matrix = landmark_map(list(words))
    row_of = np.full(CODES, -1, dtype=np.int32)
    row_of[used] = np.arange(len(used))
    gram = matrix.T @ matrix
    values, vectors = np.linalg.eigh(gram)
    keep = values > 1e-6 * values.max()
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    reduced = matrix @ whiten

    blocks = list(padded_blocks(text_array([text for text, _ in sample])))
    contrast = np.array(list(words.values()))
    w = np.append(reduced.T @ (matrix @ contrast), 0.0)
    clean_rows: list[np.ndarray] = []
    for exceeded in CLEAN_SHARES:
        weights = np.zeros(CODES, dtype=np.float32)
        weights[used] = reduced @ w[:-1]
        x, owner = window_features(blocks, weights, row_of, reduced)
        margin = x @ w[:-1] + w[-1]
        from_toxic = labels[owner] == 1
        clean_rows.append(x[~from_toxic])
        positive = x[from_toxic & (margin > np.quantile(margin[~from_toxic], exceeded))]
        if not len(positive):
            break
        negative = np.concatenate(clean_rows)
        y = np.repeat([1.0, -1.0], [len(positive), len(negative)])
        cost = np.repeat([COST / len(positive), COST / len(negative)], [len(positive), len(negative)])
        w = fit_svm(np.concatenate([positive, negative]), y, cost, w)
    weights = np.zeros(CODES, dtype=np.float32)
    weights[used] = reduced @ w[:-1]
    model = ToxicityModel(weights, float(w[-1]), 1.0, 0.0)
    best = np.concatenate([block_margins(block, model) for block in blocks])
    # Margins beyond two are no better separated; counting them would move the limit away from disguised insults.
    plain = len(labels) - copies
    model.slope, model.shift = fit_sigmoid(np.clip(best[:plain], -2, 2), labels[:plain])
    return model


def toxicity_score(model: ToxicityModel):
    """A column function from text to the probability that the text is toxic; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = [block_margins(block, model) for block in padded_blocks(texts)]
        margin = np.concatenate(margins) if margins else np.zeros(0)
        return pa.array(1 / (1 + np.exp(-np.clip(model.slope * margin + model.shift, -500, 500))))

    return score


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_size: int = 2000) -> ToxicityModel:
    """Train on at most ``sample_size`` labelled documents, half of each class, none of them held out."""
    return train(training_sample(documents, labels, "toxic", sample_size, balanced=True))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 up).

    An empty or null text gets the score of a text without any known insult. Repeated ids are
    scored row by row; without labels of both classes every document gets the same score, below 0.5.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    score = toxicity_score(fit_toxicity(documents, read_table(spark, tables_dir, "labels")))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
