"""Quality scores by nearest-neighbour voting in a latent-semantic space.

A text is described by its words and by how it is written: hashed words, runs of four character
classes (lower case, upper case, digit, white space, each punctuation mark), and how often words and
word windows repeat. Term weighting and a truncated singular value decomposition, both fitted on the
labelled sample, turn the counts into short vectors. Each document is compared with every labelled
vector by cosine, in blocks, and its nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.labelled import held_out, training_sample
from meterline.llm.textblocks import IS_SPACE, Block, block_words, text_blocks, window_hashes
from meterline.session import read_table

BITS = 10
TERMS = 1 << BITS
WORD_TERMS = 1 << 11
REPEATS = 24
BLOCK_BYTES = 1 << 18

CLASSES = np.arange(256, dtype=np.uint32)
CLASSES[97:123] = 97
CLASSES[65:91] = 65
CLASSES[48:58] = 48
CLASSES[128:] = 97
CLASSES[IS_SPACE] = 32


@dataclass
class QualityModel:
    """Term weights, projection and mean of the latent space, and the labelled vectors in it."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int


def _unit_counts(text: np.ndarray, term: np.ndarray, n: int, width: int) -> np.ndarray:
    counts = np.sqrt(np.bincount(text * width + term, minlength=n * width).reshape(n, width).astype(np.float32))
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def term_counts(block: Block) -> np.ndarray:
    """Square roots of term counts, a unit row of each kind per text, with the repetition terms at the end."""
    n = len(block)
    codes = CLASSES[block.data]
    runs = codes.copy()
    for k in (1, 2, 3):
        runs[:-k or None] = runs[:-k or None] * np.uint32(2654435761) + codes[k:]
    runs = (runs * np.uint32(2246822519)) >> np.uint32(32 - BITS)
    text = np.repeat(np.arange(n), np.diff(block.offsets))
    words = block_words(block, lower=True)
    owner = np.repeat(np.arange(n), np.diff(words.bounds))
    bucket = (words.hashes >> np.uint64(64 - 11)).astype(np.int64)
    counts = np.hstack([_unit_counts(text, runs, n, TERMS), _unit_counts(owner, bucket, n, WORD_TERMS)])
    repeats = np.zeros((n, REPEATS), dtype=np.float32)
    for i in range(n):
        own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
        if len(own):
            windows = window_hashes(own, 3)
            next_to = (own[1:] == own[:-1]).mean() if len(own) > 1 else 0.0
            again = 1 - len(np.unique(windows)) / len(windows)
            for part, share in enumerate((next_to, again)):
                repeats[i, part * 12 + min(int(share * 12), 11)] = 1
    return np.hstack([counts, repeats])


def project(block: Block, model: QualityModel) -> np.ndarray:
    """Unit vectors of a block's texts in the latent space; an empty text stays near the origin."""
    latent = (term_counts(block) * model.weights) @ model.projection
    return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)


def train(sample: list[tuple[str, int]], dimensions: int = 48, neighbours: int = 15) -> QualityModel:
    """Fit the latent space on labelled texts and keep their vectors."""
    column = pa.array([text for text, _ in sample], type=pa.large_string())
    blocks = list(text_blocks(column, BLOCK_BYTES))
    width = TERMS + WORD_TERMS + REPEATS
    terms = np.concatenate([term_counts(b) for b in blocks]) if blocks else np.zeros((0, width), dtype=np.float32)
    weights = np.log((len(terms) + 1) / ((terms > 0).sum(axis=0) + 1)).astype(np.float32) + 0.1
    weighted = terms * weights
    _, vectors = np.linalg.eigh(weighted.T @ weighted)
    model = QualityModel(weights, vectors[:, ::-1][:, :dimensions], np.zeros((0, dimensions)), np.zeros(0), neighbours)
    if blocks:
        model.vectors = np.concatenate([project(b, model) for b in blocks])
        model.labels = np.array([label for _, label in sample], dtype=np.float32)
    return model


def votes(block: Block, model: QualityModel) -> np.ndarray:
    """Share of good labels among the nearest neighbours, weighted by similarity and softly smoothed."""
    if not len(model.labels):
        return np.full(len(block), 0.5)
    cosine = project(block, model) @ model.vectors.T
    k = min(model.neighbours, cosine.shape[1])
    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0) ** 4 + 1e-6
    prior = model.labels.mean()
    return ((weight * model.labels[near]).sum(axis=1) + 0.05 * prior) / (weight.sum(axis=1) + 0.05)


def quality_score(model: QualityModel):
    """A column function from text to the estimated probability of good quality; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [votes(block, model) for block in text_blocks(texts, BLOCK_BYTES)]
        return pa.array(np.concatenate(parts).astype(float) if parts else np.zeros(0))

    return score


def fit_quality(documents: DataFrame, labels: DataFrame, sample_size: int = 3000) -> QualityModel:
    """Train on at most ``sample_size`` labelled documents, none of them held out."""
    return train(training_sample(documents, labels, "quality", sample_size))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.3 up).

    Empty and null texts are scored like any other; without labels every score is 0.5. Repeated
    ids are scored row by row.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    score = quality_score(fit_quality(documents, read_table(spark, tables_dir, "labels")))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )
