"""Secrets in texts: known forms, and tokens whose characters look random.

Known forms are assignments to names such as ``password`` or ``token``, cloud access keys and long
hexadecimal strings. Other long tokens of letters and digits go through a battery of tests. In the
token's inferred encoding, three tests ask how well it fits characters drawn evenly: a chi-squared test
of the alphabet's use, a runs test of character kinds, and lag-one serial correlation. Fisher's method
combines them into one misfit. How often a token made of words and numbers has a misfit as small
depends on its length, and is taken from drawn tokens of the same length. With that probability, the
share of false discoveries within a document is held at ``FALSE_DISCOVERIES``. Long tokens are tested
in overlapping windows that cover all of them, so that a path or padding around a key doesn't hide it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meterline.llm.textblocks import text_blocks
from meterline.session import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}")
TOKEN = re.compile(rb"[A-Za-z0-9+/_=-]{20,}")
FALSE_DISCOVERIES = 0.001
ENCODINGS = {
    "hex": b"0123456789abcdef",
    "capital hex": b"0123456789ABCDEF",
    "base32": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "alphanumeric": b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_=",
}
#: Letters of English prose from the most to the least frequent, with their shares in per mille.
PROSE = dict(zip("etaoinshrdlcumwfgypbvkjxqz", (127, 91, 82, 75, 70, 67, 63, 61, 60, 43, 40, 28, 28, 24, 24, 22, 20,
                                               20, 19, 15, 10, 8, 2, 2, 1, 1), strict=True))
#: Tokens made of words and numbers: chance of leaving a run of one kind at a character, shares of digits,
#: capitals and small letters among runs, and share of joints such as '-' or '/'.
RUN_ENDS = 0.08
RUN_KINDS = (0.25, 0.15, 0.6)
JOINTS = 0.12
#: Tokens of more than two windows are tested window by window, each half over the next.
WINDOW = 32


class Span(NamedTuple):
    """A secret's place in code points; ``value`` is where the secret part begins."""

    start: int
    kind: int
    end: int
    value: int


@lru_cache
def _kinds(alphabet: bytes) -> np.ndarray:
    """Kind of each character of an alphabet: 0 digit, 1 capital, 2 small letter, 3 joint."""
    return np.array([3 if c in b"+/_=-" else c // 32 - 1 for c in alphabet])


def misfit(codes: np.ndarray, alphabet: bytes) -> np.ndarray:
    """Fisher's statistic of the three tests for each row of character places in the alphabet.

    Rows of evenly drawn characters have about 6; structure of any sort raises it.
    """
    rows, n = codes.shape
    size, kinds = len(alphabet), _kinds(alphabet)
    counts = np.bincount((codes + size * np.arange(rows)[:, None]).ravel(), minlength=rows * size).reshape(rows, size)
    uneven = (counts.astype(float) ** 2).sum(axis=1) * size / n - n
    spread = 2 / (9 * (size - 1))
    uniformity = (np.cbrt(uneven / (size - 1)) - 1 + spread) / math.sqrt(spread)

    kind = kinds[codes]
    changes = ((kind[:, 1:] != kind[:, :-1]) & (kind[:, 1:] < 3) & (kind[:, :-1] < 3)).sum(axis=1)
    shares = np.bincount(kinds, minlength=4)[:3] / size
    chance = shares.sum() ** 2 - (shares**2).sum()
    runs = (changes - (n - 1) * chance) / math.sqrt((n - 1) * chance * (1 - chance))

    middle = codes - codes.mean(axis=1, keepdims=True)
    serial = (middle[:, 1:] * middle[:, :-1]).sum(axis=1) / np.maximum((middle**2).sum(axis=1), 1e-9) * math.sqrt(n)
    tails = [0.5 * _erfc(uniformity), 0.5 * _erfc(-runs), _erfc(np.abs(serial))]  # uneven use, few runs, any correlation
    return -2 * np.log(np.maximum(tails, 1e-300)).sum(axis=0)


def _erfc(deviations: np.ndarray) -> np.ndarray:
    return np.array([math.erfc(x / math.sqrt(2)) for x in deviations])


@lru_cache(1024)
def _usual_misfit(alphabet: bytes, n: int) -> tuple[float, float]:
    """Mean and deviation of the misfit's cube root over drawn tokens of ``n`` characters in words and numbers."""
    draw, rows = np.random.default_rng(n), 2000
    kinds = _kinds(alphabet)
    prose = np.array([PROSE.get(chr(c).lower(), 1) for c in alphabet], float)
    offered = np.array(RUN_KINDS) * [(kinds == kind).any() for kind in range(3)]
    picks = draw.choice(3, (rows, n), p=offered / offered.sum())
    starts = draw.random((rows, n)) < RUN_ENDS
    starts[:, 0] = True
    kind = np.take_along_axis(picks, np.maximum.accumulate(np.where(starts, np.arange(n), 0), axis=1), axis=1)
    if (kinds == 3).any():
        kind[draw.random((rows, n)) < JOINTS] = 3
    codes = np.zeros((rows, n), int)
    for k in np.unique(kind):
        weights = np.where(kinds == k, prose, 0)
        codes[kind == k] = draw.choice(len(alphabet), int((kind == k).sum()), p=weights / weights.sum())
    mixed = (kind == 0).any(axis=1) & ((kind == 1) | (kind == 2)).any(axis=1)
    roots = np.cbrt(misfit(codes[mixed], alphabet))
    return float(roots.mean()), float(roots.std())


def randomness(token: bytes) -> float:
    """Probability that a token of this length, made of words and numbers, fits even drawing as well."""
    alphabet = next((x for x in ENCODINGS.values() if not set(token) - set(x)), ENCODINGS["base64"])
    found = float(np.cbrt(misfit(np.array([[alphabet.index(c) for c in token]]), alphabet))[0])
    mean, deviation = _usual_misfit(alphabet, len(token))
    return 0.5 * math.erfc((mean - found) / deviation / math.sqrt(2))


def _parts(token: bytes) -> Iterator[bytes]:
    """The token, or the windows that cover a long one; only parts with letters and digits."""
    last = len(token) - WINDOW
    whole = len(token) <= 2 * WINDOW
    for part in [token] if whole else (token[at : at + WINDOW] for at in [*range(0, last, WINDOW // 2), last]):
        if re.search(rb"[0-9]", part) and re.search(rb"[A-Za-z]", part):
            yield part


def random_tokens(text: bytes) -> list[tuple[int, int]]:
    """Byte ranges of tokens that hold a part found random."""
    found = sorted((randomness(part), m.start(), m.end()) for m in TOKEN.finditer(text) for part in _parts(m[0]))
    last = max((i for i, (p, _, _) in enumerate(found) if p <= FALSE_DISCOVERIES * (i + 1) / len(found)), default=-1)
    return sorted({(start, end) for _, start, end in found[: last + 1]})


def secret_spans(text: bytes) -> list[Span]:
    """All secrets of a UTF-8 text, by start and then by kind, in code points."""
    found = [(m.start(), 0, m.end(), m.start(1)) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    rest = bytearray(text)  # what a token holds beside a known secret is tested by itself
    for start, _, end, _ in found:
        rest[start:end] = b" " * (end - start)
    found += [(start, 3, end, start) for start, end in random_tokens(bytes(rest))]
    if not found:
        return []
    place = (lambda at: at) if text.isascii() else (lambda at: len(text[:at].decode()))
    return sorted(Span(place(a), kind, place(b), place(v)) for a, kind, b, v in found)


def column_spans(column: pa.Array) -> Iterator[list[Span]]:
    """Secrets of each text of an Arrow column."""
    for block in text_blocks(column):
        data = block.data.tobytes()
        for start, end in zip(block.offsets[:-1], block.offsets[1:], strict=True):
            yield secret_spans(data[start:end])


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Find secrets in every text: doc_id and spans, an array of (kind, start, end) in code points.

    A null text has none. Rows with the same doc_id are scanned one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            rows = [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in x] for x in column_spans(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(kind))], ["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    )


@F.arrow_udf(StringType())
def without_secrets(texts: pa.Array) -> pa.Array:
    """Texts with each secret value replaced by ``[secret]``; a null text stays null."""
    out = []
    for text, spans in zip(texts.to_pylist(), column_spans(texts), strict=True):
        done, parts = 0, []
        for value, end in sorted((s.value, s.end) for s in spans):
            if value >= done:
                parts += [text[done:value], "[secret]"]
            done = max(done, end)
        out.append("".join([*parts, text[done:]]) if spans else text)
    return pa.array(out, pa.string())


def secret_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of the known forms, a digest of their spans, and all spans as text."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != KINDS[3])
    write = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    return found.select(
        "doc_id", *[count(name) for name in KINDS[:3]], F.sha2(write(known), 256).alias("base_sha256"), write(F.col("spans")).alias("spans")
    )
