"""Bounded samples of labelled documents for training, apart from a fixed held-out fifth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: CRC-32 of its id as text, divisible by five."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_sample(
    documents: DataFrame, labels: DataFrame, label: str, size: int, balanced: bool = False
) -> list[tuple[str, int]]:
    """At most ``size`` (text, label) pairs, the same ones on every run; ``balanced``: half of each class.

    Held-out documents, null ids and null labels are never taken. Only ids and labels are sorted;
    the bounded list of ids then picks the texts.
    """
    usable = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("doc_id")))
        .distinct()
    )
    order = [F.xxhash64("doc_id"), "doc_id", "label"]
    if balanced:
        parts = [usable.where(F.col("label") == value).orderBy(*order).limit(size // 2) for value in (0, 1)]
        picked = parts[0].unionByName(parts[1])
    else:
        picked = usable.orderBy(*order).limit(size)
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")  # at most ``size`` ids
        .orderBy("doc_id", "text", "label")
        .limit(size)
    )
    return [(row.text or "", row.label) for row in rows.collect()]
