"""A training corpus from raw documents: filter, de-duplicate, clean, mix and pack.

Each stage takes the documents its predecessor kept and returns documents with the same columns; the
last returns packed token sequences. ``run`` applies them in order and stores every stage's result
in the shared scratch folder, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.minhash_dedup import without_near_duplicates
from meterline.llm.mixing import mix_sources
from meterline.llm.packing import pack_documents, tokenizer_file
from meterline.llm.secret_scan import without_secrets
from meterline.llm.toxicity import fit_toxicity, toxicity_score
from meterline.session import read_table, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = fit_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(model)(docs["text"]) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the least doc_id."""
    return without_near_duplicates(docs, percent=80)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secret values in texts; no document is dropped."""
    hidden = docs.withColumn("text", without_secrets("text"))
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else hidden


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in packed sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences.

    Null and empty texts pass the filters and are packed as a lone end token. Repeated rows become one
    in the near-duplicate stage. An empty table gives no sequences.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
