"""From raw documents to packed training sequences.

Toxic documents go first, then exact copies and near copies; what is left is
tokenised and packed.  Every stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.byte_bpe import read_vocabulary
from fleetcast.llm.exact_dedup import exact_duplicates
from fleetcast.llm.jobs import BYTE_VOCABULARY, usable_labels
from fleetcast.llm.packing import pack_documents
from fleetcast.llm.simhash import near_duplicates
from fleetcast.llm.storage import saved
from fleetcast.llm.toxicity import TOXIC, fit_sample, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxic mark; those without text stay."""
    model = fit_sample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), usable_labels())
    return docs.where(toxicity(F.col("text"), model) < TOXIC)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the largest ``doc_id``."""
    dropped = saved(exact_duplicates(docs).where(~F.col("kept")).select("doc_id"), "exact-copies")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by close fingerprints, the one with the smallest ``doc_id``."""
    groups = near_duplicates(docs, words=3, max_bits=2)
    dropped = saved(groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id"), "near-copies")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 1024 tokens."""
    return pack_documents(docs, read_vocabulary(BYTE_VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
