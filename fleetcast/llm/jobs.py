"""The operators applied to whole tables; each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import alignment, bpe, exact_dedup, graph_search, line_templates, packing, quality, resharding, simhash, token_counts, toxicity, warc
from fleetcast.llm.byte_bpe import read_model, read_vocabulary

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 24


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def usable_labels(parts: int = 3, held_out: int = 1) -> Column:
    """Labels that models may learn from; one of ``parts``, by the hash of the id, is held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts != held_out


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and account for what is read back."""
    found = warc.archive_round_trip(_table(spark, tables_dir, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def drop_template_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that recur across them, short ones too."""
    return line_templates.drop_recurring_lines(_table(spark, tables_dir, "documents"), min_tokens=1)


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 512."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, read_vocabulary(BYTE_VOCABULARY)).drop("text")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_sample(docs, _table(spark, tables_dir, "labels"), usable_labels())
    scored = docs.select("doc_id", (~usable_labels()).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC).cast("int"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return graph_search.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def group_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def even_out_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread documents that lie in shards by source evenly over as many shards."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    by_source = F.pmod(F.xxhash64("source"), F.lit(SHARDS))
    placed = resharding.reshard(docs, by_source, SHARDS, new_count=SHARDS)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", F.crc32(text).alias("text_crc32"), law, "shard", F.col("slot").cast("long"), grown, "moved")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    docs = _table(spark, tables_dir, "documents")
    packed = packing.pack_documents(docs, read_vocabulary(BYTE_VOCABULARY), with_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's word-level BPE ids and of the text they give back."""
    return bpe.round_trip(_table(spark, tables_dir, "documents"), read_vocabulary(WORD_VOCABULARY))


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash and the group of near copies it belongs to."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), words=3, max_bits=2)


def align_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    docs = _table(spark, tables_dir, "documents")
    return alignment.align_documents(docs, read_vocabulary(BYTE_VOCABULARY), read_model(PIECE_MODEL), with_groups=False)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labels."""
    docs, usable = _table(spark, tables_dir, "documents").select("doc_id", "text"), usable_labels(4, 2)
    model = quality.fit_sample(docs, _table(spark, tables_dir, "labels"), usable)
    scored = docs.select("doc_id", (~usable).alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.GOOD).cast("int"))
