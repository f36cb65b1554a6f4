"""The text operators applied to whole tables of a data folder, one query each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.collocations import collocations
from leadlake.llm.decontaminate import benchmark_matches
from leadlake.llm.main_text import main_text_of
from leadlake.llm.ngram_join import similar_documents
from leadlake.llm.packing import ids_crc32, packed_documents
from leadlake.llm.personal_data import KINDS, personal_spans
from leadlake.llm.pieces import encoded_texts
from leadlake.llm.quality import with_quality
from leadlake.llm.quotes import reply_ordered
from leadlake.llm.samples import fold
from leadlake.llm.sharding import sharded
from leadlake.llm.toxicity import with_toxicity
from leadlake.llm.vectors import similar_vectors
from leadlake.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page with its length in characters."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", main_text_of("html").alias("text"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its class of similar documents and how many it is linked with."""
    return similar_documents(_table(spark, data_dir, "documents").select("doc_id", "text"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its shard of eight and its place there; the shards have near equal bytes."""
    placed = sharded(_table(spark, data_dir, "documents").select("doc_id", "text"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def conversations_without_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message in reply order, without quotes."""
    return reply_ordered(_table(spark, data_dir, "conversations"))


def near_equal_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding with its links and its group."""
    return similar_vectors(_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; a third of the ids is held out of fitting."""
    held_out = fold("doc_id", 3) == 1
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_quality(docs, _table(spark, data_dir, "labels").where(~held_out), into="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: counts of what the patterns find, and where all of it stands."""
    found = personal_spans(_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [F.regexp_count("base", F.lit(rf"\b{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document with its nearest examples; a fifth of the ids is held out of fitting."""
    held_out = fold("doc_id", 5) == 0
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out), into="toxicity")
    score = F.col("toxicity.score")
    return scored.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), F.col("toxicity.evidence").alias("evidence"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document and the text decoded from them."""
    return encoded_texts(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item that a document contains, edited ones too."""
    return benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a check sum of its token ids."""
    pieces = packed_documents(_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", F.size("ids").cast("long").alias("length"), ids_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2,000 collocations of each language of the documents."""
    return collocations(_table(spark, data_dir, "documents"))
