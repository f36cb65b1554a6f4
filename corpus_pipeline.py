"""Prepare a corpus for training: remove toxic documents, near copies, benchmark passages and personal data, then encode.

Every stage is a function of (spark, docs, data_dir). It gets what the stage before has kept, as written to Parquet,
and all but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.decontaminate import without_benchmark
from leadlake.llm.ngram_join import without_near_copies
from leadlake.llm.personal_data import without_personal_data
from leadlake.llm.pieces import encoded_texts
from leadlake.llm.toxicity import REJECT_FROM, toxicity_scorer
from leadlake.session import new_work_dir
from leadlake.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose nearest labelled examples are mostly not toxic."""
    score = toxicity_scorer(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.where(score(F.col("text"))["score"] < REJECT_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of similar ones."""
    return without_near_copies(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; n_chars is counted anew."""
    return without_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of each document."""
    return encoded_texts(docs).select("doc_id", "piece_ids", "n_pieces")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("personal data", mask_personal_data),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to a new folder and read again."""
    docs, folder = spark.read.parquet(table_path(data_dir, "documents")), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
