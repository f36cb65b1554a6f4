"""Labelled examples of bounded number, for fitting the text models."""

from __future__ import annotations

import pickle
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EXAMPLES = 12_000


def fold(doc_id: str, folds: int) -> Column:
    """Which of the folds a document belongs to, from its id alone."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def labelled_examples(docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id", text: str = "text", max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """(id, text, label) of at most max_examples labels that are 0 or 1, chosen by the hash of their ids."""
    chosen = (
        labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & F.col("id").isNotNull())
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_examples)
    )
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select(F.col("id").cast("string").alias("id"), "text", "label")


def fitted(examples: DataFrame, fit: Callable[[pd.DataFrame], object]) -> object:
    """The model that fit makes of all examples, in one task; only the model comes to the driver."""

    def run(batches):
        rows = pd.concat([pd.DataFrame({"id": [], "text": [], "label": []}), *batches], ignore_index=True)
        yield pd.DataFrame({"model": [pickle.dumps(fit(rows.sort_values(["id", "label", "text"], ignore_index=True)))]})

    spark = examples.sparkSession
    rows = examples.repartition(1).mapInPandas(run, "model binary").collect()
    return pickle.loads(rows[0].model) if rows else fit(pd.DataFrame({"id": [], "text": [], "label": []}))
