"""Groups of near-equal embeddings: an exact range join by cosine.

Unit vectors are compared by their distance, a metric. Each vector is at home with its nearest pivot; the triangle
inequality bounds how far from a pivot the partners of its home vectors can lie, and vectors within that bound are
copied there. Cells are then joined on their own, and no pair within the range is missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.llm.links import count_links, groups_of
from leadlake.session import checkpoint_root

MIN_COSINE = 0.93
CELL_ROWS = 4096
MAX_PIVOTS = 2000
BLOCK_ROWS = 2048


def unit_vectors(rows: DataFrame) -> DataFrame:
    """rows(id, label, vector) with vector as a unit vector of doubles; those that have none are left out."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    doubles = rows.where("label is not null and vector is not null").withColumn("vector", F.col("vector").cast("array<double>"))
    sound = doubles.where(F.forall("vector", finite)).withColumn("most", F.array_max(F.transform("vector", F.abs))).where("most > 0")
    scaled = sound.withColumn("vector", F.transform("vector", lambda x: x / F.col("most")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    return scaled.withColumn("norm", norm).select("id", "label", F.transform("vector", lambda x: x / F.col("norm")).alias("vector"))


def in_cells(units: DataFrame, pivots: dict, reach: float) -> DataFrame:
    """(cell, id, home) of units(id, label, vector): the home of each vector and the cells where it may have partners."""
    shared = units.sparkSession.sparkContext.broadcast(pivots)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, size), own in batch.groupby([batch.label, batch.vector.map(len)]):
                points = shared.value.get((label, size))
                if points is None:
                    yield pd.DataFrame({"cell": f"{label}/{size}/0", "id": own.id, "home": True})
                    continue
                cosine = np.stack(own.vector.to_numpy()) @ points.T
                distance = np.sqrt(np.maximum(0, 2 - 2 * cosine))
                home = distance.argmin(1)
                row, cell = np.nonzero(distance <= distance.min(1)[:, None] + 2 * reach + 1e-6)
                yield pd.DataFrame({"cell": [f"{label}/{size}/{c}" for c in cell], "id": own.id.to_numpy()[row], "home": home[row] == cell})

    return units.select("id", "label", "vector").mapInPandas(place, f"cell string, id {dict(units.dtypes)['id']}, home boolean")


def similar_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: its id, n_links, component_id and kept.

    Vectors of one label and length with a cosine of at least min_cosine are linked. n_links counts the others linked
    directly, component_id is the smallest id reachable, kept marks the vector with that id. Null and zero vectors,
    those with null or non-finite parts and those without a label link with nothing. A row that repeats an id counts once and gets the same result.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    units = unit_vectors(rows).dropDuplicates(["id"]).checkpoint()
    classes = units.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    total = classes.count()
    cell_rows = max(CELL_ROWS, total // MAX_PIVOTS)
    large = classes.groupBy("label").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > cell_rows)
    chosen = classes.join(large, "label").where(F.pmod(F.xxhash64("id"), F.col("n")) < F.ceil(F.col("n") / cell_rows)).select("label", "vector").limit(2 * MAX_PIVOTS)
    by_label = defaultdict(list)
    for r in chosen.collect():
        by_label[r.label, len(r.vector)].append(r.vector)
    members = in_cells(classes, {k: np.array(v) for k, v in by_label.items()}, float(np.sqrt(2 - 2 * min_cosine))).checkpoint()

    def compare(contents: list, up: np.ndarray, across: np.ndarray) -> np.ndarray:
        matrix = np.stack(contents)
        return matrix[up] @ matrix[across].T >= min_cosine

    links, edges = count_links(members, classes.select("id", F.col("vector").alias("content"), "copies"), compare, BLOCK_ROWS)
    by_class = classes.join(links, "id", "left").join(groups_of(edges), "id", "left").select(
        "label", "vector", F.coalesce("group_id", "id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    linked = units.join(by_class, ["label", "vector"]).select("id", "component_id", "n_links")
    component = F.coalesce("component_id", "id")
    return rows.select("id").join(linked, "id", "left").select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )
