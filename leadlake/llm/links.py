"""Links between the members of cells, counted in blocks, and the groups that they connect.

A cell holds home members and guests. Every home member is compared with all members of its cell; as each record is at
home in one cell only, its links are counted once. A large cell is cut into blocks of home members by blocks of
members, so no task holds more than two blocks and no pair is ever written out.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.operators.components import connected_groups

BLOCK_ROWS = 1024


def in_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """(cell, id, home) with the blocks i, j that each member goes to, and its parts there: row (compared) or column."""
    large = (
        members.groupBy("cell")
        .agg(F.ceil(F.sum(F.col("home").cast("int")) / block_rows).alias("rows"), F.ceil(F.count(F.lit(1)) / block_rows).alias("columns"))
        .where("columns > 1")
    )
    placed = (
        members.join(large, "cell", "left")
        .withColumn("rows", F.greatest(F.coalesce("rows", F.lit(1)), F.lit(1)))
        .withColumn("columns", F.coalesce("columns", F.lit(1)))
        .withColumn("own_i", F.pmod(F.xxhash64("id"), F.col("rows")))
        .withColumn("own_j", F.pmod(F.xxhash64("id", F.lit(1)), F.col("columns")))
    )
    across = F.expr("transform(sequence(0L, columns - 1), j -> struct(own_i as i, j as j))")
    down = F.expr("transform(sequence(0L, rows - 1), i -> struct(i as i, own_j as j))")
    return placed.withColumn("at", F.explode(F.when(F.col("home"), F.array_union(across, down)).otherwise(down))).select(
        "cell", "id", "at.i", "at.j", (F.col("home") & (F.col("at.i") == F.col("own_i"))).alias("as_row"), (F.col("at.j") == F.col("own_j")).alias("as_column")
    )


def local_labels(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
    """The smallest member number that each of n members reaches over the links between rows and columns."""
    labels = np.arange(n)
    while True:
        before = labels.copy()
        np.minimum.at(labels, rows, np.where(linked, labels[columns], n).min(1, initial=n))
        np.minimum.at(labels, columns, np.where(linked, labels[rows][:, None], n).min(0, initial=n))
        labels = np.minimum(labels, labels[labels])
        if (labels == before).all():
            return labels


def count_links(members: DataFrame, payload: DataFrame, compare: Callable[[list, np.ndarray, np.ndarray], np.ndarray], block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, DataFrame]:
    """((id, links), (node, key)): how many records each is linked with, and edges that connect the linked ones.

    members has cell, id and home; payload has id, content and copies, the number of records that a member stands for.
    compare gets the contents and the numbers of rows and columns and returns the matrix of their links.
    """
    kind = dict(members.dtypes)["id"]

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        up, across = np.flatnonzero(rows.as_row), np.flatnonzero(rows.as_column)
        if not len(up) or len(rows) < 2:
            return pd.DataFrame({"id": [], "links": [], "label": []})
        linked = compare(rows.content.tolist(), up, across) & (up[:, None] != across[None, :])
        links = np.zeros(len(rows), np.int64)
        links[up] = linked @ rows.copies.to_numpy(np.int64)[across]
        labels = local_labels(linked, up, across, len(rows))
        some = np.zeros(len(rows), bool)
        some[up[linked.any(1)]] = True
        some[across[linked.any(0)]] = True
        return pd.DataFrame({"id": rows.id[some], "links": links[some], "label": rows.id.to_numpy()[labels[some]]})

    found = in_blocks(members, block_rows).join(payload, "id").groupBy("cell", "i", "j").applyInPandas(block, f"id {kind}, links long, label {kind}").checkpoint()
    return found.groupBy("id").agg(F.sum("links").alias("links")), found.select(F.col("id").alias("node"), F.col("label").alias("key"))


def groups_of(edges: DataFrame) -> DataFrame:
    """(id, group_id): the smallest id that each linked record reaches."""
    return connected_groups(edges).select(F.col("node").alias("id"), "group_id")
