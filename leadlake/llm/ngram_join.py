"""Similarity join of texts on word five-grams: which documents have a Jaccard similarity of 0.8 or more.

Candidates come from MinHash bands of one fixed length: the longest at which a pair right at the threshold shares some
band with the target recall. Texts that meet are compared exactly, on all their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.links import count_links, groups_of
from leadlake.llm.words import U, mixed, separated, shingles, slices
from leadlake.session import checkpoint_root

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 24
FULL_DEPTH = 16
RECALL = 0.999


def prefix_depth(threshold: float, recall: float = RECALL, trees: int = TREES) -> int:
    """The longest prefix at which a pair of just that similarity is found with the given recall."""
    depth = FULL_DEPTH
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def forest_keys(hashes: np.ndarray, offsets: np.ndarray, depth: int, trees: int = TREES) -> np.ndarray:
    """text x tree: hash of the first depth MinHash values of each tree; every text must have a shingle."""
    factors = np.random.default_rng(5).integers(1, 1 << 63, (trees, depth, 2), dtype=U)
    keys = np.zeros((len(offsets) - 1, trees), U)
    values = np.empty_like(hashes)
    for tree in range(trees):
        for level in range(depth):
            np.multiply(hashes, factors[tree, level, 0] | U(1), out=values)
            values += factors[tree, level, 1]
            keys[:, tree] = mixed(keys[:, tree] * U(31) + np.minimum.reduceat(values, offsets[:-1]))
    return keys


def signatures(docs: DataFrame, depth: int) -> DataFrame:
    """(id, content fingerprint a and b, keys) of the rows of docs(id, text) that have a word."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for words in slices(map(separated, batch.text)):
                hashes, offsets = shingles(words, SHINGLE_WORDS)
                some = np.flatnonzero(np.diff(offsets))
                if len(some):
                    begins = np.append(offsets[some], len(hashes))
                    prints = [np.add.reduceat(x, begins[:-1]).view(np.int64) for x in (hashes, mixed(hashes + U(1)))]
                    keys = forest_keys(hashes, begins, depth).view(np.int64)
                    yield pd.DataFrame({"id": batch.id.to_numpy()[words.first + some], "a": prints[0], "b": prints[1], "keys": list(keys)})

    return docs.mapInPandas(sign, f"id {dict(docs.dtypes)['id']}, a long, b long, keys array<long>")


def meeting_cells(found: DataFrame) -> DataFrame:
    """(cell, id, home) for found(id, keys): texts that share a key meet in the home cell of either.

    A text's home is the smallest id that it meets directly, so a group of near copies shares one home.
    """
    spread = found.select("id", F.posexplode("keys").alias("tree", "key"))
    shared = spread.groupBy("tree", "key").agg(F.min("id").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    meeting = spread.join(shared, ["tree", "key"]).checkpoint()
    homes = meeting.groupBy("id").agg(F.min("low").alias("cell"))
    visited = meeting.join(homes, "id").select("tree", "key", "cell").distinct()
    guests = meeting.select("tree", "key", "id").join(visited, ["tree", "key"]).select("cell", "id", F.lit(False).alias("home"))
    return guests.unionByName(homes.select("cell", "id", F.lit(True).alias("home"))).groupBy("cell", "id").agg(F.max("home").alias("home"))


def jaccard_links(threshold: float):
    """The comparison of texts for count_links."""

    def compare(texts: list[str], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        sets = []
        for words in slices(map(separated, texts)):
            hashes, offsets = shingles(words, SHINGLE_WORDS)
            sets += [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        sizes = np.array([len(s) for s in sets])
        values, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        common = np.cumsum(counts > 1) - 1  # only shingles of several texts count in overlaps
        owner, codes = owner[ok := counts[codes] > 1], common[codes[ok]]
        order = np.argsort(codes, kind="stable")
        owner, codes = owner[order], codes[order]
        overlap = np.zeros((len(rows), len(columns)), np.float32)
        for low in range(0, int(codes[-1]) + 1 if len(codes) else 0, 4096):
            a, b = np.searchsorted(codes, [low, low + 4096])
            has = np.zeros((len(sets), min(4096, int(codes[-1]) + 1 - low)), np.float32)
            has[owner[a:b], codes[a:b] - low] = 1
            overlap += has[rows] @ has[columns].T
        union = sizes[rows][:, None] + sizes[columns][None, :] - overlap
        return overlap >= threshold * union - 1e-6

    return compare


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: its id, class_id and n_links.

    n_links counts the other documents whose five-word shingles have a Jaccard similarity of at least threshold with
    its own, copies included; class_id is the smallest id that it reaches over such links, its own if it has none.
    Texts of fewer than five words match equal ones only; null and wordless texts link with nothing.
    A row that repeats an id is the same document: it counts once and gets the same result. Rows without an id are no
    document that others could be linked with: their class_id is null and their n_links 0.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    signed = signatures(rows.where(F.col("id").isNotNull()), prefix_depth(threshold)).dropDuplicates(["id"]).checkpoint()
    copies = signed.groupBy("a", "b").agg(F.min(F.struct("id", "keys")).alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = copies.select("a", "b", "copies", "first.id", "first.keys").checkpoint()
    members = meeting_cells(classes.select("id", "keys")).checkpoint()
    payload = rows.withColumnRenamed("text", "content").join(members.select("id").distinct().join(classes.select("id", "copies"), "id"), "id").dropDuplicates(["id"])
    links, edges = count_links(members, payload, jaccard_links(threshold))
    by_class = (
        classes.drop("keys")
        .join(links, "id", "left")
        .join(groups_of(edges), "id", "left")
        .select("a", "b", F.coalesce("group_id", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    linked = signed.select("id", "a", "b").join(by_class, ["a", "b"]).select("id", "class_id", "n_links")
    return rows.select("id").join(linked, "id", "left").select(
        F.col("id").alias(doc_id), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def without_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One document of each class of similar ones, the one with the smallest id, with all its columns; rows without an id are all kept."""
    others = similar_documents(docs, doc_id, text, threshold).where(~F.col(doc_id).eqNullSafe(F.col("class_id"))).select(F.col(doc_id).alias("_other_id"))
    return docs.join(others, docs[doc_id] == others["_other_id"], "left_anti")
