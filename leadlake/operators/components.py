"""Connected groups of records linked through shared keys, by min-label propagation.

Records and keys form a bipartite graph. Every record starts with its own id as label; each round
a key takes the smallest label of its records (an aggregate, combined map-side, so a key shared
by a third of all records is still spread over tasks) and each record takes the smallest label of
its keys. Groups that two such rounds don't settle go on as wholes: all records of a label take the smallest one
that any of them meets, then that one's own, so that long chains end in few rounds. Labels are checkpointed every round,
so lineage stays short and a lost executor recomputes one round at most. No record pairs are ever formed.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.session import checkpoint_root


def _lower_labels(links: DataFrame, labels: DataFrame, as_groups: bool) -> DataFrame:
    """The smallest label that each record meets through its keys, or as_groups that any record of its label meets; _changed where it is a new one."""
    key_label = links.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label"))
    offered = links.join(key_label, "key").groupBy("node").agg(F.min("key_label").alias("offered"))
    if as_groups:
        offered = offered.join(labels, "node").groupBy("label").agg(F.min("offered").alias("offered"))
    met = labels.join(offered, "label" if as_groups else "node", "left")
    return met.select("node", F.least("label", "offered").alias("label"), F.coalesce(F.col("offered") < F.col("label"), F.lit(False)).alias("_changed"))


def connected_groups(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, group_id, group_size) for every node of ``edges``; group_id is the smallest node id."""
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.col(node).alias("node"), F.col(key).alias("key")).where(F.col("key").isNotNull()).distinct().checkpoint(eager=True)
    labels = links.select("node").distinct().withColumn("label", F.col("node")).checkpoint(eager=True)
    for number in itertools.count():
        labels = _lower_labels(links, labels, as_groups=number > 1).checkpoint(eager=True)
        if labels.where("_changed").isEmpty():
            break
        labels = labels.drop("_changed")
        if number > 1:  # follow labels to theirs, so that each round doubles the way that they go
            heads = labels.select(F.col("node").alias("label"), F.col("label").alias("onward"))
            labels = labels.join(heads, "label", "left").select("node", F.coalesce("onward", "label").alias("label")).checkpoint(eager=True)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(F.col("node").alias(node), F.col("label").alias("group_id"), "group_size")
