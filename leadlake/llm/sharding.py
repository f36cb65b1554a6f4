"""Deal documents out to shards of near equal size by histogram sort.

Rows are ordered by a key of their text, so equal texts lie together. The borders between shards are found by counting
the exact bytes below candidate keys, all borders at once, and probing again inside the intervals that hold them until
they are near enough to equal shares. Only then do the rows move, once. Large groups come first in the order, so that
borders fall among small ones; a group is split only if it is large against a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.operators.ranking import running_count
from leadlake.session import checkpoint_root

PROBES = 64
TOLERANCE = 0.001
SPLIT_GROUPS_FROM = 0.05
_TOP = 1 << 63


def order_key(size: Column, group_bytes: Column, group: Column, row: Column, largest_whole: int) -> Column:
    """0 to 2 ** 63 - 1: by falling size class of the group, then group, then row within groups that may be split."""
    size_class = F.shiftleft(63 - F.floor(F.log2(F.coalesce(group_bytes, size))).cast("long"), 57)
    whole = group.bitwiseAND((1 << 57) - 1)
    split = F.shiftleft(group.bitwiseAND((1 << 20) - 1), 37).bitwiseOR(row.bitwiseAND((1 << 37) - 1))
    return size_class.bitwiseOR(F.when(F.coalesce(group_bytes, size) > largest_whole, split).otherwise(whole))


def splitters(rows: DataFrame, shards: int, total: int) -> list[int]:
    """Keys at which the next shard begins, for rows(key, size): each has its share of the bytes below it."""
    targets = [total * (i + 1) // shards for i in range(shards - 1)]
    found = [0] * len(targets)
    spans = {i: (0, _TOP, 0, total) for i in range(len(targets))}  # low and high key, bytes below each
    while spans:
        intervals = sorted({(low, high) for low, high, _, _ in spans.values()})
        steps = {(low, high): max(1, -(-(high - low) // PROBES)) for low, high in intervals}
        place = F.lit(None).cast("struct<interval:int,probe:long>")
        for n, (low, high) in enumerate(intervals):
            inside = (F.col("key") >= low) & (F.col("key") <= high - 1)
            probe = F.floor((F.col("key") - low) / F.lit(steps[low, high])) if steps[low, high] < 1 else F.expr(f"(key - {low}L) div {steps[low, high]}L")
            place = F.when(inside, F.struct(F.lit(n).alias("interval"), probe.alias("probe"))).otherwise(place)
        counted = rows.select(place.alias("p"), "size").where("p is not null").groupBy("p.interval", "p.probe").agg(F.sum("size").alias("bytes")).collect()
        sums = {(r.interval, r.probe): r.bytes for r in counted}  # at most PROBES for each border
        for i, (low, high, below, _) in list(spans.items()):
            n, step = intervals.index((low, high)), steps[low, high]
            for probe in range(PROBES):
                after = below + sums.get((n, probe), 0)
                if after >= targets[i] or probe == PROBES - 1:
                    break
                below = after
            low, high = low + probe * step, min(high, low + (probe + 1) * step)
            near, key = min((abs(below - targets[i]), low), (abs(after - targets[i]), high))
            if near <= TOLERANCE * total / shards or high - low <= 1:
                found[i] = key
                del spans[i]
            else:
                spans[i] = (low, high, below, after)
    return found


def sharded(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, size, text_crc32, shard and slot.

    size is the UTF-8 bytes of the text plus one, so null and empty texts count one. The shards' sizes are as near to
    equal as whole texts allow. Equal texts share a shard, unless together they have more than a twentieth of a
    shard's bytes. slot numbers the documents of a shard from 0 without gaps.
    """
    checkpoint_root(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("id"), (F.octet_length(whole) + 1).cast("long").alias("size"), F.crc32(whole.cast("binary")).alias("text_crc32"), F.xxhash64(whole).alias("group")
    ).checkpoint()
    groups = rows.groupBy("group").agg(F.sum("size").alias("group_bytes"), F.count(F.lit(1)).alias("n"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    key = order_key(F.col("size"), F.col("group_bytes"), F.col("group"), F.xxhash64("id", F.lit(3)), int(total / shards * SPLIT_GROUPS_FROM))
    keyed = rows.join(groups.where("n > 1").drop("n"), "group", "left").select("id", "size", "text_crc32", key.alias("key")).checkpoint()
    shard = sum(((F.col("key") >= s).cast("int") for s in splitters(keyed, shards, total)), F.lit(0))
    numbered = running_count(keyed.withColumn("shard", shard).withColumn("every", F.lit(True)), ["key", "id"], "every", "number")
    firsts = numbered.groupBy("shard").agg(F.min("number").alias("first"))
    return numbered.join(F.broadcast(firsts), "shard").select(  # one row per shard
        F.col("id").alias(doc_id), "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot")
    )
