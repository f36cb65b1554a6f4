"""Running counts over a global order without a single-partition window.

``row_number()`` or a running sum over a window with no partition key moves every row into one
task. Instead rows are range-partitioned on the order key, partition membership is fixed by a
reliable checkpoint (so a recomputed task cannot land rows elsewhere), each partition counts
locally, and a prefix sum over the per-partition totals (one row per partition, a bounded table)
gives each partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.session import checkpoint_root


def running_count(df: DataFrame, order_cols: Sequence[str], flag: str, out: str, partitions: int | None = None) -> DataFrame:
    """``df`` plus ``out``: the number of rows with ``flag`` true at or before each row in
    ``order_cols`` order (which must be unique per row)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    hit = F.col(flag).cast("long")
    local = ranged.withColumn(
        "_local", F.sum(hit).over(Window.partitionBy("_pid").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    totals = ranged.groupBy("_pid").agg(F.sum(hit).alias("_total"))
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_total").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    # one row per range partition: bounded by ``n``, so the broadcast is safe at any data size
    return local.join(F.broadcast(offsets), "_pid").withColumn(out, F.col("_local") + F.col("_offset")).drop("_pid", "_local", "_offset")
