"""As-of lookup: for each left row, the last right row of the same key at or before its time.

Spark has no as-of join, and a window partitioned by the key alone would put a hot key (a
scripted session can hold a tenth of all rows) into a single task. Here the time axis is cut
into buckets and every window runs per (key, bucket):

1. per (key, bucket) the last right row (an aggregate, combined map-side);
2. per (key, bucket) holding left rows, the last of those summaries in an earlier bucket
   (a window over bucket summaries, whose size per key is bounded by span / bucket width,
   not by row count);
3. left rows, right rows and that carried-in row are unioned and one window per (key, bucket)
   takes the last right value at or before each left row.

No pairs are formed, nothing is collected, and the largest task holds one key's rows of one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_T, _B, _KIND, _TIE, _RV, _LROW = "_asof_t", "_asof_b", "_asof_kind", "_asof_tie", "_asof_rv", "_asof_lrow"


def _bucket(t: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(t.cast("timestamp")) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def asof_last(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    right_tie: str,
    right_values: Sequence[str],
    bucket_seconds: int = 3600,
    prefix: str = "",
    left_tie: str | None = None,
) -> DataFrame:
    """``left`` plus ``right_values`` (named ``prefix + name``) of the last right row with equal
    ``by`` and ``right_time <= left_time``, last by (right_time, right_tie). Nulls never match.
    With ``left_tie``, a right row of the same time counts only if its tie is at most the left row's."""
    by = list(by)
    left_cols = left.columns
    lkeys = [F.col(k) for k in by]
    rv = F.struct(*[F.col(c).alias(prefix + c) for c in right_values])

    r = right.where(F.col(right_time).isNotNull())
    for k in by:
        r = r.where(F.col(k).isNotNull())
    r = r.select(*lkeys, F.col(right_time).alias(_T), F.col(right_tie).alias(_TIE), rv.alias(_RV)).withColumn(
        _B, _bucket(F.col(_T), bucket_seconds)
    )
    null_tie = F.lit(None).cast(r.schema[_TIE].dataType)
    own_tie = null_tie if left_tie is None else F.col(left_tie)
    lft = left.select(*lkeys, F.col(left_time).alias(_T), own_tie.alias(_TIE), F.struct(*[F.col(c) for c in left_cols]).alias(_LROW)).withColumn(
        _B, _bucket(F.col(_T), bucket_seconds)
    )

    # 1. last right row per (key, bucket)
    last_in_bucket = r.groupBy(*by, _B).agg(F.max(F.struct(F.col(_T), F.col(_TIE), F.col(_RV))).alias("_last")).select(
        *by, _B, F.col("_last")[_RV].alias(_RV), F.lit(1).alias(_KIND)
    )
    # 2. for every (key, bucket) holding left rows, the last right row of an earlier bucket
    wanted = lft.select(*by, _B).distinct().select(*by, _B, F.lit(None).cast(last_in_bucket.schema[_RV].dataType).alias(_RV), F.lit(0).alias(_KIND))
    w_prev = Window.partitionBy(*by).orderBy(F.col(_B).asc_nulls_first(), F.col(_KIND)).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        wanted.unionByName(last_in_bucket)
        .withColumn("_carry", F.last(_RV, ignorenulls=True).over(w_prev))
        .where((F.col(_KIND) == 0) & F.col("_carry").isNotNull())
        .select(*by, _B, F.col("_carry").alias(_RV))
    )
    # 3. one window per (key, bucket): carried row first, then rows by time, right before left on ties
    null_lrow = F.lit(None).cast(lft.schema[_LROW].dataType)
    union = (
        carried.select(*by, _B, F.lit(None).cast(r.schema[_T].dataType).alias(_T), F.lit(0).alias(_KIND), null_tie.alias(_TIE), F.col(_RV), null_lrow.alias(_LROW))
        .unionByName(r.select(*by, _B, _T, F.lit(0).alias(_KIND), _TIE, _RV, null_lrow.alias(_LROW)))
        .unionByName(
            lft.select(*by, _B, _T, F.lit(1).alias(_KIND), _TIE, F.lit(None).cast(r.schema[_RV].dataType).alias(_RV), _LROW)
        )
    )
    w = (
        Window.partitionBy(*by, _B)
        .orderBy(F.col(_T).asc_nulls_first(), *([_KIND, _TIE] if left_tie is None else [_TIE, _KIND]))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = union.withColumn("_match", F.last(_RV, ignorenulls=True).over(w)).where(F.col(_KIND) == 1)
    return matched.select(*[F.col(_LROW)[c].alias(c) for c in left_cols], *[F.col("_match")[prefix + c].alias(prefix + c) for c in right_values])
