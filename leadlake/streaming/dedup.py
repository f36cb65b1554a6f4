"""Time-bounded dedup of repeated events, per key, over a stream.

A row is emitted unless an earlier *emitted* row of the same key lies within the delay D before
it (inclusive); rows are taken in event-time order with the given tie-breaks. Spark's
``dropDuplicatesWithinWatermark`` drops by arrival and expires by watermark, which is not this
rule, so the rule runs in ``applyInPandasWithState``. A call of a Python function costs far more than
a few rows do, so keys are dealt into buckets and a call handles all keys of one. The state of a bucket holds the time of
the last emitted row of each key, as long as a row that is not too late can lie within D of it: a row is too late, and dropped, if
its bucket had one more than the lateness after it in an earlier micro-batch. The state is kept in the
checkpoint, so a restart neither forgets nor re-emits.

Each key is handled by one task, as every keyed stream state is. The rows of a bucket are sorted by key and time alone, and
a binary search leads from each emitted row to the next, so a key with very many rows costs little more than its output.

Posts have many columns and few repeats. So Python gets only their keys and times and returns the moments at which a post is dropped or
tied; the posts themselves go from the files of the micro-batch to the output without those.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from leadlake.operators.posts import judged_posts
from leadlake.plans.events import with_destinations
from leadlake.schemas import SUBMISSIONS
from leadlake.sources import read_stream
from leadlake.sources.store import FolderTable
from leadlake.sources.tables import file_paths, read_files
from leadlake.streaming.common import event_time, one_state_task_per_core, run_to_end

_STATE = "keys array<string>, last_emitted_us array<long>, too_late_before_us long"
#: The state belongs to its bucket, so a stream can't go on with another number of them.
BUCKETS = 512
#: Stands for a missing time, which comes before all others and is never too late.
_NO_TIME = -(1 << 63)

# Per-key functions run in Python workers; ship them by value so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _taken(frames: list[pd.DataFrame], places: np.ndarray) -> pd.DataFrame:
    """The rows at ``places``, counted through all frames."""
    if len(frames) == 1:
        return frames[0].iloc[places]
    ends = np.cumsum([len(rows) for rows in frames])
    which = np.searchsorted(ends, places, "right")
    return pd.concat([frames[i].iloc[places[which == i] - (ends[i] - len(frames[i]))] for i in np.unique(which)], ignore_index=True)


def _moments(frames: list[pd.DataFrame], state: GroupState, delay_us: int, lateness_us: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places of a bucket's rows by key and time, the moment (a key at one time) of each, and whether a moment is emitted. Updates the state."""
    held, times_held, too_late = state.get if state.exists else ((), (), _NO_TIME)
    emitted = dict(zip(held, times_held))
    codes, keys = pd.factorize(np.concatenate([rows["_key"] for rows in frames]))
    times = np.concatenate([rows["_us"] for rows in frames])
    order = np.lexsort((times, codes))
    codes, times = codes[order], times[order]
    at, chosen, in_order = 0, [], times.tolist()
    for key, end in zip(keys, np.cumsum(np.bincount(codes)).tolist()):
        last = emitted.get(key)
        if last is not None:
            at = bisect_right(in_order, last + delay_us, at, end)
        while at < end:  # once per emitted row: all rows within the delay are jumped over
            if _NO_TIME < in_order[at] < too_late:
                at = bisect_left(in_order, too_late, at, end)
                continue
            last = in_order[at]
            chosen.append(at)
            at = bisect_right(in_order, last + delay_us, at, end)
        if last is not None:
            emitted[key] = last
    too_late = max(too_late, int(times.max()) - lateness_us)
    emitted = {key: last for key, last in emitted.items() if last + delay_us >= too_late}
    state.update((list(emitted), list(emitted.values()), too_late))
    moment = np.cumsum(np.r_[0, (np.diff(codes) != 0) | (np.diff(times) != 0)])
    taken = np.zeros(moment[-1] + 1, bool)
    taken[moment[chosen]] = True
    return order, moment, taken


def chain_emitter(order_cols: Sequence[str], delay_us: int, lateness_us: int, out_cols: Sequence[str]):
    """The function of ``applyInPandasWithState`` that emits rows by the dedup rule, over the rows of a bucket of keys."""

    def emit(bucket, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        frames = [rows for rows in batches if len(rows)]
        order, moment, taken = _moments(frames, state, delay_us, lateness_us)
        if taken.any():
            rows = _taken(frames, order[taken[moment]])
            if len(rows) > taken.sum():  # the other columns decide among equal times
                tied = rows.duplicated(["_key", "_us"], keep=False)
                firsts = rows[tied].sort_values(list(order_cols), na_position="last", kind="mergesort").drop_duplicates(["_key", "_us"])
                rows = pd.concat([rows[~tied], firsts])
            yield rows[list(out_cols)]

    return emit


def repeat_finder(delay_us: int, lateness_us: int):
    """As ``chain_emitter``, but returns the moments that do not emit their only row: ``tied`` ones emit one of several, others none."""

    def find(bucket, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        frames = [rows for rows in batches if len(rows)]
        order, moment, taken = _moments(frames, state, delay_us, lateness_us)
        special = np.flatnonzero(~taken | (np.bincount(moment) > 1))
        if len(special):
            first = order[np.searchsorted(moment, special)]
            keys, times = (np.concatenate([rows[c] for rows in frames])[first] for c in ("_key", "_us"))
            yield pd.DataFrame({"_key": keys, "_us": times, "tied": taken[special]})

    return find


def _with_moment(rows: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """``rows`` with their ``_key`` and their time in microseconds, ``_us``."""
    alone = F.coalesce(F.concat(F.lit("="), keys[0]), F.lit("")) if len(keys) == 1 else F.to_json(F.array(*[F.col(key).cast("string") for key in keys]))
    rows = rows.withColumn("_key", alone)
    return rows.withColumn("_us", F.coalesce(F.unix_micros(event_time(time_col)), F.lit(_NO_TIME)))


def _by_bucket(rows: DataFrame, function, schema: T.StructType | str) -> DataFrame:
    """What ``function`` makes of ``rows``, which it gets by buckets of keys."""
    buckets = rows.withColumn("_bucket", F.pmod(F.xxhash64("_key"), F.lit(BUCKETS)))
    return buckets.groupBy("_bucket").applyInPandasWithState(function, schema, _STATE, "append", GroupStateTimeout.NoTimeout)


#: Moments of repeated posts, and the files of the micro-batch in rows of their own.
REPEATS = T.StructType([T.StructField("_key", T.StringType()), T.StructField("_us", T.LongType()), T.StructField("tied", T.BooleanType()), T.StructField("file_path", T.StringType())])


def _without_repeats(posts: DataFrame, repeats: DataFrame) -> DataFrame:
    """``posts`` without those of the moments in ``repeats``, but with the first post of each tied one."""
    at = ["_key", "_us"]
    posts = _with_moment(posts, ["lead_id"], "received_at")
    firsts = judged_posts(posts.join(repeats.where("tied").select(*at), at), per=("lead_id", "_us"))
    return posts.join(repeats.select(*at), at, "left_anti").select(*SUBMISSIONS.names).unionByName(firsts.select(*SUBMISSIONS.names))


def start_submit_dedup(spark: SparkSession, source_dir: str, out_dir: str, delay_minutes: float = 10, lateness_minutes: float = 10,
                       max_files_per_trigger: int | None = None):
    """Emit submissions rows except repeats of a lead id within ``delay_minutes`` of its last emitted row."""
    posts = read_stream(spark, source_dir, "submissions", max_files_per_trigger)
    find = repeat_finder(int(delay_minutes * 60_000_000), int(lateness_minutes * 60_000_000))
    repeats = _by_bucket(_with_moment(posts, ["lead_id"], "received_at").select("_key", "_us"), find, "_key string, _us long, tied boolean")
    found, rows = FolderTable(spark, f"{out_dir}/repeats", REPEATS), FolderTable(spark, f"{out_dir}/rows", SUBMISSIONS)

    def each(batch: DataFrame, epoch_id: int) -> None:
        batch_id = f"{epoch_id:012d}"
        found.write_batch(batch, batch_id, replace=True)  # also for a batch that was stored before, as this saves the state
        special = found.read([batch_id])
        paths = [r.file_path for r in special.where("file_path is not null").select("file_path").collect()]
        if paths:
            rows.write_batch(_without_repeats(read_files(spark, "submissions", paths), special.where("file_path is null")), batch_id)

    writer = repeats.unionByName(file_paths(posts), allowMissingColumns=True).writeStream.foreachBatch(each)
    with one_state_task_per_core(spark):
        return writer.option("checkpointLocation", f"{out_dir}/_progress").trigger(availableNow=True).start()


def run_submit_dedup(spark: SparkSession, source_dir: str, out_dir: str, delay_minutes: float = 10, max_files_per_trigger: int | None = None) -> DataFrame:
    run_to_end(start_submit_dedup(spark, source_dir, out_dir, delay_minutes, max_files_per_trigger=max_files_per_trigger))
    return FolderTable(spark, f"{out_dir}/rows", SUBMISSIONS).read()


FIRST_VIEW = "session_id long, destination_id string, view_id long, loaded_at timestamp_ntz"


def start_first_view(spark: SparkSession, source_dir: str, settings: DataFrame, out_dir: str, delay_minutes: float = 60,
                     lateness_minutes: float = 10, max_files_per_trigger: int | None = None):
    """Page-view events per (session, destination), repeats within ``delay_minutes`` dropped."""
    loads = read_stream(spark, source_dir, "page_views", max_files_per_trigger)
    columns = ["session_id", "destination_id", "view_id", "loaded_at"]
    per_dest = with_destinations(
        loads.select("view_id", "session_id", "site_id", "page", "loaded_at"), F.when(F.col("page") == "h", F.lit("H")).otherwise(F.lit("C")), settings
    ).select(*columns)
    emit = chain_emitter(["loaded_at", "view_id"], int(delay_minutes * 60_000_000), int(lateness_minutes * 60_000_000), columns)
    out = _by_bucket(_with_moment(per_dest, ["session_id", "destination_id"], "loaded_at"), emit, FIRST_VIEW)
    return (
        out.writeStream.format("parquet").option("path", f"{out_dir}/rows").option("checkpointLocation", f"{out_dir}/_progress")
        .trigger(availableNow=True).start()
    )


def run_first_view(spark: SparkSession, source_dir: str, settings: DataFrame, out_dir: str, delay_minutes: float = 60, max_files_per_trigger: int | None = None) -> DataFrame:
    run_to_end(start_first_view(spark, source_dir, settings, out_dir, delay_minutes, max_files_per_trigger=max_files_per_trigger))
    return spark.read.schema(FIRST_VIEW).parquet(f"{out_dir}/rows")
