"""Keyed aggregates kept up to date over streams: latest amount choice per session and form,
click marks per lead, and posts per hour.

The keyed ones run in ``update`` mode: every micro-batch appends the keys it changed to a
batch-committed table, and the current value of a key is its row from the latest batch. The
aggregation state lives in the checkpoint, so a restart continues the counts without counting a
row twice. Hourly windows run in ``append`` mode behind a watermark and are written once final.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlake.sources import read_stream
from leadlake.sources.store import FolderTable
from leadlake.streaming.common import event_time, run_to_end, wall_clock

LATEST_CHOICE = T.StructType(
    [
        T.StructField("session_id", T.LongType()), T.StructField("storage_key", T.StringType()), T.StructField("amount", T.StringType()),
        T.StructField("chosen_at", T.TimestampNTZType()), T.StructField("choice_id", T.LongType()), T.StructField("writes", T.LongType()),
        T.StructField("_epoch", T.LongType()),
    ]
)
CLICK_COUNTS = T.StructType(
    [T.StructField("lead_id", T.StringType()), T.StructField("n_clicks", T.LongType()), T.StructField("first_clicked_at", T.TimestampNTZType()),
     T.StructField("_epoch", T.LongType())]
)


def _start_updates(agg: DataFrame, table: FolderTable, progress: str, available_now: bool = True):
    def each(batch: DataFrame, epoch_id: int) -> None:
        table.write_batch(batch.withColumn("_epoch", F.lit(epoch_id).cast("long")), f"{epoch_id:012d}")

    writer = agg.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", progress)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def _current(table: FolderTable, keys: list[str]) -> DataFrame:
    """Latest row per key across the update batches."""
    rows = table.read()
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in keys]), "_epoch").alias("_r"))
    return latest.select(*keys, "_r.*").drop("_epoch")


def run_latest_choice_stream(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Last saved amount per (session, storage key) as choices arrive; older late rows never win."""
    choices = read_stream(spark, source_dir, "amount_choices", max_files_per_trigger)
    agg = choices.groupBy("session_id", "storage_key").agg(
        F.max(F.struct("chosen_at", "choice_id", "amount")).alias("_last"), F.count(F.lit(1)).alias("writes")
    ).select("session_id", "storage_key", "_last.amount", "_last.chosen_at", "_last.choice_id", "writes")
    table = FolderTable(spark, f"{out_dir}/updates", LATEST_CHOICE)
    run_to_end(_start_updates(agg, table, f"{out_dir}/_progress"))
    return _current(table, ["session_id", "storage_key"])


def run_click_mark_stream(spark: SparkSession, source_dir: str, accepted: DataFrame, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Click marks of accepted leads as clicks arrive; leads never clicked show clicked false."""
    clicks = read_stream(spark, source_dir, "chat_clicks", max_files_per_trigger)
    agg = clicks.groupBy("lead_id").agg(F.count(F.lit(1)).alias("n_clicks"), F.min("clicked_at").alias("first_clicked_at"))
    table = FolderTable(spark, f"{out_dir}/updates", CLICK_COUNTS)
    run_to_end(_start_updates(agg, table, f"{out_dir}/_progress"))
    per_lead = _current(table, ["lead_id"])
    joined = accepted.select("lead_id").join(per_lead, "lead_id", "left")
    n = F.coalesce("n_clicks", F.lit(0)).cast("long")
    return joined.select("lead_id", (n > 0).alias("clicked"), n.alias("n_clicks"), "first_clicked_at")


POSTS_PER_HOUR = "window_start timestamp_ntz, site_id int, form_variant string, rows long, lead_ids long"


def start_posts_per_hour(spark: SparkSession, source_dir: str | Sequence[str], out_dir: str, lateness_minutes: float = 60, max_files_per_trigger: int | None = None):
    """Rows and distinct lead ids per (hour, site, form), each window written once it is final.

    Distinct lead ids are counted exactly: rows are first reduced to one per (hour, site, form,
    lead id) inside the stream state, then counted per window."""
    posts = read_stream(spark, source_dir, "submissions", max_files_per_trigger)
    posts = posts.withColumn("_event_time", event_time("received_at")).withWatermark("_event_time", f"{int(lateness_minutes * 60)} seconds")
    per_lead = posts.groupBy(F.window("_event_time", "1 hour").alias("w"), "site_id", "form_variant", "lead_id").agg(F.count(F.lit(1)).alias("n"))
    out = per_lead.select(wall_clock(F.col("w.start")).alias("window_start"), "site_id", "form_variant", "lead_id", "n")
    return (
        out.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/rows").option("checkpointLocation", f"{out_dir}/_progress")
        .trigger(availableNow=True).start()
    )


def run_posts_per_hour(spark: SparkSession, source_dir: str | Sequence[str], out_dir: str, lateness_minutes: float = 60, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run over everything available; returns the windows written so far."""
    run_to_end(start_posts_per_hour(spark, source_dir, out_dir, lateness_minutes, max_files_per_trigger))
    rows = spark.read.schema("window_start timestamp_ntz, site_id int, form_variant string, lead_id string, n long").parquet(f"{out_dir}/rows")
    return rows.groupBy("window_start", "site_id", "form_variant").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("lead_ids"))


