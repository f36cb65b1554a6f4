"""Timed lookup join over two streams: page loads and lookup answers.

A left outer stream-stream join matches each load with the answers of its time range, and an aggregate over the joined
stream keeps the first of them. Both hold their rows in Spark's own state and let them go by the watermark: a load comes
out once event time has passed its bound and the lateness allowance, with its first in-time answer or with none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions import rules
from leadlake.functions.text import js_trim
from leadlake.sources import read_stream
from leadlake.streaming.common import event_time, one_state_version_in_memory, run_to_end

OUT = "view_id long, answer_id long, ip_address string"


def start_timed_enrichment(spark: SparkSession, source_dir: str | Sequence[str], out_dir: str, bound_ms: int = rules.LOOKUP_BOUND_MS,
                           lateness_seconds: float = 60, max_files_per_trigger: int | None = None):
    lateness = f"{int(lateness_seconds)} seconds"
    loads = read_stream(spark, source_dir, "page_views", max_files_per_trigger).select("view_id", event_time("loaded_at").alias("loaded"))
    answers = read_stream(spark, source_dir, "lookup_answers", max_files_per_trigger).select(
        F.col("view_id").alias("asked_by"), event_time("answered_at").alias("answered"), "answer_id", "ip_address"
    )
    in_time = F.expr(f"view_id = asked_by AND answered >= loaded AND answered <= loaded + INTERVAL {int(bound_ms)} MILLISECONDS")
    joined = loads.withWatermark("loaded", lateness).join(answers.withWatermark("answered", lateness), in_time, "left_outer")
    answer = F.when(F.col("answer_id").isNotNull(), F.struct("answered", "answer_id", "ip_address"))
    first = joined.groupBy("view_id", "loaded").agg(F.min(answer).alias("first"))
    out = first.select("view_id", "first.answer_id", F.coalesce(js_trim(F.col("first.ip_address")), F.lit("")).alias("ip_address"))
    writer = out.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/rows").option("checkpointLocation", f"{out_dir}/_progress")
    with one_state_version_in_memory(spark):
        return writer.trigger(availableNow=True).start()


def run_timed_enrichment(spark: SparkSession, source_dir: str | Sequence[str], out_dir: str, bound_ms: int = rules.LOOKUP_BOUND_MS,
                         lateness_seconds: float = 60, max_files_per_trigger: int | None = None) -> DataFrame:
    run_to_end(start_timed_enrichment(spark, source_dir, out_dir, bound_ms, lateness_seconds, max_files_per_trigger))
    return spark.read.schema(OUT).parquet(f"{out_dir}/rows")
