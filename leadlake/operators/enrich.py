"""Timed enrichment: attach the outside lookup answer of a page load only if it came in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.functions.text import js_trim, or_empty


def _bound(ms: int):
    return F.expr(f"INTERVAL {int(ms)} MILLISECONDS")


def in_time_answers(page_views: DataFrame, answers: DataFrame, bound_ms: int) -> DataFrame:
    """Per view_id with an answer in [loaded_at, loaded_at + bound]: the first one by
    (answered_at, answer_id), as answer_id and trimmed ip_address.

    Answers take their load's time through an equi-join on view_id (page_views has one row per
    view), then the first answer per view is an aggregate, combined map-side, so a view with very
    many answers is never held whole by one task.
    """
    loads = page_views.select("view_id", "loaded_at")
    timed = answers.join(loads, "view_id").where(
        (F.col("answered_at") >= F.col("loaded_at")) & (F.col("answered_at") <= F.col("loaded_at") + _bound(bound_ms))
    )
    first = timed.groupBy("view_id").agg(F.min(F.struct("answered_at", "answer_id", "ip_address")).alias("_a"))
    return first.select("view_id", F.col("_a.answer_id").alias("answer_id"), js_trim(or_empty(F.col("_a.ip_address"))).alias("ip_address"))


def timed_enrichment(page_views: DataFrame, answers: DataFrame, bound_ms: int) -> DataFrame:
    """Every page load with its in-time answer (answer_id, ip_address) or (null, '')."""
    matched = in_time_answers(page_views, answers, bound_ms)
    return (
        page_views.select("view_id")
        .join(matched, "view_id", "left")
        .select("view_id", "answer_id", F.coalesce("ip_address", F.lit("")).alias("ip_address"))
    )
