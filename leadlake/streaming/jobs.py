"""Stream jobs over a folder of table files, run to the end of what is available.

Each function takes (spark, data_dir): the tables in ``data_dir`` are read as streams (a later
delivery is any further ``<table>-*.parquet`` file there), progress and outputs go to a new
folder under the session's checkpoint root, and the function returns what the stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators.posts import decide
from leadlake.plans.numbering import stored_counter
from leadlake.plans.settings import _settings
from leadlake.session import new_work_dir
from leadlake.sources import read_table
from leadlake.sources.numbering_store import NumberingStore
from leadlake.streaming import aggregates, dedup, intake, numbering, timed


def intake_stream(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    store = intake.run_intake_stream(spark, data_dir, read_table(spark, data_dir, "leads"), store_dir or new_work_dir(spark, "intake-stream"))
    return intake.intake_stream_result(store)


def event_outbox_stream(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    store = intake.run_intake_stream(
        spark, data_dir, read_table(spark, data_dir, "leads"), store_dir or new_work_dir(spark, "outbox-stream"), settings=_settings(spark, data_dir)
    )
    return store.outbox.read()


def submit_dedup_stream(spark: SparkSession, data_dir: str, delay_minutes: float = 10) -> DataFrame:
    return dedup.run_submit_dedup(spark, data_dir, new_work_dir(spark, "submit-dedup"), delay_minutes)


def first_view_stream(spark: SparkSession, data_dir: str, delay_minutes: float = 60) -> DataFrame:
    return dedup.run_first_view(spark, data_dir, _settings(spark, data_dir), new_work_dir(spark, "first-view"), delay_minutes)


def latest_choice_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.run_latest_choice_stream(spark, data_dir, new_work_dir(spark, "latest-choice"))


def click_mark_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted = decide(read_table(spark, data_dir, "submissions"), read_table(spark, data_dir, "leads")).where(F.col("accepted"))
    return aggregates.run_click_mark_stream(spark, data_dir, accepted, new_work_dir(spark, "click-marks"))


def number_stream(spark: SparkSession, data_dir: str, store_dir: str | None = None, now=None) -> DataFrame:
    store = NumberingStore(
        spark, store_dir or new_work_dir(spark, "number-stream"), read_table(spark, data_dir, "leads"),
        stored_counter(read_table(spark, data_dir, "site_settings")),
    )
    return numbering.run_number_stream(spark, data_dir, store, now=now)


def timed_enrichment_stream(spark: SparkSession, data_dir: str, lateness_seconds: float = 60) -> DataFrame:
    """Loads emitted so far with their in-time answer; loads whose bound the event time has not yet
    passed are still waiting in the state."""
    return timed.run_timed_enrichment(spark, data_dir, new_work_dir(spark, "timed-enrichment"), lateness_seconds=lateness_seconds)


def posts_per_hour_stream(spark: SparkSession, data_dir: str, lateness_minutes: float = 60) -> DataFrame:
    """Hour windows written so far (those the watermark has closed)."""
    return aggregates.run_posts_per_hour(spark, data_dir, new_work_dir(spark, "posts-per-hour"), lateness_minutes)
