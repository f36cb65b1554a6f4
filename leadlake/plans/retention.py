"""Retention of person data: raw tables without the person values that are past their time."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.plans.intake import PERSON_FIELDS
from leadlake.session import new_work_dir
from leadlake.sources import read_table, replace_table

RETENTION_DAYS = 30


def blanked_before(rows: DataFrame, time: str, cut_off: datetime | None, columns: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``columns`` null where ``time`` is before the cut-off; without one, nothing changes."""
    old = F.coalesce(F.col(time) < F.lit(cut_off).cast("timestamp_ntz"), F.lit(False))
    return rows.select(*[F.when(~old, F.col(c)).alias(c) if c in columns else F.col(c) for c in rows.columns])


def purge_old_person_data(spark: SparkSession, data_dir: str, target_dir: str | None = None, retention_days: float = RETENTION_DAYS) -> DataFrame:
    """Posts as stored after the purge: person fields are null in rows received before the cut-off.

    The cut-off is the latest ``received_at`` less the retention time. Posts and lookup answers (their address goes
    by the same cut-off) replace the current tables of ``target_dir``: give ``data_dir`` to purge the tables themselves;
    without a target a new folder takes them. No removed value is in the current tables. The versions before, all but
    the last of ``version_paths``, still hold them: delete those once no reader has them open.
    """
    posts = read_table(spark, data_dir, "submissions")
    latest = posts.agg(F.max("received_at")).first()[0]
    cut_off = latest and latest - timedelta(days=retention_days)
    target = target_dir or new_work_dir(spark, "purged")
    replace_table(spark, target, "lookup_answers", blanked_before(read_table(spark, data_dir, "lookup_answers"), "answered_at", cut_off, ("ip_address",)))
    return replace_table(spark, target, "submissions", blanked_before(posts, "received_at", cut_off, PERSON_FIELDS))


# Statement of the purged posts in DuckDB SQL, over the raw tables as views (used by tests).
_OLD = "received_at < (SELECT max(received_at) FROM submissions) - INTERVAL 30 DAY"
PURGED_POSTS_SQL = "SELECT * REPLACE (" + ", ".join(f"CASE WHEN {_OLD} THEN NULL ELSE {c} END AS {c}" for c in PERSON_FIELDS) + ") FROM submissions"
