"""Intake by daily deliveries, and the refresh of the whole leads table from posts, number requests and clicks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlake.functions.crypto import session_key
from leadlake.operators.posts import decide
from leadlake.plans.intake import IntakeStore, coded, merged_rows, reject_rows, run_intake
from leadlake.plans.numbering import COUNTER_ROW, NUMBERED, apply_numbering_batch, stored_counter
from leadlake.plans.settings import backfill, read_settings_as_stored, widen_settings
from leadlake.plans.sql_parts import DECIDED, JUDGED
from leadlake.schemas import LEADS
from leadlake.session import new_work_dir
from leadlake.sources import read_table
from leadlake.sources.numbering_store import NumberingStore
from leadlake.sources.store import FolderTable, input_id

DECIDED_LEADS = T.StructType([T.StructField("lead_id", T.StringType())])
DAYS = T.StructType([T.StructField("day", T.DateType())] + [T.StructField(c, T.LongType()) for c in (
    "n_rows", "new_leads", "rejected", "already_stored", "added", "known_leads", "total_stored")])
REFRESHED = T.StructType([*LEADS.fields, T.StructField("line_clicked", T.BooleanType())])


class DailyStore(IntakeStore):
    """The intake store with the lead ids decided so far and a ledger of the days.

    A load is committed once its ledger is; what a lost load has left counts for nothing and is replaced by the next.
    """

    def __init__(self, spark: SparkSession, path: str, base_leads: DataFrame):
        super().__init__(spark, path, base_leads)
        self.decided = FolderTable(spark, f"{self.path}/decided", DECIDED_LEADS)
        self.ledger = FolderTable(spark, f"{self.path}/days", DAYS)

    def stored_leads(self, exclude_batch: str | None = None) -> DataFrame:
        loads = [b for b in self.ledger.committed_batches() if b != exclude_batch]
        return self.base_leads.unionByName(self.leads.read(loads))


def load_new_days(store: DailyStore, submissions: DataFrame, key: bytes) -> None:
    """Load the days after the last one in the ledger; each lead id is decided on the day of its first row."""
    loads = store.ledger.committed_batches()
    last = store.ledger.read(loads).orderBy(F.desc("day")).first()
    posts = submissions if last is None else submissions.where(F.col("received_at") >= F.lit(last.day + timedelta(days=1)).cast("timestamp_ntz"))
    if posts.isEmpty():
        return
    load = f"after-{last.day if last else 'start'}"
    unknown = posts.join(store.decided.read(loads), "lead_id", "left_anti")
    decisions = coded(decide(unknown, store.base_leads), key).checkpoint()
    per_day = posts.groupBy("lead_id", F.to_date("received_at").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    first_days = decisions.select("lead_id", F.to_date("received_at").alias("day"), "accepted", "already_stored", F.lit(True).alias("new"))
    accepted, stored, new = F.col("accepted"), F.col("already_stored"), F.col("new")
    days = per_day.join(first_days, ["lead_id", "day"], "left").groupBy("day").agg(
        F.sum("rows").alias("n_rows"),
        F.count_if(new).alias("new_leads"),
        F.count_if(new & ~accepted).alias("rejected"),
        F.count_if(new & accepted & stored).alias("already_stored"),
        F.count_if(new & accepted & ~stored).alias("added"),
        F.count_if(new.isNull()).alias("known_leads"),
    )
    before = last.total_stored if last else store.base_leads.count()
    totals = F.lit(before) + F.sum("added").over(Window.orderBy("day"))  # one row a day
    store.leads.write_batch(merged_rows(decisions), load, replace=True)
    store.rejects.write_batch(reject_rows(decisions), load, replace=True)
    store.decided.write_batch(decisions, load, replace=True)
    store.ledger.write_batch(days.withColumn("total_stored", totals), load)


def intake_by_day(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The ledger: per day with posts, what it added to the store, repeated and rejected.

    Days already loaded are not read again and keep their row, so a run picks up where the last one ended. A day must
    be complete when it is loaded.
    """
    store = DailyStore(spark, store_dir or new_work_dir(spark, "intake-by-day"), read_table(spark, data_dir, "leads"))
    load_new_days(store, read_table(spark, data_dir, "submissions"), session_key(spark, store_dir))
    return store.ledger.read()


def leads_refresh(spark: SparkSession, data_dir: str, store_dir: str | None = None, batch_id: str | None = None, now=None) -> DataFrame:
    """The leads table with new accepted posts, numbers for the requested H leads, and whether a chat click names each.

    Leads and settings (row 1 backfilled, with the advanced counter) are stored under one version id, the leads last:
    a version counts once it has them. The id comes from the input, so the same input gives the version that is there.
    A run that was lost can be repeated; if the tables have grown since, under its own ``batch_id``, which the
    numbering store names when it turns another one away. Requests without an H lead go to that store's rejects.
    """
    root = store_dir or new_work_dir(spark, "leads-refresh")
    posts, requests, clicks = (read_table(spark, data_dir, t) for t in ("submissions", "number_requests", "chat_clicks"))
    numbering_id = batch_id or f"{input_id(posts)}-{input_id(requests)}"
    version = batch_id or f"{numbering_id}-{input_id(clicks)}"
    leads = FolderTable(spark, f"{root}/leads", REFRESHED)
    if not leads.has_batch(version):
        intake = IntakeStore(spark, f"{root}/intake", read_table(spark, data_dir, "leads"))
        run_intake(spark, posts, intake, input_id(posts), session_key(spark, store_dir))
        settings = backfill(widen_settings(read_settings_as_stored(spark, data_dir)))
        numbers = NumberingStore(spark, f"{root}/numbering", intake.stored_leads(), stored_counter(settings))
        apply_numbering_batch(numbers, requests, numbering_id, now)
        counter = F.when(F.col("settings_id") == COUNTER_ROW, F.lit(numbers.current_counter())).otherwise(F.col("client_copy_next_number_h"))
        FolderTable(spark, f"{root}/site_settings", settings.schema).write_batch(settings.withColumn("client_copy_next_number_h", counter.cast("int")), version, replace=True)
        clicked = clicks.select(F.col("lead_id").alias("id"), F.lit(True).alias("line_clicked")).distinct()
        leads.write_batch(numbers.current_leads().join(clicked, "id", "left").withColumn("line_clicked", F.coalesce("line_clicked", F.lit(False))), version)
    return leads.read([version])


# Statements of the results above in DuckDB SQL, over the raw tables as views (used by tests).
INTAKE_BY_DAY_SQL = f"""WITH {JUDGED}, {DECIDED},
r AS (SELECT lead_id, CAST(received_at AS DATE) AS day, count(*) AS n FROM submissions GROUP BY ALL),
d AS (SELECT r.day, CAST(sum(n) AS BIGINT) AS n_rows, count(d.lead_id) AS new_leads, count(*) FILTER (WHERE NOT accepted) AS rejected,
        count(*) FILTER (WHERE accepted AND already_stored) AS already_stored, count(*) FILTER (WHERE accepted AND NOT already_stored) AS added,
        count(*) FILTER (WHERE d.lead_id IS NULL) AS known_leads
      FROM r LEFT JOIN decided d ON d.lead_id = r.lead_id AND CAST(d.received_at AS DATE) = r.day GROUP BY r.day)
SELECT *, CAST((SELECT count(*) FROM leads) + sum(added) OVER (ORDER BY day) AS BIGINT) AS total_stored FROM d"""
LEADS_REFRESH_SQL = f"""WITH {JUDGED}, {DECIDED},
m AS (SELECT * FROM leads UNION ALL SELECT lead_id, received_at, site_id, CASE WHEN form_variant = 'H' THEN landing_variant END,
        CASE WHEN form_variant = 'H' THEN business_type END, q2_bank_status, q3_amount_needed, NULL, NULL, NULL, received_at
      FROM decided WHERE accepted AND NOT already_stored),
{NUMBERED.replace('JOIN leads l', 'JOIN m l')},
q AS (SELECT k.lead_id, max(n.rank_new) AS rank_new FROM k LEFT JOIN n USING (lead_id) WHERE k.found GROUP BY k.lead_id)
SELECT id, created_at, site_id, landing_variant, business_type, q2_bank_status, q3_amount_needed,
  coalesce(client_copy_number, c.base + rank_new - 1) AS client_copy_number,
  CASE WHEN rank_new IS NOT NULL OR q.lead_id IS NOT NULL AND client_copy_group IS NULL THEN 'B' ELSE client_copy_group END AS client_copy_group,
  CASE WHEN rank_new IS NOT NULL THEN c.now ELSE client_copy_assigned_at END AS client_copy_assigned_at,
  CASE WHEN rank_new IS NOT NULL THEN c.now ELSE updated_at END AS updated_at, id IN (SELECT lead_id FROM chat_clicks) AS line_clicked
FROM m CROSS JOIN c LEFT JOIN q ON q.lead_id = m.id"""
