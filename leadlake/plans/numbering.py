"""Numbering jobs: reject requests for unknown or non-H leads, hand out gap-free numbers, advance
the counter, and apply a batch to the leads table and counter as one committed version."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators import numbering as ops
from leadlake.sources import read_table
from leadlake.sources.numbering_store import NumberingStore
from leadlake.sources.store import input_id

COUNTER_ROW = 1


def stored_counter(settings: DataFrame, row_id: int = COUNTER_ROW):
    """Raw client_copy_next_number_h of settings row ``row_id`` (None when null or absent)."""
    row = settings.where(F.col("settings_id") == row_id).select("client_copy_next_number_h").first()
    return None if row is None else row[0]


def batch_time(requests: DataFrame):
    """Default batch time: the latest request time of the batch, so replays see the same value."""
    return requests.agg(F.max("requested_at")).first()[0] or dt.datetime(1970, 1, 1)


def variant_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose lead is not a stored H lead, to the reject output instead of failing the job."""
    return ops.unmatched_requests(read_table(spark, data_dir, "number_requests"), read_table(spark, data_dir, "leads"))


def assigned_numbers(requests: DataFrame, leads: DataFrame, counter, now) -> DataFrame:
    return ops.assign(requests, leads, counter, now)


def assign_number(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """One row per request with the number its lead holds after the request and the counter after it."""
    requests = read_table(spark, data_dir, "number_requests")
    counter = stored_counter(read_table(spark, data_dir, "site_settings"))
    now = now or batch_time(requests)
    out = ops.assign(requests, read_table(spark, data_dir, "leads"), counter, now)
    return out.select("request_id", "lead_id", "found", "client_copy_number", "client_copy_assigned_at", "next_number")


def advance_counter(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """One row: stored counter, numbers handed out by the batch, and the counter to store after it."""
    requests = read_table(spark, data_dir, "number_requests")
    counter = stored_counter(read_table(spark, data_dir, "site_settings"))
    assigned = ops.assign(requests, read_table(spark, data_dir, "leads"), counter, now or batch_time(requests))
    return ops.counter_after(assigned, counter)


def apply_numbering_batch(store: NumberingStore, requests: DataFrame, batch_id: str, now=None) -> DataFrame:
    """Apply one batch of requests to the store; returns the leads rows the batch changed.

    If the batch is already committed, nothing is computed or written and its stored changes are
    returned. Otherwise the changed leads, the rejects and the new counter are written under the
    batch id, the counter last: the batch counts as committed only once its counter is.
    """
    if store.is_committed(batch_id):
        return store.changes_of(batch_id)
    seq = store.claim_next(batch_id)
    leads = store.current_leads()
    counter = store.current_counter()
    now = now or batch_time(requests)
    # one reliable copy, so the changes, results and counter written below all agree
    assigned = ops.assign(requests, leads, counter, now).checkpoint(eager=True)
    changes = ops.changed_leads(assigned, now)
    # what a lost run left counts for nothing until the counter is written, so a retry replaces it
    store.changes.write_batch(changes.withColumn("seq", F.lit(seq).cast("long")), batch_id, replace=True)
    store.rejects.write_batch(ops.unmatched_requests(requests, leads), batch_id, replace=True)
    store.results.write_batch(assigned.select("request_id", "lead_id", "found", "client_copy_number", "client_copy_assigned_at", "next_number"), batch_id, replace=True)
    store.commit_counter(ops.counter_after(assigned, counter), batch_id, seq)
    return store.changes_of(batch_id)


def lead_numbering(spark: SparkSession, data_dir: str, store_dir: str | None = None, batch_id: str | None = None, now=None) -> DataFrame:
    """Whole numbering job over the number_requests table as one batch; a rerun returns the stored rows."""
    from leadlake.session import new_work_dir

    store = NumberingStore(
        spark,
        store_dir or new_work_dir(spark, "numbering"),
        read_table(spark, data_dir, "leads"),
        stored_counter(read_table(spark, data_dir, "site_settings")),
    )
    requests = read_table(spark, data_dir, "number_requests")
    return apply_numbering_batch(store, requests, batch_id or input_id(requests), now)



def intake_then_number(spark: SparkSession, data_dir: str, store_dir: str | None = None, batch_id: str | None = None, now=None) -> DataFrame:
    """Merge accepted posts into the stored leads first, then number the requests against them,
    so requests for fresh H posts find their lead. One row per request."""
    from leadlake.functions.crypto import session_key
    from leadlake.plans.intake import IntakeStore, run_intake
    from leadlake.session import new_work_dir

    root = store_dir or new_work_dir(spark, "intake-then-number")
    intake_store = IntakeStore(spark, f"{root}/intake", read_table(spark, data_dir, "leads"))
    posts, requests = read_table(spark, data_dir, "submissions"), read_table(spark, data_dir, "number_requests")
    run_intake(spark, posts, intake_store, batch_id or input_id(posts), session_key(spark, store_dir))
    store = NumberingStore(spark, f"{root}/numbering", intake_store.stored_leads(), stored_counter(read_table(spark, data_dir, "site_settings")))
    batch_id = batch_id or f"{input_id(posts)}-{input_id(requests)}"
    apply_numbering_batch(store, requests, batch_id, now)
    return store.results.read([batch_id])


def numbering_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """H leads whose number is shared, out of range or incomplete, with all their faults.

    A number is out of range below 1, and from the counter on, where it could be handed out again.
    """
    counter = max(stored_counter(read_table(spark, data_dir, "site_settings")) or 1, 1)
    leads = ops.h_leads(read_table(spark, data_dir, "leads"))
    number, group, time = (F.col(c) for c in ("_stored_number", "_stored_group", "_stored_assigned_at"))
    shared = leads.where(number.isNotNull()).groupBy("_stored_number").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    checks = {
        "shared": F.col("_n").isNotNull(),
        "out_of_range": (number < 1) | (number >= counter),
        "no_group": number.isNotNull() & group.isNull(),
        "no_time": number.isNotNull() & time.isNull(),
        "no_number": number.isNull() & (group.isNotNull() | time.isNotNull()),
    }
    faults = F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in checks.items()]))
    return leads.join(shared, "_stored_number", "left").select(F.col("lead_id").alias("id"), number.alias("client_copy_number"), faults.alias("faults")).where(F.size("faults") > 0)


NUMBERING_AUDIT_SQL = """WITH c AS (SELECT greatest(coalesce((SELECT client_copy_next_number_h FROM site_settings WHERE settings_id = 1), 1), 1) AS next),
h AS (SELECT *, count(*) OVER (PARTITION BY client_copy_number) AS n FROM leads WHERE upper(coalesce(landing_variant, '')) = 'H'),
f AS (SELECT id, client_copy_number, list_filter([
    CASE WHEN client_copy_number IS NOT NULL AND n > 1 THEN 'shared' END,
    CASE WHEN client_copy_number < 1 OR client_copy_number >= next THEN 'out_of_range' END,
    CASE WHEN client_copy_number IS NOT NULL AND client_copy_group IS NULL THEN 'no_group' END,
    CASE WHEN client_copy_number IS NOT NULL AND client_copy_assigned_at IS NULL THEN 'no_time' END,
    CASE WHEN client_copy_number IS NULL AND (client_copy_group IS NOT NULL OR client_copy_assigned_at IS NOT NULL) THEN 'no_number' END],
    lambda x: x IS NOT NULL) AS faults FROM h CROSS JOIN c)
SELECT * FROM f WHERE len(faults) > 0"""

# Statements of the results above in DuckDB SQL, over the raw tables as views (used by tests).
# The batch time is the latest request time, as the jobs take it by default.
VARIANT_FILTER_SQL = """SELECT r.request_id, r.lead_id, r.requested_at, 'H lead not found' AS reason FROM number_requests r
WHERE NOT EXISTS (SELECT 1 FROM leads l WHERE l.id = r.lead_id AND upper(coalesce(l.landing_variant, '')) = 'H')"""
NUMBERED = """c AS (SELECT (SELECT client_copy_next_number_h FROM site_settings WHERE settings_id = 1) AS raw_counter,
                  greatest(coalesce((SELECT client_copy_next_number_h FROM site_settings WHERE settings_id = 1), 1), 1) AS base,
                  (SELECT max(requested_at) FROM number_requests) AS now),
r AS (SELECT r.*, l.id IS NOT NULL AS found, l.client_copy_number AS stored, l.client_copy_assigned_at AS stored_at
      FROM number_requests r LEFT JOIN leads l ON l.id = r.lead_id AND upper(coalesce(l.landing_variant, '')) = 'H'),
f AS (SELECT *, found AND stored IS NULL
              AND row_number() OVER (PARTITION BY lead_id, (found AND stored IS NULL) ORDER BY requested_at, request_id) = 1 AS is_new FROM r),
k AS (SELECT *, sum(CASE WHEN is_new THEN 1 ELSE 0 END) OVER (ORDER BY requested_at, request_id ROWS UNBOUNDED PRECEDING) AS handed FROM f),
n AS (SELECT lead_id, handed AS rank_new FROM k WHERE is_new)"""
ASSIGN_NUMBER_SQL = f"""WITH {NUMBERED}
SELECT k.request_id, k.lead_id, k.found,
  CASE WHEN k.found THEN coalesce(k.stored, CAST(c.base + n.rank_new - 1 AS INTEGER)) END AS client_copy_number,
  CASE WHEN k.found AND k.stored IS NOT NULL THEN k.stored_at WHEN k.found THEN c.now END AS client_copy_assigned_at,
  CASE WHEN k.found THEN CASE WHEN k.handed > 0 THEN CAST(c.base + k.handed AS INTEGER) ELSE c.raw_counter END END AS next_number
FROM k CROSS JOIN c LEFT JOIN n ON n.lead_id = k.lead_id AND k.found AND k.stored IS NULL"""
ADVANCE_COUNTER_SQL = f"""WITH {NUMBERED}
SELECT c.raw_counter AS counter_before, count(*) FILTER (WHERE k.is_new) AS new_numbers,
  CASE WHEN count(*) FILTER (WHERE k.is_new) > 0 THEN CAST(c.base + count(*) FILTER (WHERE k.is_new) AS INTEGER) ELSE c.raw_counter END AS counter_after
FROM c LEFT JOIN k ON true GROUP BY c.raw_counter, c.base"""
