"""Gap-free client copy numbers for H leads from one shared counter.

Requests are taken in (requested_at, request_id) order. A matched lead without a number gets
the next number at its first request; later requests of the lead, and leads numbered before,
keep their number. The counter after a request is max(stored counter, 1) plus the number of
hand-outs so far, or the raw stored value before the first hand-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.operators.ranking import running_count

ORDER = ["requested_at", "request_id"]


def h_leads(leads: DataFrame) -> DataFrame:
    """Stored H leads: upper(landing_variant) is 'H' exactly ('h' matches, ' H' and 'H版' do not)."""
    return leads.where(F.upper(F.coalesce("landing_variant", F.lit(""))) == "H").select(
        F.col("id").alias("lead_id"),
        F.col("client_copy_number").alias("_stored_number"),
        F.col("client_copy_assigned_at").alias("_stored_assigned_at"),
        F.col("client_copy_group").alias("_stored_group"),
        F.col("updated_at").alias("_stored_updated_at"),
    )


def unmatched_requests(requests: DataFrame, leads: DataFrame) -> DataFrame:
    """Requests whose lead is not a stored H lead, with the reject reason."""
    return requests.join(h_leads(leads).select("lead_id"), "lead_id", "left_anti").select(
        "request_id", "lead_id", "requested_at", F.lit("H lead not found").alias("reason")
    )


def assign(requests: DataFrame, leads: DataFrame, counter, now) -> DataFrame:
    """One row per request: request_id, lead_id, found, client_copy_number, client_copy_assigned_at,
    next_number, plus is_new (the request that handed out the number) and the stored group.

    ``counter`` is the raw stored counter (may be None or below 1); ``now`` the batch time.
    """
    base = max(counter if counter is not None else 1, 1)
    now_lit = F.lit(now).cast("timestamp_ntz")
    req = requests.select("request_id", "lead_id", "requested_at").join(h_leads(leads).withColumn("found", F.lit(True)), "lead_id", "left")
    req = req.withColumn("found", F.coalesce("found", F.lit(False)))
    fresh = F.col("found") & F.col("_stored_number").isNull()
    firsts = req.where(fresh).groupBy("lead_id").agg(F.min(F.struct(*ORDER)).alias("_first"))
    req = req.join(firsts, "lead_id", "left").withColumn(
        "is_new", F.coalesce(F.struct(*ORDER) == F.col("_first"), F.lit(False))
    ).drop("_first")
    counted = running_count(req, ORDER, "is_new", "_handed")
    new_numbers = counted.where("is_new").select("lead_id", (F.lit(base) + F.col("_handed") - 1).cast("int").alias("_new_number"))
    out = counted.join(new_numbers, "lead_id", "left")
    number = F.when(F.col("found"), F.coalesce("_stored_number", "_new_number"))
    assigned = F.when(F.col("found") & F.col("_stored_number").isNotNull(), F.col("_stored_assigned_at")).when(F.col("found"), now_lit)
    counter_lit = F.lit(counter).cast("int")
    next_number = F.when(F.col("found"), F.when(F.col("_handed") > 0, (F.lit(base) + F.col("_handed")).cast("int")).otherwise(counter_lit))
    return out.select(
        "request_id",
        "lead_id",
        "found",
        number.cast("int").alias("client_copy_number"),
        assigned.alias("client_copy_assigned_at"),
        next_number.alias("next_number"),
        "is_new",
        F.col("_stored_number").isNotNull().alias("was_numbered"),
        F.col("_stored_group").alias("stored_group"),
        F.col("_stored_updated_at").alias("stored_updated_at"),
    )


def counter_after(assigned: DataFrame, counter) -> DataFrame:
    """One row: counter_before (raw), new_numbers, counter_after."""
    base = max(counter if counter is not None else 1, 1)
    new = assigned.agg(F.count_if(F.col("is_new")).alias("new_numbers"))
    after = F.when(F.col("new_numbers") > 0, (F.lit(base) + F.col("new_numbers")).cast("int")).otherwise(F.lit(counter).cast("int"))
    return new.select(F.lit(counter).cast("int").alias("counter_before"), "new_numbers", after.alias("counter_after"))


def changed_leads(assigned: DataFrame, now) -> DataFrame:
    """Leads rows a batch changes: newly numbered leads (group 'B', both times now), and leads
    numbered before whose group was null (group 'B', nothing else changes)."""
    now_lit = F.lit(now).cast("timestamp_ntz")
    new = assigned.where("is_new").select(
        F.col("lead_id").alias("id"),
        "client_copy_number",
        F.lit("B").alias("client_copy_group"),
        "client_copy_assigned_at",
        now_lit.alias("updated_at"),
    )
    regrouped = (
        assigned.where(F.col("found") & F.col("was_numbered") & F.col("stored_group").isNull())
        .groupBy("lead_id")
        .agg(F.first("client_copy_number").alias("client_copy_number"), F.first("client_copy_assigned_at").alias("client_copy_assigned_at"), F.first("stored_updated_at").alias("updated_at"))
        .select(F.col("lead_id").alias("id"), "client_copy_number", F.lit("B").alias("client_copy_group"), "client_copy_assigned_at", "updated_at")
    )
    return new.unionByName(regrouped)
