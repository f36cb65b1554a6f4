"""The intake job: decide each lead id once, store accepted new leads, quarantine rejects, and
build the stored lead record with person fields replaced by keyed codes.

Writes go to batch-committed folder tables under a store folder: ``leads`` (rows appended to the
stored leads), ``rejects``, ``lead_records`` and ``outbox``. The stored leads the job checks
against are the base leads table plus every committed ``leads`` batch of the store.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlake.functions.crypto import hmac_sha256_hex, session_key
from leadlake.functions.text import js_trim, or_empty
from leadlake.operators.enrich import in_time_answers
from leadlake.operators.posts import decide
from leadlake.plans.attribution import post_traffic_source
from leadlake.functions.classify import browser_class, device_class
from leadlake.functions import rules
from leadlake.schemas import LEADS
from leadlake.session import new_work_dir
from leadlake.plans.sql_parts import DECIDED, JUDGED
from leadlake.sources import read_table
from leadlake.sources.store import FolderTable, input_id
from leadlake.sources.tables import table_path

PERSON_FIELDS = ("name", "phone", "age", "line_id")
DECISION_COLUMNS = ["lead_id", "form_variant", "accepted", "already_stored", "n_rows", "errors"]
RECORD_COLUMNS = [
    "id", "name", "age", "city", "id_number", "phone", "line_id", "q1_existing_loan", "q2_bank_status", "q3_amount_needed",
    "q4_foreign_currency_account", "source_url", "traffic_source", "user_agent", "ip_address", "device_type", "browser_name",
    "business_type", "landing_variant",
]
# Record columns a target table may lack without failing the write; H adds its two variant columns.
OPTIONAL_COLUMNS = {"C": ("traffic_source", "ip_address", "device_type", "browser_name"),
                    "H": ("traffic_source", "ip_address", "device_type", "browser_name", "business_type", "landing_variant")}
WRITTEN_RECORD_COLUMNS = [
    "id", "name", "age", "phone", "line_id", "q2_bank_status", "q3_amount_needed", "source_url", "traffic_source", "user_agent",
    "ip_address", "device_type", "browser_name", "business_type", "landing_variant",
]
REJECTS = T.StructType(
    [T.StructField("lead_id", T.StringType()), T.StructField("form_variant", T.StringType()), T.StructField("received_at", T.TimestampNTZType()),
     T.StructField("errors", T.ArrayType(T.StringType()))]
    + [T.StructField(f"{c}_code", T.StringType()) for c in PERSON_FIELDS]
)
RECORDS = T.StructType([T.StructField(c, T.StringType()) for c in WRITTEN_RECORD_COLUMNS])


class IntakeStore:
    """Output folders of the intake job and the stored leads it appends to."""

    def __init__(self, spark: SparkSession, path: str, base_leads: DataFrame):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base_leads = base_leads
        self.leads = FolderTable(spark, f"{self.path}/leads", LEADS)
        self.rejects = FolderTable(spark, f"{self.path}/rejects", REJECTS)
        self.records = FolderTable(spark, f"{self.path}/lead_records", RECORDS)

    def stored_leads(self, exclude_batch: str | None = None) -> DataFrame:
        return self.base_leads.unionByName(self.leads.read(exclude=exclude_batch))


def pseudonym_codes(key: bytes, fields=PERSON_FIELDS, suffix: str = "_code"):
    """Keyed codes of person fields: HMAC-SHA256 of the trimmed value; null or blank gives null."""
    out = []
    for c in fields:
        trimmed = js_trim(F.col(c))
        out.append(F.when(F.coalesce(trimmed, F.lit("")) != "", hmac_sha256_hex(trimmed, key)).alias(f"{c}{suffix}"))
    return out


def merged_rows(decisions: DataFrame) -> DataFrame:
    """Leads rows for accepted posts not yet stored, from the judged post."""
    is_h = F.col("form_variant") == "H"
    new = decisions.where(F.col("accepted") & ~F.col("already_stored"))
    return new.select(
        F.col("lead_id").alias("id"),
        F.col("received_at").alias("created_at"),
        "site_id",
        F.when(is_h, F.col("landing_variant")).alias("landing_variant"),
        F.when(is_h, F.col("business_type")).alias("business_type"),
        "q2_bank_status",
        "q3_amount_needed",
        F.lit(None).cast("int").alias("client_copy_number"),
        F.lit(None).cast("string").alias("client_copy_group"),
        F.lit(None).cast("timestamp_ntz").alias("client_copy_assigned_at"),
        F.col("received_at").alias("updated_at"),
    )


def coded(decisions: DataFrame, key: bytes) -> DataFrame:
    """Decisions with keyed codes in place of the person fields, fit to be written."""
    return decisions.select(*[c for c in decisions.columns if c not in PERSON_FIELDS], *pseudonym_codes(key))


def reject_rows(decisions: DataFrame) -> DataFrame:
    """Reject rows of coded decisions."""
    return decisions.where(~F.col("accepted")).select("lead_id", "form_variant", "received_at", "errors", *[f"{c}_code" for c in PERSON_FIELDS])


def run_intake(spark: SparkSession, submissions: DataFrame, store: IntakeStore, batch_id: str, key: bytes) -> DataFrame:
    """Decide every lead id of ``submissions`` and write the batch once; returns all decisions
    (with the judged posts, person fields coded). Rows this same batch stored earlier do not count as already stored,
    so a rerun returns the same decisions and writes nothing."""
    decisions = coded(decide(submissions, store.stored_leads(exclude_batch=batch_id)), key).checkpoint(eager=True)
    store.leads.write_batch(merged_rows(decisions), batch_id)
    rejected_before = store.rejects.read(exclude=batch_id).select("lead_id")
    store.rejects.write_batch(reject_rows(decisions).join(rejected_before, "lead_id", "left_anti"), batch_id)
    return decisions


def _store(spark: SparkSession, data_dir: str, store_dir: str | None) -> IntakeStore:
    return IntakeStore(spark, store_dir or new_work_dir(spark, "intake"), read_table(spark, data_dir, "leads"))


def intake_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions only (no writes): one row per lead id of submissions."""
    return decide(read_table(spark, data_dir, "submissions"), read_table(spark, data_dir, "leads")).select(*DECISION_COLUMNS)


def intake_batch(spark: SparkSession, data_dir: str, store_dir: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Whole intake job over the submissions table as one batch."""
    store = _store(spark, data_dir, store_dir)
    posts = read_table(spark, data_dir, "submissions")
    decisions = run_intake(spark, posts, store, batch_id or input_id(posts), session_key(spark, store_dir))
    return decisions.select(*DECISION_COLUMNS)


def leads_merge(spark: SparkSession, data_dir: str, store_dir: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Leads rows inserted by this run; empty when the batch or its leads were stored before."""
    store = _store(spark, data_dir, store_dir)
    posts = read_table(spark, data_dir, "submissions")
    batch_id = batch_id or input_id(posts)
    if store.leads.has_batch(batch_id):
        return spark.createDataFrame([], LEADS)
    run_intake(spark, posts, store, batch_id, session_key(spark, store_dir))
    return store.leads.read([batch_id])


def pseudonymise_person_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed codes of the person fields of each judged post; no clear value is returned."""
    from leadlake.operators.posts import judged_posts

    posts = judged_posts(read_table(spark, data_dir, "submissions"))
    return posts.select("lead_id", *pseudonym_codes(session_key(spark)))


def lead_records(decisions: DataFrame, page_views: DataFrame, answers: DataFrame, bound_ms: int = rules.LOOKUP_BOUND_MS) -> DataFrame:
    """Stored lead record of each accepted judged post (clear values)."""
    posts = post_traffic_source(decisions.where("accepted"), *[c for c in decisions.columns if c != "lead_id"])
    ips = in_time_answers(page_views, answers, bound_ms).select(F.col("view_id").alias("_view"), F.col("ip_address").alias("_ip"))
    is_h = F.col("form_variant") == "H"
    # posts without a page load have nothing to look up; dealt out by lead id, they don't all meet in one task
    same_view = (F.coalesce("view_id", F.xxhash64("lead_id")) == F.col("_view")) & F.col("view_id").isNotNull()
    joined = posts.join(ips, same_view, "left")
    return joined.select(
        F.col("lead_id").alias("id"),
        js_trim(or_empty("name")).alias("name"),
        js_trim(or_empty("age")).alias("age"),
        F.lit("").alias("city"),
        F.lit("").alias("id_number"),
        F.when(is_h, js_trim(or_empty("phone"))).otherwise(F.lit("")).alias("phone"),
        F.when(is_h, js_trim(or_empty("line_id"))).otherwise(F.lit("")).alias("line_id"),
        F.lit("").alias("q1_existing_loan"),
        "q2_bank_status",
        "q3_amount_needed",
        F.lit("").alias("q4_foreign_currency_account"),
        "source_url",
        F.when(F.col("lead_id").isNotNull(), F.col("traffic_source")).alias("traffic_source"),
        or_empty("user_agent").alias("user_agent"),
        F.coalesce("_ip", F.lit("")).alias("ip_address"),
        device_class("user_agent").alias("device_type"),
        browser_class("user_agent").alias("browser_name"),
        F.when(is_h, F.lit("loan")).alias("business_type"),
        F.when(is_h, F.lit("H")).alias("landing_variant"),
        "form_variant",
    )


def payload_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lead record of each accepted post."""
    records = lead_records(
        intake_decisions_full(spark, data_dir), read_table(spark, data_dir, "page_views"), read_table(spark, data_dir, "lookup_answers")
    )
    return records.select(*RECORD_COLUMNS)


def intake_decisions_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return decide(read_table(spark, data_dir, "submissions"), read_table(spark, data_dir, "leads"))


def alignment(spark: SparkSession, target_columns: list[str], source_columns: list[str] = RECORD_COLUMNS) -> DataFrame:
    """keep / drop / fail per (form, record column) against ``target_columns``; ok per form.
    C records have no business_type or landing_variant."""
    rows = []
    for form in ("C", "H"):
        source = [c for c in source_columns if form == "H" or c not in ("business_type", "landing_variant")]
        decided = []
        for c in source:
            optional = c in OPTIONAL_COLUMNS[form]
            action = "keep" if c in target_columns else ("drop" if optional else "fail")
            decided.append((form, c, optional, action))
        ok = all(a != "fail" for *_, a in decided)
        rows += [(f, c, o, a, ok) for f, c, o, a in decided]
    schema = "form_variant string, column_name string, optional boolean, action string, ok boolean"
    return spark.createDataFrame(rows, schema)


def align_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column decisions of lead records against the columns that the stored leads files have."""
    return alignment(spark, spark.read.parquet(table_path(data_dir, "leads")).columns)


def lead_record_append(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, batch_id: str | None = None, target_columns: list[str] | None = None
) -> DataFrame:
    """Append pseudonymised records of newly accepted leads to the record folder, once per lead."""
    store = _store(spark, data_dir, store_dir)
    target = target_columns or WRITTEN_RECORD_COLUMNS
    plan = alignment(spark, target, WRITTEN_RECORD_COLUMNS).collect()
    failing = sorted({r["column_name"] for r in plan if r["action"] == "fail"})
    if failing:
        raise ValueError(f"lead record target lacks required columns: {failing}")
    kept = [c for c in WRITTEN_RECORD_COLUMNS if c in target]
    records_table = FolderTable(spark, store.records.path, T.StructType([f for f in RECORDS.fields if f.name in kept]))
    posts = read_table(spark, data_dir, "submissions")
    batch_id = batch_id or input_id(posts)
    if not records_table.has_batch(batch_id):
        decisions = decide(posts, store.stored_leads(exclude_batch=batch_id))
        new = decisions.where(~F.col("already_stored"))
        records = lead_records(new, read_table(spark, data_dir, "page_views"), read_table(spark, data_dir, "lookup_answers"))
        key = session_key(spark, store_dir)
        codes = records.select(
            *[c for c in records.columns if c not in PERSON_FIELDS + ("ip_address",)],
            *pseudonym_codes(key, PERSON_FIELDS + ("ip_address",), suffix=""),
        )
        out = codes.select(*kept).join(records_table.read(exclude=batch_id).select("id"), "id", "left_anti")
        records_table.write_batch(out, batch_id)
    return records_table.read([batch_id])


def lead_record_append_target(spark: SparkSession, data_dir: str, store_dir: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Append records of newly accepted leads to the existing record table, in the columns that its files have.

    Optional columns that the table lacks are dropped and logged; if it lacks any other, the run fails before it
    writes. Leads with a record, in the table or appended before, get no second one. The table itself stays as it is:
    new records go to batches beside it.
    """
    existing = spark.read.parquet(table_path(data_dir, "lead_records"))
    lacking = {(r.action, r.column_name) for r in alignment(spark, existing.columns).where("action != 'keep'").collect()}
    failing, dropped = (sorted(c for action, c in lacking if action == kind) for kind in ("fail", "drop"))
    if failing:
        raise ValueError(f"lead record target lacks required columns: {failing}")
    logging.getLogger(__name__).info("columns that the record table lacks: %s", dropped)
    columns = [c for c in existing.columns if c in RECORD_COLUMNS]
    appended = FolderTable(spark, f"{store_dir or new_work_dir(spark, 'lead-records')}/lead_records", T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    posts = read_table(spark, data_dir, "submissions")
    batch_id = batch_id or input_id(posts)
    if not appended.has_batch(batch_id):
        new = decide(posts, read_table(spark, data_dir, "leads")).where("not already_stored")
        records = lead_records(new, read_table(spark, data_dir, "page_views"), read_table(spark, data_dir, "lookup_answers"))
        secret = PERSON_FIELDS + ("ip_address",)
        codes = records.select(*[c for c in records.columns if c not in secret], *pseudonym_codes(session_key(spark, store_dir), secret, suffix=""))
        known = existing.select("id").unionByName(appended.read(exclude=batch_id).select("id"))
        appended.write_batch(codes.select(*columns).join(known, "id", "left_anti"), batch_id)
    return appended.read([batch_id])


# Statement of the intake decisions in DuckDB SQL, over the raw tables as views (used by tests).
INTAKE_DECISIONS_SQL = f"WITH {JUDGED}, {DECIDED} SELECT lead_id, form_variant, accepted, already_stored, n_rows, errors FROM decided"
