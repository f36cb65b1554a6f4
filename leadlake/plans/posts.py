"""Per-post checks of the intake: validation by form, answer normalisation, input masks,
client classification and reject reporting. One row per lead id unless said otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.classify import amount_in_domain, answer_status, browser_class, device_class, is_blocked_answer, is_clear_answer
from leadlake.functions.text import js_trim, or_empty
from leadlake.operators.posts import cleaned_fields, judged_posts, with_decision
from leadlake.plans.sql_parts import AMOUNTS, BROWSER, C_ERRORS, DEVICE, H_BLOCKED, H_CLEAR, H_ERRORS, JUDGED, blank, trim
from leadlake.sources import read_table


def judged(spark: SparkSession, data_dir: str) -> DataFrame:
    return judged_posts(read_table(spark, data_dir, "submissions"))


def validate_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """C-form posts with every failing C rule; accepted when none fails."""
    posts = with_decision(judged(spark, data_dir).where(F.col("form_variant") == "C"))
    return posts.select("lead_id", "accepted", "errors")


def validate_h(spark: SparkSession, data_dir: str) -> DataFrame:
    """H-form posts with every failing H rule; an unknown warning answer is accepted."""
    posts = with_decision(judged(spark, data_dir).where(F.col("form_variant") == "H"))
    return posts.select("lead_id", "accepted", "errors")


def flag_tristate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct warning-account answer (null included) as blocked, clear or unknown, with its row count."""
    answers = read_table(spark, data_dir, "submissions").groupBy("q2_bank_status").agg(F.count(F.lit(1)).alias("rows"))
    return answers.select("q2_bank_status", answer_status("q2_bank_status").alias("status"), "rows")


def amount_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested amount of each post and whether it is one of the four labels exactly."""
    return judged(spark, data_dir).select(
        "lead_id", F.col("q3_amount_needed").alias("amount"), amount_in_domain("q3_amount_needed").alias("in_domain")
    )


def clean_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input masks of the forms applied to each post."""
    return judged(spark, data_dir).select("lead_id", "form_variant", *cleaned_fields())


def qualification_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """H page state of each H post: blocked, ready, amount_chosen or start (first that holds)."""
    posts = judged(spark, data_dir).where(F.col("form_variant") == "H")
    filled = [js_trim(or_empty(c)) != "" for c in ("name", "phone", "age", "line_id")]
    amount_ok = amount_in_domain("q3_amount_needed")
    ready = amount_ok & filled[0] & filled[1] & filled[2] & filled[3] & is_clear_answer("q2_bank_status")
    state = (
        F.when(is_blocked_answer("q2_bank_status"), F.lit("blocked"))
        .when(ready, F.lit("ready"))
        .when(amount_ok, F.lit("amount_chosen"))
        .otherwise(F.lit("start"))
    )
    return posts.select("lead_id", state.alias("state"))


def device_class_of_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device class of each post from its user agent."""
    return judged(spark, data_dir).select("lead_id", device_class("user_agent").alias("device_type"))


def browser_class_of_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browser class of each post from its user agent."""
    return judged(spark, data_dir).select("lead_id", browser_class("user_agent").alias("browser_name"))


def reject_rows(posts: DataFrame) -> DataFrame:
    """One row per error of each rejected post, with its 1-based rule order and the form message code.

    The message follows from the post's own errors; a wrong amount comes before a blocked answer.
    """
    decided = with_decision(posts).where(~F.col("accepted"))
    form_code = F.when(F.array_contains("errors", "amount:invalid"), F.lit("amount")).when(
        F.array_contains("errors", "warning_account:blocked"), F.lit("blocked")
    )
    exploded = decided.select("lead_id", "form_variant", form_code.alias("form_code"), F.posexplode("errors").alias("pos", "error"))
    return exploded.select(
        "lead_id",
        "form_variant",
        F.split_part("error", F.lit(":"), F.lit(1)).alias("field"),
        F.split_part("error", F.lit(":"), F.lit(2)).alias("code"),
        (F.col("pos") + 1).cast("int").alias("rule_order"),
        "form_code",
    )


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rejected post, one row per failing field with its code and the form-level message code."""
    return reject_rows(judged(spark, data_dir))


def reject_counts_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected posts per (form_variant, field, code): the daily intake quality summary."""
    rows = reject_rows(judged(spark, data_dir))
    return rows.groupBy("form_variant", "field", "code").agg(F.count_distinct("lead_id").alias("posts"))


def row_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable id per distinct raw post row, equal for redelivered copies, with the copy count.

    The id hashes every column; each value is tagged so that null, '' and a value containing the
    separator all give different inputs.
    """
    subs = read_table(spark, data_dir, "submissions")
    parts = [
        F.when(F.col(c).isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.length(F.col(c).cast("string")).cast("string"), F.lit(":"), F.col(c).cast("string")))
        for c in subs.columns
    ]
    with_id = subs.withColumn("row_id", F.sha2(F.concat_ws("|", *parts), 256))
    return with_id.groupBy("row_id").agg(
        F.first("lead_id").alias("lead_id"), F.first("received_at").alias("received_at"), F.count(F.lit(1)).alias("copies")
    ).select("lead_id", "received_at", "row_id", "copies")


# Statements of the results above in DuckDB SQL, over the raw tables as views (used by tests).

VALIDATE_C_SQL = f"WITH {JUDGED} SELECT lead_id, len({C_ERRORS}) = 0 AS accepted, {C_ERRORS} AS errors FROM judged WHERE form_variant = 'C'"
VALIDATE_H_SQL = f"WITH {JUDGED} SELECT lead_id, len({H_ERRORS}) = 0 AS accepted, {H_ERRORS} AS errors FROM judged WHERE form_variant = 'H'"
FLAG_TRISTATE_SQL = f"""SELECT q2_bank_status,
  CASE WHEN {H_BLOCKED} THEN 'blocked' WHEN {H_CLEAR} THEN 'clear' ELSE 'unknown' END AS status, count(*) AS rows
FROM submissions GROUP BY q2_bank_status"""
AMOUNT_DOMAIN_SQL = f"WITH {JUDGED} SELECT lead_id, q3_amount_needed AS amount, coalesce(q3_amount_needed IN {AMOUNTS}, false) AS in_domain FROM judged"
CLEAN_FIELDS_SQL = f"""WITH {JUDGED}, d AS (SELECT *, substr(regexp_replace({blank('age')}, '[^0-9]', '', 'g'), 1, 8) AS d8 FROM judged)
SELECT lead_id, form_variant,
  CASE WHEN form_variant = 'H' THEN substr(regexp_replace({blank('phone')}, '[^0-9+\\-\\x{{0009}}-\\x{{000D}}\\x{{0020}}\\x{{00A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{FEFF}}]', '', 'g'), 1, 20) END AS phone_clean,
  CASE WHEN form_variant = 'C' THEN substr(regexp_replace({blank('age')}, '[^0-9]', '', 'g'), 1, 3) END AS age_digits,
  CASE WHEN form_variant = 'H' THEN CASE WHEN length(d8) <= 4 THEN d8 WHEN length(d8) <= 6 THEN substr(d8, 1, 4) || '/' || substr(d8, 5)
    ELSE substr(d8, 1, 4) || '/' || substr(d8, 5, 2) || '/' || substr(d8, 7) END END AS birth_date
FROM d"""
QUALIFICATION_STATE_SQL = f"""WITH {JUDGED} SELECT lead_id, CASE
  WHEN {H_BLOCKED} THEN 'blocked'
  WHEN coalesce(q3_amount_needed IN {AMOUNTS}, false) AND {trim(blank('name'))} <> '' AND {trim(blank('phone'))} <> ''
       AND {trim(blank('age'))} <> '' AND {trim(blank('line_id'))} <> '' AND {H_CLEAR} THEN 'ready'
  WHEN coalesce(q3_amount_needed IN {AMOUNTS}, false) THEN 'amount_chosen' ELSE 'start' END AS state
FROM judged WHERE form_variant = 'H'"""
DEVICE_CLASS_SQL = f"WITH {JUDGED} SELECT lead_id, {DEVICE} AS device_type FROM judged"
BROWSER_CLASS_SQL = f"WITH {JUDGED} SELECT lead_id, {BROWSER} AS browser_name FROM judged"
_ERRS = f"CASE form_variant WHEN 'C' THEN {C_ERRORS} WHEN 'H' THEN {H_ERRORS} ELSE ['form_variant:invalid'] END"
REJECT_REPORT_SQL = f"""WITH {JUDGED}, e AS (SELECT *, {_ERRS} AS errors FROM judged)
SELECT lead_id, form_variant, split_part(err, ':', 1) AS field, split_part(err, ':', 2) AS code, CAST(pos AS INTEGER) AS rule_order,
  CASE WHEN list_contains(errors, 'amount:invalid') THEN 'amount' WHEN list_contains(errors, 'warning_account:blocked') THEN 'blocked' END AS form_code
FROM (SELECT *, unnest(errors) AS err, unnest(generate_series(1, len(errors))) AS pos FROM e WHERE len(errors) > 0)"""
REJECT_COUNTS_BY_FIELD_SQL = f"""SELECT form_variant, field, code, count(DISTINCT lead_id) AS posts FROM ({REJECT_REPORT_SQL}) GROUP BY ALL"""
