"""Form posts: pick the one post judged per lead id, validate it by form, and derive its fields.

A lead id can arrive several times (client retries, redelivery, replayed queues). The post judged
is the first row of the id ordered by received_at, then every other column in table order with
nulls last. That choice is an aggregate (min of an ordering struct), so it is combined map-side
before the shuffle and a lead id with very many rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions import rules
from leadlake.functions.classify import amount_in_domain, is_blocked_answer
from leadlake.functions.text import WHITE_SPACE_CHARS, ascii_digits, js_trim, or_empty
from leadlake.schemas import SUBMISSIONS

POST_COLUMNS = [c for c in SUBMISSIONS.fieldNames() if c != "lead_id"]


def judged_posts(submissions: DataFrame, *more: Column, per: Sequence[str] = ("lead_id",)) -> DataFrame:
    """One row per lead_id: the judged post's columns plus n_rows, the id's row count, and ``more`` aggregates.

    ``per`` names other columns to take one post for each of their values."""
    order_key = F.struct(
        *[part for c in POST_COLUMNS for part in (F.col(c).isNull().alias(f"{c}__isnull"), F.col(c))]
    )
    first = submissions.groupBy(*per).agg(F.min(order_key).alias("_first"), F.count(F.lit(1)).alias("n_rows"), *more)
    return first.select(*per, *[F.col("_first")[c].alias(c) for c in POST_COLUMNS], *first.columns[len(per) + 1 :])


def _errors(*checks: tuple[Column, str]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in checks]))


def c_form_errors() -> Column:
    """Failed C rules in rule order, each 'field:code'."""
    age = js_trim(or_empty("age"))
    age_ok = age.rlike(r"^[0-9]{1,3}\z") & age.try_cast("int").between(1, 120)
    answer = or_empty("q2_bank_status")
    return _errors(
        (js_trim(or_empty("name")) == "", "name:missing"),
        (~F.coalesce(age_ok, F.lit(False)), "age:invalid"),
        (answer == "", "warning_account:missing"),
        (answer == rules.C_BLOCKED_ANSWER, "warning_account:blocked"),
        (~amount_in_domain("q3_amount_needed"), "amount:invalid"),
    )


def h_form_errors() -> Column:
    """Failed H rules in rule order; an unknown warning answer passes."""
    return _errors(
        (js_trim(or_empty("name")) == "", "name:missing"),
        (js_trim(or_empty("phone")) == "", "phone:missing"),
        (js_trim(or_empty("age")) == "", "age:missing"),
        (js_trim(or_empty("line_id")) == "", "line_id:missing"),
        (or_empty("q2_bank_status") == "", "warning_account:missing"),
        (is_blocked_answer("q2_bank_status"), "warning_account:blocked"),
        (~amount_in_domain("q3_amount_needed"), "amount:invalid"),
    )


def post_errors() -> Column:
    """Errors of a judged post by its form; any other form value is one 'form_variant:invalid'."""
    form = F.col("form_variant")
    return (
        F.when(form == "C", c_form_errors())
        .when(form == "H", h_form_errors())
        .otherwise(F.array(F.lit("form_variant:invalid")))
    )


def with_decision(posts: DataFrame) -> DataFrame:
    """Add errors and accepted to judged posts."""
    return posts.withColumn("errors", post_errors()).withColumn("accepted", F.size("errors") == 0)


def decide(submissions: DataFrame, leads: DataFrame, *more: Column) -> DataFrame:
    """Per lead id: form_variant, accepted, already_stored, n_rows, errors, plus the judged post and ``more`` aggregates."""
    stored = leads.select(F.col("id").alias("lead_id")).distinct().withColumn("already_stored", F.lit(True))
    return (
        with_decision(judged_posts(submissions, *more))
        .join(stored, "lead_id", "left")
        .withColumn("already_stored", F.coalesce("already_stored", F.lit(False)))
    )


def cleaned_fields() -> list[Column]:
    """Input masks: H phone characters (20 max), C age digits (3 max), H birth date 'YYYY/MM/DD'."""
    form = F.col("form_variant")
    phone = F.regexp_replace(or_empty("phone"), f"[^0-9+\\-{WHITE_SPACE_CHARS}]", "").substr(1, 20)
    digits = ascii_digits(or_empty("age"))
    d8 = digits.substr(1, 8)
    n = F.length(d8)
    birth = (
        F.when(n <= 4, d8)
        .when(n <= 6, F.concat(d8.substr(1, 4), F.lit("/"), d8.substr(5, 2)))
        .otherwise(F.concat(d8.substr(1, 4), F.lit("/"), d8.substr(5, 2), F.lit("/"), d8.substr(7, 2)))
    )
    return [
        F.when(form == "H", phone).alias("phone_clean"),
        F.when(form == "C", digits.substr(1, 3)).alias("age_digits"),
        F.when(form == "H", birth).alias("birth_date"),
    ]
