"""Declared schemas of the raw tables, so reads never infer and streams can start empty."""

from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(name, kind, nullable) for name, kind, nullable in fields])


PAGE_VIEWS = _schema(
    ("view_id", L, False), ("session_id", L, True), ("site_id", I, True), ("page", S, True),
    ("loaded_at", TS, True), ("url", S, True), ("user_agent", S, True), ("referrer", S, True),
)

SUBMISSIONS = _schema(
    ("lead_id", S, False), ("received_at", TS, True), ("submitted_at", TS, True), ("view_id", L, True),
    ("session_id", L, True), ("site_id", I, True), ("form_variant", S, True), ("landing_variant", S, True),
    ("business_type", S, True), ("name", S, True), ("age", S, True), ("phone", S, True),
    ("line_id", S, True), ("q2_bank_status", S, True), ("q3_amount_needed", S, True),
    ("source_url", S, True), ("user_agent", S, True),
)

LOOKUP_ANSWERS = _schema(
    ("answer_id", L, False), ("view_id", L, True), ("answered_at", TS, True), ("ip_address", S, True),
)

AMOUNT_CHOICES = _schema(
    ("choice_id", L, False), ("session_id", L, True), ("storage_key", S, True), ("chosen_at", TS, True),
    ("amount", S, True),
)

LEADS = _schema(
    ("id", S, False), ("created_at", TS, True), ("site_id", I, True), ("landing_variant", S, True),
    ("business_type", S, True), ("q2_bank_status", S, True), ("q3_amount_needed", S, True),
    ("client_copy_number", I, True), ("client_copy_group", S, True),
    ("client_copy_assigned_at", TS, True), ("updated_at", TS, True),
)

NUMBER_REQUESTS = _schema(("request_id", L, False), ("lead_id", S, True), ("requested_at", TS, True))

CHAT_CLICKS = _schema(("click_id", L, False), ("lead_id", S, True), ("clicked_at", TS, True))

SITE_SETTINGS = _schema(
    ("settings_id", I, False), ("page_variant", S, True), ("line_url", S, True), ("h_line_url", S, True),
    ("e_line_url", S, True), ("line_id", S, True), ("pixel_ids", S, True),
    ("client_copy_next_number_h", I, True), ("updated_at", TS, True),
)

TABLES = {
    "page_views": PAGE_VIEWS,
    "submissions": SUBMISSIONS,
    "lookup_answers": LOOKUP_ANSWERS,
    "amount_choices": AMOUNT_CHOICES,
    "leads": LEADS,
    "number_requests": NUMBER_REQUESTS,
    "chat_clicks": CHAT_CLICKS,
    "site_settings": SITE_SETTINGS,
}
