"""Rows of jobs on small made-up tables, worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlake.functions import rules
from leadlake.operators.posts import decide
from leadlake.plans import events, intake, posts, settings
from leadlake.schemas import TABLES
from leadlake.sources import read_table
from tests.conftest import rows_of

NOON = dt.datetime(2026, 3, 1, 12)
URL = "https://a.example/h/?utm_source=%20News%20"


def later(seconds):
    return NOON + dt.timedelta(seconds=seconds)


# All people, accounts and links here are made up for the test.
H_POST = {
    "lead_id": "h1", "received_at": later(60), "view_id": 1, "session_id": 5, "site_id": 1, "form_variant": "H", "landing_variant": "h", "name": " Ann　",
    "age": "1990/01/02", "phone": "+1 2", "line_id": "@ann ", "q2_bank_status": "非警示戶", "q3_amount_needed": "10萬-20萬", "source_url": URL, "user_agent": "iPhone Line/",
}
C_POST = {
    **H_POST, "lead_id": "c1", "view_id": 2, "site_id": 9, "form_variant": "C", "landing_variant": None, "age": "35", "phone": "", "line_id": "",
    "source_url": "https://a.example/?fbclid=1", "user_agent": None,
}
MADE_UP = {
    "submissions": [H_POST, H_POST, C_POST, {**C_POST, "lead_id": "c2", "age": "0"}, {**H_POST, "phone": None, "received_at": later(90), "user_agent": None}],
    "page_views": [
        {"view_id": 1, "session_id": 5, "site_id": 1, "page": "h", "loaded_at": NOON},
        {"view_id": 3, "session_id": 5, "site_id": 1, "page": "h", "loaded_at": NOON},
        {"view_id": 2, "session_id": 5, "site_id": 9, "page": "apply", "loaded_at": later(-1)},
        {"view_id": 4, "session_id": 6, "site_id": 1, "page": "index", "loaded_at": NOON},
    ],
    "lookup_answers": [
        {"answer_id": 1, "view_id": 1, "answered_at": later(2.5), "ip_address": " 192.0.2.1 "},
        {"answer_id": 2, "view_id": 1, "answered_at": later(2.6), "ip_address": "192.0.2.2"},
        {"answer_id": 3, "view_id": 2, "answered_at": later(9), "ip_address": "192.0.2.3"},
    ],
    "leads": [],
    "site_settings": [
        {"settings_id": 1, "line_url": "https://c.example/x", "h_line_url": " https://h.example/y ", "line_id": " @shop ", "updated_at": NOON,
         "pixel_ids": '["11111111", {"id": "22222222", "variant": "h"}, {"id": "33333333", "variant": "H", "enabled": false}]'},
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    to = str(tmp_path_factory.mktemp("made-up"))
    for name, rows in MADE_UP.items():
        schema = TABLES[name]
        spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema).write.parquet(f"{to}/{name}.parquet")
    return to


def test_records_of_accepted_posts(spark, folder):
    got = {r.id: r.asDict() for r in intake.payload_project(spark, folder).collect()}
    assert set(got) == {"h1", "c1"}
    empty = {"city": "", "id_number": "", "q1_existing_loan": "", "q4_foreign_currency_account": "", "q2_bank_status": "非警示戶", "q3_amount_needed": "10萬-20萬"}
    assert got["h1"] == empty | {
        "id": "h1", "name": "Ann", "age": "1990/01/02", "phone": "+1 2", "line_id": "@ann", "source_url": URL, "traffic_source": "News", "user_agent": "iPhone Line/",
        "ip_address": "192.0.2.1", "device_type": "手機（iPhone）", "browser_name": "LINE 內建瀏覽器", "business_type": "loan", "landing_variant": "H",
    }
    assert got["c1"].items() >= (empty | {"phone": "", "line_id": "", "user_agent": "", "ip_address": "", "traffic_source": "FB", "business_type": None, "landing_variant": None}).items()


def test_records_of_posts_without_an_id_or_a_page_load(spark, folder):
    rows = [H_POST, {**H_POST, "lead_id": None}, {**H_POST, "lead_id": "h2", "view_id": None}, {**H_POST, "lead_id": "h3", "view_id": 3}, {**H_POST, "lead_id": "h4", "source_url": None}]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in TABLES["submissions"]])
    posts = decide(spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema), read_table(spark, folder, "leads"))
    got = intake.lead_records(posts, read_table(spark, folder, "page_views"), read_table(spark, folder, "lookup_answers"))
    want = [("h1", "News", "192.0.2.1"), (None, None, "192.0.2.1"), ("h2", "News", ""), ("h3", "News", ""), ("h4", None, "192.0.2.1")]
    assert rows_of(got.select("id", "traffic_source", "ip_address")) == sorted(want, key=repr)


def test_settings_of_posts_and_their_events(spark, folder):
    found = (1, True, "https://h.example/y", "@shop", ("22222222",))
    missing = (9, False, rules.DEFAULT_CONTACT_URL, "", tuple(rules.DEFAULT_DESTINATIONS))
    assert rows_of(settings.settings_join(spark, folder)) == sorted([("h1", *found), ("c1", *missing), ("c2", *missing)], key=repr)
    want = []
    for lead, variant, destinations in (("h1", "H", found[-1]), ("c1", "C", missing[-1])):
        name = {"content_name": rules.EVENT_CONTENT_NAMES[variant]}
        money = {"content_category": rules.EVENT_CONTENT_CATEGORY, "value": "0", "currency": "TWD"}
        for d in set(destinations):
            want += [(lead, d, 1, "CompleteRegistration", name | {"status": "submitted"}), (lead, d, 2, "Lead", name | money)]
    assert sorted(map(tuple, events.event_fanout(spark, folder).collect())) == sorted(want)


def test_first_view_of_each_destination(spark, folder):
    want = [(5, "22222222", 1, NOON), (6, "11111111", 4, NOON)] + [(5, d, 2, later(-1)) for d in set(rules.DEFAULT_DESTINATIONS)]
    assert rows_of(events.first_view(spark, folder)) == sorted(want, key=repr)


def test_equal_rows_share_an_id_and_all_others_differ(spark, folder):
    ids = posts.row_identity(spark, folder).collect()
    assert sorted((r.lead_id, r.copies) for r in ids) == [("c1", 1), ("c2", 1), ("h1", 1), ("h1", 2)]
    assert len({r.row_id for r in ids}) == 4
    assert rows_of(posts.row_identity(spark, folder)) == sorted((tuple(r) for r in ids), key=repr)


def test_missing_settings_columns_read_as_null(spark, folder):
    stored = spark.read.parquet(f"{folder}/site_settings.parquet").drop("h_line_url", "line_id").withColumn("extra", F.lit(1))
    (row,) = settings.drift_read(stored).collect()
    assert row.asDict() == {
        "settings_id": 1, "h_line_url": None, "line_url": "https://c.example/x", "line_id": None, "pixel_ids": MADE_UP["site_settings"][0]["pixel_ids"],
        "missing": ["h_line_url", "line_id"],
    }
