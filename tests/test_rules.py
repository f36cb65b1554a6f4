"""Edge cases of the form rules on small made-up rows."""

import datetime as dt
import hashlib
import hmac

from pyspark.sql import functions as F

from leadlake.functions.crypto import hmac_sha256_hex
from leadlake.functions.text import js_trim
from leadlake.functions.urls import encoded_tracking, first_value, query_pairs, traffic_source
from leadlake.operators.posts import judged_posts, with_decision
from leadlake.operators.settings import destination_default, destination_ids
from leadlake.schemas import SITE_SETTINGS, SUBMISSIONS


def one_col(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_trim_strips_every_kind_of_white_space(spark):
    df = one_col(spark, ["\t a b 　", " x\n", None, "   "])
    assert [r[0] for r in df.select(js_trim("x")).collect()] == ["a b", "x", None, ""]


def test_age_rule_uses_whole_text_not_line_end(spark):
    # made-up C posts: a trailing newline is trimmed away, full-width digits are not digits
    base = dict.fromkeys(SUBMISSIONS.fieldNames())
    rows = []
    for i, age in enumerate(["12\n", " 35 ", "035", "1000", "12a", "１２", "0", "121", "120"]):
        rows.append({**base, "lead_id": f"l{i}", "received_at": dt.datetime(2026, 1, 1), "form_variant": "C", "name": "n",
                     "age": age, "q2_bank_status": "非警示戶", "q3_amount_needed": "10萬-20萬"})
    posts = with_decision(judged_posts(spark.createDataFrame(rows, SUBMISSIONS)))
    got = {r["lead_id"]: r["accepted"] for r in posts.collect()}
    assert got == {"l0": True, "l1": True, "l2": True, "l3": False, "l4": False, "l5": False, "l6": False, "l7": False, "l8": True}


def test_h_unknown_answer_is_accepted_and_vocabulary_blocks(spark):
    base = dict.fromkeys(SUBMISSIONS.fieldNames())
    answers = {"a": "maybe", "b": " YES ", "c": "1", "d": "", "e": "   ", "f": "警示户"}
    rows = [{**base, "lead_id": k, "received_at": dt.datetime(2026, 1, 1), "form_variant": "H", "name": "n", "phone": "1", "age": "1",
             "line_id": "h", "q2_bank_status": v, "q3_amount_needed": "20萬-30萬"} for k, v in answers.items()]
    got = {r["lead_id"]: r["errors"] for r in with_decision(judged_posts(spark.createDataFrame(rows, SUBMISSIONS))).collect()}
    assert got == {"a": [], "b": ["warning_account:blocked"], "c": ["warning_account:blocked"], "d": ["warning_account:missing"], "e": [], "f": []}


def test_judged_post_is_first_by_time_then_columns_nulls_last(spark):
    base = dict.fromkeys(SUBMISSIONS.fieldNames())
    t = dt.datetime(2026, 1, 1)
    rows = [
        {**base, "lead_id": "x", "received_at": t, "submitted_at": None, "form_variant": "H"},
        {**base, "lead_id": "x", "received_at": t, "submitted_at": t, "form_variant": "C"},
        {**base, "lead_id": "x", "received_at": t + dt.timedelta(seconds=1), "submitted_at": t, "form_variant": "Z"},
    ]
    got = judged_posts(spark.createDataFrame(rows, SUBMISSIONS)).collect()
    assert [(r["form_variant"], r["n_rows"]) for r in got] == [("C", 3)]


def test_query_values_decode_and_first_value_wins(spark):
    urls = [
        "https://a.example/p?utm_source=first&utm_source=second",
        "https://a.example/p?utm_source=&source=fallback",
        "https://a.example/p?utm_source=%20%20&source=hidden&fbclid=1",
        "https://a.example/p?utm_source=bad%2&x=1",
        "https://a.example/p?fbclid=1&ttclid=2#utm_source=frag",
        "https://a.example/p?utm_source&utm_source=later",
        "https://a.example/p?utm_term=a+b%2Bc",
        None,
    ]
    df = one_col(spark, urls, "url").select(query_pairs("url").alias("p"))
    got = [r[0] for r in df.select(traffic_source(F.col("p"))).collect()]
    assert got == ["first", "fallback", "FB", "bad%2", "FB", None, None, None]
    terms = [r[0] for r in df.select(first_value(F.col("p"), "utm_term")).collect()]
    assert terms[6] == "a b+c"
    kept = [r[0] for r in df.select(encoded_tracking(F.col("p"))).collect()]
    assert kept[3] == "utm_source=bad%252" and kept[6] == "utm_term=a+b%2Bc"


def test_hmac_matches_python(spark):
    # made-up key and values for the test
    key = b"test-key-made-up"
    values = ["Alice", "王小明", "a" * 200]
    got = [r[0] for r in one_col(spark, values).select(hmac_sha256_hex(F.col("x"), key)).collect()]
    assert got == [hmac.new(key, v.encode(), hashlib.sha256).hexdigest() for v in values]
    long_key = b"k" * 100
    assert one_col(spark, ["v"]).select(hmac_sha256_hex(F.col("x"), long_key)).first()[0] == hmac.new(long_key, b"v", hashlib.sha256).hexdigest()


SETTINGS_ROWS = {
    0: '["100000000001", 100000000002, "100000000001", "12"]',
    1: '[{"id":"200000000001","variant":"C版"},{"id":"200000000002"}]',
    2: '[{"pixel_id":300000000001,"landing_variant":"h版"},{"pixelId":"300000000002","version":"C"},"300000000003"]',
    3: '[{"id":"400000000001","enabled":false},{"id":"400000000002","enabled":"false"}]',
    4: '[{"id":"500000000001","platform":"TikTok Ads"},{"id":"500000000002","type":"FB"}]',
    5: '[{"id":"bad","variant":"C"},"600000000001"]',
    6: '[null, {"id":"","pixel_id":" 700000000001 "}]',
    7: "[]",
    8: None,
    9: '{"id":"800000000001"}',
    10: '[" 975259022535926 ", "959642416816896x", 1e15, true, {"id":0,"pixel_id":"946360983151900"}]',
    11: '[{"id":"1","variant":"H"},',
}


def test_destination_ids_follow_the_page_rules(spark):
    # made-up settings rows covering the list shapes
    base = dict.fromkeys(SITE_SETTINGS.fieldNames())
    rows = [{**base, "settings_id": k, "pixel_ids": v, "updated_at": dt.datetime(2025, 7, 1)} for k, v in SETTINGS_ROWS.items()]
    settings = spark.createDataFrame(rows, SITE_SETTINGS)
    got = {(r["settings_id"], r["variant"], r["destination_id"], r["position"]) for r in destination_ids(settings).collect()}
    c_ids = {
        (0, "100000000001", 0), (0, "100000000002", 1), (1, "200000000001", 0), (2, "300000000002", 1), (3, "400000000002", 1),
        (4, "500000000002", 1), (6, "700000000001", 1), (10, "975259022535926", 0), (10, "1000000000000000", 2), (10, "946360983151900", 4),
    }
    h_ids = {
        (0, "100000000001", 0), (0, "100000000002", 1), (1, "200000000002", 1), (2, "300000000001", 0), (3, "400000000002", 1),
        (4, "500000000002", 1), (5, "600000000001", 1), (6, "700000000001", 1), (10, "975259022535926", 0), (10, "1000000000000000", 2),
        (10, "946360983151900", 4),
    }
    want = {(k, "C", i, p) for k, i, p in c_ids} | {(k, "H", i, p) for k, i, p in h_ids}
    assert got == want
    final = destination_default(settings).where(F.col("used_default")).select("settings_id", "variant").distinct().collect()
    assert {(r[0], r[1]) for r in final} == {(5, "C"), (7, "C"), (7, "H"), (8, "C"), (8, "H"), (9, "C"), (9, "H"), (11, "C"), (11, "H")}
