"""Laws of the writing jobs and streams: reruns write nothing twice, restarts resume, streams equal batches."""

import datetime as dt
import random
import shutil
import tempfile

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlake.plans import analytics, events, intake, numbering
from leadlake.schemas import SUBMISSIONS
from leadlake.streaming import intake as intake_streaming
from leadlake.streaming import jobs
from leadlake.streaming.aggregates import run_posts_per_hour
from leadlake.streaming.common import run_to_end
from leadlake.streaming.dedup import BUCKETS, run_submit_dedup, start_first_view, start_submit_dedup
from leadlake.streaming.intake import StreamIntakeStore, intake_stream_result, run_intake_stream, start_intake_stream
from leadlake.streaming.numbering import run_number_stream, start_number_stream
from leadlake.streaming.timed import start_timed_enrichment
from leadlake.sources import read_table
from leadlake.sources.numbering_store import NumberingStore
from leadlake.sources.tables import read_files
from tests.conftest import rows_of, table_dir


def scratch() -> str:
    return tempfile.mkdtemp(prefix="leadlake-test-")


def test_intake_rerun_returns_same_rows_and_writes_nothing(spark):
    data = table_dir("sf0.01")
    store = scratch()
    first = rows_of(intake.intake_batch(spark, data, store))
    merged = intake.IntakeStore(spark, store, read_table(spark, data, "leads")).leads.read().count()
    again = rows_of(intake.intake_batch(spark, data, store))
    assert first == again
    assert intake.IntakeStore(spark, store, read_table(spark, data, "leads")).leads.read().count() == merged
    assert intake.leads_merge(spark, data, store).count() == 0


def test_rejects_hold_no_clear_person_values(spark):
    data = table_dir("sf0.01")
    store = scratch()
    intake.intake_batch(spark, data, store)
    rejects = intake.IntakeStore(spark, store, read_table(spark, data, "leads")).rejects.read()
    assert not {"name", "phone", "age", "line_id"} & set(rejects.columns)
    assert rejects.where(F.length("name_code") != 64).count() == 0


def test_numbering_rerun_changes_nothing(spark):
    data = table_dir("sf0.01")
    store = scratch()
    first = rows_of(numbering.lead_numbering(spark, data, store))
    again = rows_of(numbering.lead_numbering(spark, data, store))
    assert first == again
    numbers = [r[1] for r in first if r[1] is not None]
    assert len(numbers) == len(set(numbers))


def test_numbers_are_gap_free_and_stored_ones_kept(spark):
    data = table_dir("sf0.01")
    out = numbering.assign_number(spark, data)
    counter = numbering.advance_counter(spark, data).first()
    fresh = out.where("found").join(
        read_table(spark, data, "leads").where(F.col("client_copy_number").isNotNull()).select(F.col("id").alias("lead_id")), "lead_id", "left_anti"
    ).select("client_copy_number").distinct().collect()
    got = sorted(r[0] for r in fresh)
    base = max(counter["counter_before"] or 1, 1)
    assert got == list(range(base, base + counter["new_numbers"]))


def test_outbox_rerun_writes_nothing(spark):
    data = table_dir("sf0.01")
    out = scratch()
    first = events.event_outbox(spark, data, out).count()
    assert events.event_outbox(spark, data, out, batch_id="again").count() == 0
    assert first > 0


def _split(src_dir: str, name: str, parts: int, dst: str) -> list:
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    n = table.num_rows
    paths = []
    for i in range(parts):
        path = f"{dst}/{name}-{i:03d}.parquet"
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), path)
        paths.append(path)
    return paths


def test_intake_stream_restart_equals_batch(spark):
    data = table_dir("sf0.01")
    feed = scratch()
    staged = scratch()
    _split(data, "submissions", 3, staged)
    store = scratch()
    leads = read_table(spark, data, "leads")
    shutil.copy(f"{staged}/submissions-000.parquet", feed)
    run_intake_stream(spark, feed, leads, store, max_files_per_trigger=1)
    for name in ("submissions-001.parquet", "submissions-002.parquet"):
        shutil.copy(f"{staged}/{name}", feed)
    result = run_intake_stream(spark, feed, leads, store, max_files_per_trigger=1)
    assert rows_of(intake_stream_result(result)) == rows_of(intake.intake_decisions(spark, data))


def test_number_stream_hands_out_one_run_of_numbers(spark):
    """Over several batches and a restart; leads are read when the stream begins and never again."""
    data, feed, path = table_dir("sf0.01"), scratch(), scratch()
    leads = read_table(spark, data, "leads")
    parts = _split(data, "number_requests", 4, scratch())
    for part in parts[:2]:
        shutil.copy(part, feed)
    run_number_stream(spark, feed, NumberingStore(spark, path, leads, 5000), max_files_per_trigger=1)
    for part in parts[2:]:
        shutil.copy(part, feed)
    gone = leads.withColumn("client_copy_group", F.raise_error(F.lit("leads were read again")).cast("string"))
    out = run_number_stream(spark, feed, NumberingStore(spark, path, gone, 5000), max_files_per_trigger=1)
    assert out.count() == read_table(spark, data, "number_requests").count()
    assert rows_of(out.select("request_id", "found")) == rows_of(numbering.assign_number(spark, data).select("request_id", "found"))
    stored = {r.id: r.client_copy_number for r in leads.collect()}
    numbers = {}
    for r in out.where("found").collect():
        assert numbers.setdefault(r.lead_id, r.client_copy_number) == r.client_copy_number == (stored[r.lead_id] or r.client_copy_number)
    new = sorted(n for lead, n in numbers.items() if stored[lead] is None)
    assert new == list(range(5000, 5000 + len(new))) and new


def test_stream_aggregates_equal_batch(spark):
    data = table_dir("sf0.01")
    from leadlake.plans import attribution

    assert rows_of(jobs.latest_choice_stream(spark, data)) == rows_of(attribution.latest_choice(spark, data))
    assert rows_of(jobs.click_mark_stream(spark, data)) == rows_of(events.click_mark(spark, data))


def test_first_view_stream_with_long_delay_equals_batch(spark):
    data = table_dir("sf0.01")
    got = jobs.first_view_stream(spark, data, delay_minutes=60 * 24 * 400)
    assert rows_of(got) == rows_of(events.first_view(spark, data))


def test_submit_dedup_keeps_every_lead_and_spaces_rows(spark):
    data = table_dir("sf0.01")
    got = jobs.submit_dedup_stream(spark, data)
    assert got.select("lead_id").distinct().count() == read_table(spark, data, "submissions").select("lead_id").distinct().count()
    long = jobs.submit_dedup_stream(spark, data, delay_minutes=60 * 24 * 400)
    assert long.count() == long.select("lead_id").distinct().count()


def test_approximate_reports_within_bounds(spark):
    data = table_dir("sf0.01")
    con = duckdb.connect()
    con.sql(f"CREATE VIEW page_views AS SELECT * FROM read_parquet('{data}/page_views.parquet')")
    approx = {(r["week"], r["source"]): (r["sessions"], r["loads"]) for r in analytics.approx_sessions_by_source(spark, data).collect()}
    exact_loads = analytics.approx_sessions_by_source(spark, data).agg(F.sum("loads")).first()[0]
    assert exact_loads == read_table(spark, data, "page_views").count()
    exact = (
        read_table(spark, data, "page_views")
        .select(F.to_date(F.date_trunc("week", "loaded_at")).alias("week"), "session_id", "url")
    )
    from leadlake.functions.urls import query_pairs, traffic_source

    exact = exact.withColumn("source", traffic_source(query_pairs("url"))).groupBy("week", "source").agg(F.countDistinct("session_id").alias("n"))
    for r in exact.collect():
        est = approx[(r["week"], r["source"])][0]
        assert abs(est - r["n"]) <= 0.05 * r["n"]
    delays = analytics.approx_lookup_delay(spark, data).collect()
    assert len(delays) > 0 and all(r["p50_ms"] <= r["p90_ms"] <= r["p99_ms"] for r in delays)


def test_duplicate_groups_on_made_up_posts(spark):
    # made-up H posts sharing phones and handles
    base = dict.fromkeys(SUBMISSIONS.fieldNames())
    rows = [
        {**base, "lead_id": "a", "phone": "0912-345-678", "line_id": "x1"},
        {**base, "lead_id": "b", "phone": "0912345678", "line_id": "@Y2"},
        {**base, "lead_id": "c", "phone": "123", "line_id": " y2 "},
        {**base, "lead_id": "d", "phone": "555", "line_id": "@"},
        {**base, "lead_id": "e", "phone": "", "line_id": "z"},
    ]
    rows = [{**r, "received_at": dt.datetime(2026, 1, 1), "form_variant": "H"} for r in rows]
    feed = scratch()
    spark.createDataFrame(rows, SUBMISSIONS).write.parquet(f"{feed}/submissions.parquet")
    got = {r["lead_id"]: (r["group_id"], r["group_size"]) for r in analytics.duplicate_applicant_groups(spark, feed).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3)}


def test_dedup_of_a_dominant_lead_over_several_batches(spark):
    """Made-up posts, nine of ten of one lead, in four files by time: kept ones are more than the delay apart."""
    rng, start = random.Random(3), dt.datetime(2026, 1, 1)
    times = sorted(start + dt.timedelta(seconds=rng.randrange(40_000)) for _ in range(2000))
    posts = [("hot" if rng.random() < 0.9 else f"lead-{rng.randrange(20)}", t, None if i % 3 else (1 << 60) + i) for i, t in enumerate(times)]
    feed = scratch()
    for part in range(4):
        rows = [dict.fromkeys(SUBMISSIONS.names) | {"lead_id": lead, "received_at": t, "view_id": v} for lead, t, v in posts[part * 500 : (part + 1) * 500]]
        pq.write_table(spark.createDataFrame(rows, SUBMISSIONS).toArrow(), f"{feed}/submissions-{part}.parquet")
    last, want = {}, []
    for lead, t, v in sorted(posts, key=lambda p: (p[1], p[2] is None, p[2] or 0)):
        if lead not in last or t - last[lead] > dt.timedelta(minutes=10):
            last[lead] = t
            want.append((lead, t, v))
    got = run_submit_dedup(spark, feed, scratch(), max_files_per_trigger=1)
    assert rows_of(got.select("lead_id", "received_at", "view_id")) == sorted(want, key=repr)


def test_first_views_are_the_chain_of_each_pair(spark):
    """At the default delay, where one scripted session has a tenth of all loads."""
    data = table_dir("sf0.01")
    loads = read_table(spark, data, "page_views")
    form = F.when(F.col("page") == "h", "H").otherwise("C")
    rows = events.with_destinations(loads, form, read_table(spark, data, "site_settings"))
    want, last = [], {}
    for r in sorted(rows.select("loaded_at", "view_id", "session_id", "destination_id").collect()):
        pair = r.session_id, r.destination_id
        if pair not in last or r.loaded_at - last[pair] > dt.timedelta(hours=1):
            last[pair] = r.loaded_at
            want.append((*pair, r.view_id, r.loaded_at))
    assert rows_of(jobs.first_view_stream(spark, data)) == sorted(want, key=repr)


def test_posts_per_hour_equal_batch_once_time_has_passed(spark, tmp_path):
    """A made-up post far later arrives after a restart and closes all windows."""
    data, later, out = table_dir("sf0.01"), str(tmp_path / "later"), str(tmp_path / "out")
    run_posts_per_hour(spark, [data, later], out)
    post = tuple({"lead_id": "x", "received_at": dt.datetime(2100, 1, 1), "site_id": -1, "form_variant": "C"}.get(c) for c in SUBMISSIONS.names)
    spark.createDataFrame([post], SUBMISSIONS).write.parquet(f"{later}/submissions.parquet")
    got = run_posts_per_hour(spark, [data, later], out).where("site_id <> -1")
    hour = F.date_trunc("hour", "received_at").cast("timestamp_ntz").alias("window_start")
    want = read_table(spark, data, "submissions").groupBy(hour, "site_id", "form_variant").agg(F.count("*"), F.countDistinct("lead_id"))
    assert rows_of(got) == rows_of(want)


def state_operators(query) -> list:
    """What keeps the state of a stream, with its figures, from each of its micro-batches."""
    run_to_end(query)
    return [op for progress in query.recentProgress for op in progress["stateOperators"]]


def made_up_posts(spark, leads: int) -> str:
    """A folder of made-up H posts, two of each lead id a second apart."""
    feed, start = scratch(), dt.datetime(2026, 1, 1)
    base = dict.fromkeys(SUBMISSIONS.names) | {"form_variant": "H", "site_id": 1, "name": "n", "phone": "1", "age": "1", "line_id": "x", "q2_bank_status": "no"}
    rows = [base | {"lead_id": f"lead-{i}", "received_at": start + dt.timedelta(seconds=s), "view_id": i} for i in range(leads) for s in (0, 1)]
    spark.createDataFrame(rows, SUBMISSIONS).write.parquet(f"{feed}/submissions.parquet")
    return feed


def test_outbox_stream_keeps_its_state_without_python(spark):
    data = table_dir("sf0.01")
    store = StreamIntakeStore(spark, scratch(), read_table(spark, data, "leads"))
    kept = state_operators(start_intake_stream(spark, data, store, read_table(spark, data, "site_settings")))
    assert {op["operatorName"] for op in kept} == {"stateStoreSave"}
    assert rows_of(store.outbox.read()) == rows_of(events.event_outbox(spark, data))


def test_intake_stream_counts_posts_of_leads_decided_before(spark):
    """Each lead is decided by the first delivery that has it, though a later one brings an earlier post."""
    feed, out = made_up_posts(spark, 3), scratch()
    leads = read_table(spark, table_dir("sf0.001"), "leads")
    store = StreamIntakeStore(spark, out, leads)
    assert {op["operatorName"] for op in state_operators(start_intake_stream(spark, feed, store))} == {"stateStoreSave"}
    late = dict.fromkeys(SUBMISSIONS.names) | {"form_variant": "C", "site_id": 1, "received_at": dt.datetime(2025, 1, 1)}
    spark.createDataFrame([late | {"lead_id": "lead-1"}, late | {"lead_id": "new"}], SUBMISSIONS).write.parquet(f"{feed}/submissions-2.parquet")
    got = intake_stream_result(run_intake_stream(spark, feed, leads, out))
    assert rows_of(got.select("lead_id", "form_variant", "n_rows")) == [("lead-0", "H", 2), ("lead-1", "H", 3), ("lead-2", "H", 2), ("new", "C", 1)]


def test_first_view_stream_handles_many_pairs_in_one_call(spark):
    loads = [(i, i, 1, "h", dt.datetime(2026, 1, 1)) for i in range(2 * BUCKETS)]
    feed = scratch()
    spark.createDataFrame(loads, "view_id long, session_id long, site_id int, page string, loaded_at timestamp_ntz").write.parquet(f"{feed}/page_views.parquet")
    settings, out = read_table(spark, table_dir("sf0.001"), "site_settings"), scratch()
    kept = state_operators(start_first_view(spark, feed, settings, out))
    assert 0 < max(op["numRowsTotal"] for op in kept) <= BUCKETS
    assert spark.read.parquet(f"{out}/rows").select("session_id").distinct().count() == len(loads)


def test_submit_dedup_handles_many_leads_in_one_call(spark):
    feed, out = made_up_posts(spark, 2 * BUCKETS), scratch()
    kept = state_operators(start_submit_dedup(spark, feed, out))
    assert 0 < max(op["numRowsTotal"] for op in kept) <= BUCKETS
    got = spark.read.parquet(f"{out}/rows")
    assert got.count() == got.select("lead_id").distinct().count() == 2 * BUCKETS
    assert got.select("received_at").distinct().count() == 1


def test_number_stream_keeps_its_state_without_python(spark):
    data = table_dir("sf0.01")
    store = NumberingStore(spark, scratch(), read_table(spark, data, "leads"), 7)
    assert {op["operatorName"] for op in state_operators(start_number_stream(spark, data, store))} == {"stateStoreSave"}
    want = ["request_id", "found", "client_copy_number", "next_number"]
    now = numbering.batch_time(read_table(spark, data, "number_requests"))
    requests, leads = read_table(spark, data, "number_requests"), read_table(spark, data, "leads")
    assert rows_of(store.results.read().select(*want)) == rows_of(numbering.assigned_numbers(requests, leads, 7, now).select(*want))


def test_submit_dedup_forgets_a_lead_once_no_post_can_repeat_it(spark):
    """Made-up posts: the state of old ones takes no micro-batch of its own, and one that comes too late to tell is dropped."""
    feed, out, start = scratch(), scratch(), dt.datetime(2026, 1, 1)
    post = dict.fromkeys(SUBMISSIONS.names) | {"lead_id": "a"}
    times = [start, start, start + dt.timedelta(minutes=10), start + dt.timedelta(days=2)]
    spark.createDataFrame([post | {"received_at": t, "view_id": -i or None} for i, t in enumerate(times)], SUBMISSIONS).write.parquet(f"{feed}/submissions.parquet")
    assert len(state_operators(start_submit_dedup(spark, feed, out))) == 1
    late = [start + dt.timedelta(minutes=5), start + dt.timedelta(days=2, minutes=10), start + dt.timedelta(days=2, minutes=11)]
    spark.createDataFrame([post | {"received_at": t, "view_id": 9} for t in late], SUBMISSIONS).write.parquet(f"{feed}/submissions-[2] b.parquet")
    got = run_submit_dedup(spark, feed, out)
    assert rows_of(got.select("received_at", "view_id")) == rows_of(spark.createDataFrame([(start, -1), (times[3], -3), (late[2], 9)], ["received_at", "view_id"]))


def test_intake_stream_groups_only_posts_of_repeated_or_stored_ids(spark):
    feed = made_up_posts(spark, 2)
    leads = read_table(spark, table_dir("sf0.001"), "leads")
    post = dict.fromkeys(SUBMISSIONS.names) | {"form_variant": "C", "site_id": 1, "received_at": dt.datetime(2026, 1, 1)}
    stored = leads.first().id
    spark.createDataFrame([post | {"lead_id": "alone"}, post | {"lead_id": stored}], SUBMISSIONS).write.parquet(f"{feed}/submissions-2.parquet")
    store = run_intake_stream(spark, feed, leads, scratch())
    assert {r.lead_id for r in store.special.read().where("file_path is null").collect()} == {"lead-0", "lead-1", stored}
    got = intake_stream_result(store).select("lead_id", "already_stored", "n_rows")
    assert rows_of(got) == sorted([("lead-0", False, 2), ("lead-1", False, 2), ("alone", False, 1), (stored, True, 1)], key=repr)


def test_intake_stream_reads_the_posts_once(spark, monkeypatch):
    """Made-up posts, some of repeated, stored and missing lead ids."""
    feed, leads, read = made_up_posts(spark, 3), read_table(spark, table_dir("sf0.001"), "leads"), spark.sparkContext.accumulator(0)
    post = dict.fromkeys(SUBMISSIONS.names) | {"form_variant": "C", "site_id": 1, "received_at": dt.datetime(2026, 1, 1)}
    ids = ["alone", leads.first().id, None, None]
    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in SUBMISSIONS])
    spark.createDataFrame([post | {"lead_id": i} for i in ids], nullable).write.parquet(f"{feed}/submissions-2.parquet")

    def counted(batches):
        for rows in batches:
            read.add(rows.num_rows)
            yield rows

    monkeypatch.setattr(intake_streaming, "read_files", lambda *files: read_files(*files).mapInArrow(counted, nullable))
    got = intake_stream_result(run_intake_stream(spark, feed, leads, scratch())).select("lead_id", "already_stored", "n_rows")
    want = [(f"lead-{i}", False, 2) for i in range(3)] + [("alone", False, 1), (ids[1], True, 1), (None, False, 2)]
    assert rows_of(got) == sorted(want, key=repr)
    assert read.value == 10


def test_timed_stream_keeps_one_version_of_its_state_in_memory(spark):
    kept = state_operators(start_timed_enrichment(spark, table_dir("sf0.01"), scratch()))
    used = [op["memoryUsedBytes"] for op in kept if op["operatorName"] == "symmetricHashJoin"]
    assert len(used) == 2 and used[1] < used[0] / 2
