"""Laws of the stores: grown inputs lose nothing, lost runs can be retried, one writer hands out numbers, and no clear
person value or key is written or shown."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadlake.functions import crypto
from leadlake.plans import attribution, daily, events, intake, numbering, retention, settings
from leadlake.sources import numbering_store, read_table, replace_table, version_paths
from leadlake.sources.store import FolderTable
from leadlake.streaming.intake import run_intake_stream
from leadlake.streaming.timed import run_timed_enrichment
from tests.conftest import rows_of, table_dir


@pytest.fixture
def data():
    return table_dir("sf0.001")


def copied_tables(data, to, **changed):
    """The tables in a new folder, those given by name replaced."""
    os.makedirs(to)
    for name in os.listdir(data):
        if name.removesuffix(".parquet") not in changed:
            os.symlink(os.path.join(data, name), os.path.join(to, name))
    for name, rows in changed.items():
        rows.write.parquet(f"{to}/{name}.parquet")
    return str(to)


def half_of(spark, data, name, key):
    return read_table(spark, data, name).where(F.pmod(F.xxhash64(key), F.lit(2)) == 0)


def test_grown_tables_store_all_new_rows(spark, data, tmp_path):
    before = copied_tables(data, tmp_path / "before", submissions=half_of(spark, data, "submissions", "lead_id"), number_requests=half_of(spark, data, "number_requests", "lead_id"))
    for job, column in ((intake.leads_merge, "id"), (intake.lead_record_append, "id"), (events.event_outbox, "event_id")):
        store, once = str(tmp_path / job.__name__), job(spark, data, str(tmp_path / f"{job.__name__}-once"))
        parts = [job(spark, d, store).select(column) for d in (before, data)]
        assert all(p.count() for p in parts)
        assert rows_of(parts[0].unionByName(parts[1])) == rows_of(once.select(column))
    store = str(tmp_path / "numbers")
    numbers = [numbering.lead_numbering(spark, d, store).where("client_copy_number is not null").select("id", "client_copy_number") for d in (before, data)]
    both = numbers[0].unionByName(numbers[1]).where("client_copy_number >= 0")
    assert both.select("client_copy_number").distinct().count() == both.count() == both.select("id").distinct().count()


@pytest.mark.parametrize("lost", ["lead_changes", "rejects", "results", "counter"])
def test_lost_numbering_run_is_replaced_by_its_retry(spark, data, tmp_path, monkeypatch, lost):
    base = (read_table(spark, data, "leads"), 5000)
    all_requests, some = read_table(spark, data, "number_requests"), half_of(spark, data, "number_requests", "lead_id")
    clean = numbering.NumberingStore(spark, str(tmp_path / "clean"), *base)
    want = rows_of(numbering.apply_numbering_batch(clean, all_requests, "run 1"))
    store, write = numbering.NumberingStore(spark, str(tmp_path / "lost"), *base), FolderTable.write_batch

    def failing(self, df, batch_id, replace=False):
        if self.path.endswith(lost):
            raise OSError("made-up loss of the job")
        return write(self, df, batch_id, replace)

    monkeypatch.setattr(FolderTable, "write_batch", failing)
    with pytest.raises(OSError):
        numbering.apply_numbering_batch(store, some, "run 1")
    monkeypatch.setattr(FolderTable, "write_batch", write)
    with pytest.raises(RuntimeError, match="handing out"):
        numbering.apply_numbering_batch(store, all_requests, "run 2")
    assert rows_of(numbering.apply_numbering_batch(store, all_requests, "run 1")) == want
    assert numbering.apply_numbering_batch(store, all_requests, "run 2").count() == 0
    assert store.current_counter() == clean.current_counter()


def clear_values(spark, data):
    posts = read_table(spark, data, "submissions")
    values = {v for r in posts.select("name", "phone", "line_id").collect() for v in r if v and len(v.strip()) > 5}
    assert len(values) > 100
    return values


def written_values(spark, folder):
    """Every string in the Parquet files below a folder."""
    files = [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    found = set()
    for path in files:
        df = spark.read.parquet(path)
        for column, kind in df.dtypes:
            if kind == "string":
                found |= {r[0] for r in df.select(column).distinct().collect()}
    assert found
    return found


def test_no_clear_person_value_is_written(spark, data, tmp_path, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame

    seen, checkpoint = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda self, eager=True: seen.append(self.columns) or checkpoint(self, eager))
    intake.intake_batch(spark, data, str(tmp_path / "batch"))
    os.makedirs(tmp_path / "feed")
    shutil.copy(f"{data}/submissions.parquet", tmp_path / "feed")
    run_intake_stream(spark, str(tmp_path / "feed"), read_table(spark, data, "leads"), str(tmp_path / "stream"))
    assert seen and not {c for columns in seen for c in columns} & set(intake.PERSON_FIELDS)
    assert not clear_values(spark, data) & (written_values(spark, tmp_path / "batch") | written_values(spark, tmp_path / "stream"))


def test_key_is_hidden_and_required(spark, data, tmp_path, capsys):
    key = spark.conf.get(crypto.KEY_CONF)
    intake.pseudonymise_person_fields(spark, data).explain(True)
    shown = capsys.readouterr().out
    assert "sha2" in shown and not any(pad.hex().lower() in shown.lower() for pad in crypto._pads(key.encode()))
    spark.conf.unset(crypto.KEY_CONF)
    try:
        with pytest.raises(RuntimeError, match=crypto.KEY_CONF):
            intake.intake_batch(spark, data, str(tmp_path / "store"))
    finally:
        spark.conf.set(crypto.KEY_CONF, key)


def test_timed_stream_loses_no_load_when_sources_arrive_unevenly(spark, data, tmp_path):
    """Page loads come in four files, answers in two, with a restart in between."""
    feed = tmp_path / "feed"
    os.makedirs(feed)

    def deliver(name, time, part, parts):
        rows = read_table(spark, data, name).orderBy(time).toPandas()
        own = rows.iloc[part * len(rows) // parts : (part + 1) * len(rows) // parts]
        pq.write_table(pa.Table.from_pandas(own, pq.read_schema(f"{data}/{name}.parquet"), preserve_index=False), feed / f"{name}-{part}.parquet")

    for half in (0, 1):
        deliver("lookup_answers", "answered_at", half, 2)
        deliver("page_views", "loaded_at", 2 * half, 4)
        deliver("page_views", "loaded_at", 2 * half + 1, 4)
        out = run_timed_enrichment(spark, str(feed), str(tmp_path / "out"), max_files_per_trigger=1)
    got, want = rows_of(out), rows_of(attribution.timed_enrichment(spark, data).select(*out.columns))
    assert len(got) == len(set(got)) and set(got) <= set(want)
    assert len(want) - len(got) <= 3  # the last loads wait until event time has passed their bound


def test_target_columns_come_from_the_stored_files(spark, data, tmp_path):
    leads = spark.read.parquet(f"{data}/leads.parquet").drop("business_type").withColumn("traffic_source", F.lit("x"))
    actions = {(r.form_variant, r.column_name): r.action for r in intake.align_to_target(spark, copied_tables(data, tmp_path / "t", leads=leads)).collect()}
    assert actions["H", "traffic_source"] == "keep" and actions["H", "business_type"] == "drop"


def test_settings_jobs_replace_the_table_they_read(spark, data, tmp_path):
    old = spark.read.parquet(f"{data}/site_settings.parquet").drop("h_line_url", "client_copy_next_number_h")
    own = copied_tables(data, tmp_path / "t", site_settings=old)
    widened = rows_of(settings.add_columns_with_default(spark, own, own))
    assert {(r[1], r[2]) for r in widened} == {(None, 1)} and len(widened) == old.count()
    assert rows_of(read_table(spark, own, "site_settings").select("settings_id", "h_line_url", "client_copy_next_number_h")) == widened
    filled = rows_of(settings.settings_backfill(spark, own, own))
    assert filled != widened and rows_of(settings.settings_backfill(spark, own, own)) == filled
    assert rows_of(settings.add_columns_with_default(spark, own, own)) == filled
    assert len(version_paths(spark, own, "site_settings")) == 5


def test_a_lost_job_leaves_the_old_version_in_use(spark, data, tmp_path):
    own = copied_tables(data, tmp_path / "t")
    before = rows_of(read_table(spark, own, "site_settings"))
    with pytest.raises(Exception, match="lost"):
        replace_table(spark, own, "site_settings", read_table(spark, own, "site_settings").withColumn("line_id", F.raise_error(F.lit("lost"))))
    assert rows_of(read_table(spark, own, "site_settings")) == before
    replace_table(spark, own, "site_settings", read_table(spark, own, "site_settings").limit(1))
    assert read_table(spark, own, "site_settings").count() == 1


def test_clicks_reach_the_rows_of_fresh_leads(spark, data):
    clicked = events.mark_line_clicked_rpc(spark, data).where("line_clicked")
    fresh = intake.intake_decisions(spark, data).where("accepted and not already_stored").select(F.col("lead_id").alias("id"))
    want = read_table(spark, data, "chat_clicks").select(F.col("lead_id").alias("id")).distinct().join(fresh, "id", "left_semi")
    assert want.count() > 0
    assert rows_of(clicked.join(fresh, "id", "left_semi").select("id")) == rows_of(want)


def test_records_are_appended_in_the_columns_of_an_older_table(spark, data, tmp_path):
    old = spark.read.parquet(f"{data}/lead_records.parquet")
    added = intake.lead_record_append_target(spark, data, str(tmp_path / "store"))
    accepted = intake.intake_decisions(spark, data).where("accepted and not already_stored").select(F.col("lead_id").alias("id"))
    assert added.columns == old.columns
    assert added.count() and rows_of(added.select("id")) == rows_of(accepted.join(old, "id", "left_anti"))
    plain = intake.payload_project(spark, data).select("id", "q3_amount_needed", "source_url", "city", "user_agent")
    assert rows_of(added.select(*plain.columns)) == rows_of(plain.join(added.select("id"), "id", "left_semi"))
    assert not clear_values(spark, data) & written_values(spark, tmp_path / "store")
    assert intake.lead_record_append_target(spark, data, str(tmp_path / "store"), "another run").count() == 0
    with pytest.raises(ValueError, match="q2_bank_status"):
        intake.lead_record_append_target(spark, copied_tables(data, tmp_path / "t", lead_records=old.drop("q2_bank_status")), str(tmp_path / "new"))
    assert not os.path.exists(tmp_path / "new")


def test_days_loaded_in_parts_equal_one_load(spark, data, tmp_path, monkeypatch):
    early = copied_tables(data, tmp_path / "early", submissions=read_table(spark, data, "submissions").where("received_at < '2026-02-10'"))
    want, store, write = rows_of(daily.intake_by_day(spark, data)), str(tmp_path / "store"), FolderTable.write_batch
    first = rows_of(daily.intake_by_day(spark, early, store))
    assert first == [r for r in want if str(r[0]) < "2026-02-10"] and first

    def failing(self, df, batch_id, replace=False):
        if self.path.endswith("days"):
            raise OSError("made-up loss of the job")
        return write(self, df, batch_id, replace)

    monkeypatch.setattr(FolderTable, "write_batch", failing)
    with pytest.raises(OSError):
        daily.intake_by_day(spark, data, store)
    monkeypatch.setattr(FolderTable, "write_batch", write)
    assert rows_of(daily.intake_by_day(spark, data, store)) == want == rows_of(daily.intake_by_day(spark, data, store))
    leads = read_table(spark, data, "leads")
    stored = daily.DailyStore(spark, store, leads).stored_leads()
    assert rows_of(stored) == rows_of(leads.unionByName(intake.leads_merge(spark, data)))
    assert not clear_values(spark, data) & written_values(spark, store)


def test_refreshed_leads_keep_numbers_when_tables_grow(spark, data, tmp_path):
    names = {"submissions": "lead_id", "number_requests": "lead_id", "chat_clicks": "lead_id"}
    before = copied_tables(data, tmp_path / "before", **{n: half_of(spark, data, n, k) for n, k in names.items()})
    store = str(tmp_path / "store")
    first, both = daily.leads_refresh(spark, before, store), daily.leads_refresh(spark, data, store)
    assert rows_of(daily.leads_refresh(spark, data, store)) == rows_of(both)
    unnumbered = [c for c in both.columns if not c.startswith("client_copy_") and c != "updated_at"]
    assert rows_of(both.select(*unnumbered)) == rows_of(daily.leads_refresh(spark, data).select(*unnumbered))
    kept = first.where("client_copy_number is not null").select("id", "client_copy_number")
    assert kept.count() and rows_of(kept.join(both, ["id", "client_copy_number"], "left_anti")) == []
    fresh = both.join(read_table(spark, data, "leads").where("client_copy_number is not null"), "id", "left_anti").where("client_copy_number is not null")
    counter = numbering.stored_counter(read_table(spark, data, "site_settings"))
    assert sorted(r[0] for r in fresh.select("client_copy_number").collect()) == list(range(counter, counter + fresh.count()))


def test_purged_values_stay_away(spark, data, tmp_path):
    own = copied_tables(data, tmp_path / "t")
    before, answers = read_table(spark, own, "submissions"), read_table(spark, own, "lookup_answers").where("ip_address is not null")
    purged = rows_of(retention.purge_old_person_data(spark, own, own))
    assert rows_of(read_table(spark, own, "submissions")) == purged != rows_of(before)
    assert rows_of(retention.purge_old_person_data(spark, own, own)) == purged
    named = read_table(spark, own, "submissions").where("name is not null").count()
    assert 0 < retention.purge_old_person_data(spark, own, own, retention_days=1).where("name is not null").count() < named
    assert rows_of(retention.purge_old_person_data(spark, own, own)) != purged  # a longer time brings nothing back
    cut_off = before.agg(F.expr("max(received_at) - interval 1 days")).first()[0]
    left = read_table(spark, own, "lookup_answers").where("ip_address is not null")
    assert rows_of(left) == rows_of(answers.where(F.col("answered_at") >= F.lit(cut_off).cast("timestamp_ntz")))


def test_numbering_reads_a_snapshot_and_few_batches(spark, data, tmp_path, monkeypatch):
    monkeypatch.setattr(numbering_store, "SNAPSHOT_EVERY", 2)
    leads, requests = read_table(spark, data, "leads"), read_table(spark, data, "number_requests")
    store, read, seen = numbering.NumberingStore(spark, str(tmp_path), leads, 5000), FolderTable.read, []
    monkeypatch.setattr(FolderTable, "read", lambda self, batches=None, exclude=None: seen.append((self.path, batches)) or read(self, batches, exclude))
    for part in range(6):
        seen.clear()
        numbering.apply_numbering_batch(store, requests.where(F.pmod("request_id", F.lit(6)) == part), f"part {part}")
        assert all(batches is not None and len(batches) <= 2 for _, batches in seen)
    now = store.current_leads().where("client_copy_number >= 5000")
    assert now.count() == store.current_counter() - 5000 > 0 == now.groupBy("client_copy_number").count().where("count > 1").count()
    wanted = requests.select(F.col("lead_id").alias("id")).distinct().join(leads.where("upper(landing_variant) = 'H' and client_copy_number is null"), "id")
    assert rows_of(now.select("id")) == rows_of(wanted.select("id"))
