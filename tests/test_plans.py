"""Plan shapes that matter at scale: pushdown and pruning at the scan, checked broadcasts, and no
single-partition exchange on the data paths."""

from leadlake.plans import attribution, intake, posts, settings
from leadlake.operators.posts import judged_posts
from leadlake.sources import read_table
from tests.conftest import table_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_settings_filter_is_pushed_to_the_scan(spark):
    text = plan(settings.settings_read(spark, table_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(settings_id), EqualTo(settings_id,1)]" in text


def test_url_jobs_read_only_the_columns_they_use(spark):
    text = plan(attribution.tracking_params(spark, table_dir("sf0.01")))
    assert "ReadSchema: struct<view_id:bigint,url:string>" in text


def test_settings_join_broadcasts_the_checked_config(spark):
    text = plan(settings.settings_join(spark, table_dir("sf0.01")))
    assert "BroadcastHashJoin" in text


def test_judging_posts_combines_map_side_without_single_partition(spark):
    text = plan(judged_posts(read_table(spark, table_dir("sf0.01"), "submissions")))
    assert "SinglePartition" not in text
    assert "partial_min" in text


def test_reject_summary_has_no_single_partition_exchange(spark):
    assert "SinglePartition" not in plan(posts.reject_counts_by_field(spark, table_dir("sf0.01")))
    assert "SinglePartition" not in plan(attribution.forward_url(spark, table_dir("sf0.01")))


def test_lead_records_read_and_judge_the_posts_once(spark):
    text = plan(intake.payload_project(spark, table_dir("sf0.01")))
    assert text.count("FileScan parquet") == 3
    assert text.count("partial_min(struct(received_at__isnull") == 1
