"""Each job against an independent DuckDB statement of its result, on the clean and dirty tables."""

import pytest

from leadlake.plans import analytics, attribution, daily, events, intake, numbering, posts, retention, settings
from tests.conftest import duck_for, duck_rows, rows_of, table_dir

CASES = {
    "validate_c": (posts.validate_c, posts.VALIDATE_C_SQL),
    "validate_h": (posts.validate_h, posts.VALIDATE_H_SQL),
    "flag_tristate": (posts.flag_tristate, posts.FLAG_TRISTATE_SQL),
    "amount_domain": (posts.amount_domain, posts.AMOUNT_DOMAIN_SQL),
    "clean_fields": (posts.clean_fields, posts.CLEAN_FIELDS_SQL),
    "qualification_state": (posts.qualification_state, posts.QUALIFICATION_STATE_SQL),
    "device_class": (posts.device_class_of_posts, posts.DEVICE_CLASS_SQL),
    "browser_class": (posts.browser_class_of_posts, posts.BROWSER_CLASS_SQL),
    "reject_report": (posts.reject_report, posts.REJECT_REPORT_SQL),
    "reject_counts_by_field": (posts.reject_counts_by_field, posts.REJECT_COUNTS_BY_FIELD_SQL),
    "tracking_params": (attribution.tracking_params, attribution.TRACKING_PARAMS_SQL),
    "traffic_source": (attribution.traffic_source_of_posts, attribution.TRAFFIC_SOURCE_SQL),
    "back_url": (attribution.back_url, attribution.BACK_URL_SQL),
    "forward_url": (attribution.forward_url, attribution.FORWARD_URL_SQL),
    "amount_restore": (attribution.amount_restore, attribution.AMOUNT_RESTORE_SQL),
    "amount_precedence": (attribution.amount_precedence, attribution.AMOUNT_PRECEDENCE_SQL),
    "latest_choice": (attribution.latest_choice, attribution.LATEST_CHOICE_SQL),
    "timed_enrichment": (attribution.timed_enrichment, attribution.TIMED_ENRICHMENT_SQL),
    "client_metadata": (attribution.client_metadata, attribution.CLIENT_METADATA_SQL),
    "click_mark": (events.click_mark, events.CLICK_MARK_SQL),
    "orphan_clicks": (events.orphan_clicks, events.ORPHAN_CLICKS_SQL),
    "variant_filter": (numbering.variant_filter, numbering.VARIANT_FILTER_SQL),
    "assign_number": (numbering.assign_number, numbering.ASSIGN_NUMBER_SQL),
    "advance_counter": (numbering.advance_counter, numbering.ADVANCE_COUNTER_SQL),
    "numbering_audit": (numbering.numbering_audit, numbering.NUMBERING_AUDIT_SQL),
    "settings_read": (settings.settings_read, settings.SETTINGS_READ_SQL),
    "settings_backfill": (settings.settings_backfill, settings.SETTINGS_BACKFILL_SQL),
    "contact_link": (settings.contact_link, settings.CONTACT_LINK_SQL),
    "lookup_coverage": (analytics.lookup_coverage, analytics.LOOKUP_COVERAGE_SQL),
    "amount_mix": (analytics.amount_mix, analytics.AMOUNT_MIX_SQL),
    "device_browser_mix": (analytics.device_browser_mix, analytics.DEVICE_BROWSER_MIX_SQL),
    "session_journey": (analytics.session_journey, analytics.SESSION_JOURNEY_SQL),
    "funnel_by_source": (analytics.funnel_by_source, analytics.FUNNEL_BY_SOURCE_SQL),
    "tracking_handover": (attribution.tracking_handover, attribution.TRACKING_HANDOVER_SQL),
    "purge_old_person_data": (retention.purge_old_person_data, retention.PURGED_POSTS_SQL),
    "intake_by_day": (daily.intake_by_day, daily.INTAKE_BY_DAY_SQL),
    "leads_refresh": (daily.leads_refresh, daily.LEADS_REFRESH_SQL),
    "intake_batch": (intake.intake_batch, intake.INTAKE_DECISIONS_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, dataset, name):
    job, sql = CASES[name]
    data_dir = table_dir(dataset)
    assert rows_of(job(spark, data_dir)) == duck_rows(duck_for(data_dir), sql)
