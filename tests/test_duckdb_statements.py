"""Every named query with a DuckDB statement of its result matches it at sf0.01 and on
the small table copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from tierline.plans import quarantine, queries as Q
from tierline.plans.incremental import pending_feed_files
from tierline.plans import duckdb_sql as R
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = {
    "normalize_usa": (Q.normalize_usa, R.NORMALIZED_USA_SQL),
    "normalize_aus": (Q.normalize_aus, R.NORMALIZED_AUS_SQL),
    "normalize_ind": (Q.normalize_ind, R.NORMALIZED_IND_SQL),
    "stage_formal_feed": (Q.stage_formal_feed, R.STAGED_FORMAL_SQL),
    "stage_all_members": (Q.stage_all_members, R.STAGED_MEMBERS_SQL),
    "standardize_text": (Q.standardize_text, R.STANDARDIZE_TEXT_SQL),
    "derive_age": (Q.derive_age, R.DERIVE_AGE_SQL),
    "derive_stale": (Q.derive_stale, R.DERIVE_STALE_SQL),
    "audit_columns": (Q.audit_columns, R.AUDIT_COLUMNS_SQL),
    "stale_status_label": (Q.stale_status_label, R.STALE_STATUS_LABEL_SQL),
    "member_quality_flags": (Q.member_quality_flags, R.MEMBER_QUALITY_FLAGS_SQL),
    "split_valid_rejected": (Q.split_valid_rejected, R.SPLIT_VALID_REJECTED_SQL),
    "filter_eligible_members": (Q.filter_eligible_members, R.FILTER_ELIGIBLE_MEMBERS_SQL),
    "check_invalid_tier": (Q.check_invalid_tier, R.CHECK_INVALID_TIER_SQL),
    "check_flight_before_enrollment": (Q.check_flight_before_enrollment, R.CHECK_FLIGHT_BEFORE_ENROLLMENT_SQL),
    "check_future_dob": (Q.check_future_dob, R.CHECK_FUTURE_DOB_SQL),
    "check_missing_mandatory": (Q.check_missing_mandatory, R.CHECK_MISSING_MANDATORY_SQL),
    "check_duplicate_members": (Q.check_duplicate_members, R.CHECK_DUPLICATE_MEMBERS_SQL),
    "check_duplicates_in_batch": (Q.check_duplicates_in_batch, R.CHECK_DUPLICATES_IN_BATCH_SQL),
    "check_invalid_country": (Q.check_invalid_country, R.CHECK_INVALID_COUNTRY_SQL),
    "check_unparseable_dates": (Q.check_unparseable_dates, R.CHECK_UNPARSEABLE_DATES_SQL),
    "reject_reason_counts": (Q.reject_reason_counts, R.REJECT_REASON_COUNTS_SQL),
    "latest_record_wins": (Q.latest_record_wins, R.LATEST_RECORD_WINS_SQL),
    "latest_valid_record": (Q.latest_valid_record, R.LATEST_VALID_RECORD_SQL),
    "current_members_rank_first": (Q.current_members_rank_first, R.CURRENT_MEMBERS_RANK_FIRST_SQL),
    "upsert_current_members": (Q.upsert_current_members, R.CURRENT_DIMENSION_SQL),
    "rebuild_current_members": (Q.rebuild_current_members, R.REBUILT_DIMENSION_SQL),
    "refresh_age_and_staleness": (Q.refresh_age_and_staleness, R.REFRESHED_DIMENSION_SQL),
    "member_history": (Q.member_history, R.MEMBER_HISTORY_SQL),
    "member_country_moves": (Q.member_country_moves, R.MEMBER_COUNTRY_MOVES_SQL),
    "flatten_redemptions_outer": (Q.flatten_redemptions_outer, R.FLATTEN_REDEMPTIONS_OUTER_SQL),
    "flatten_redemptions_variant": (Q.flatten_redemptions_variant, R.FLATTEN_REDEMPTIONS_VARIANT_SQL),
    "load_redemption_fact": (Q.load_redemption_fact, R.LOAD_REDEMPTION_FACT_SQL),
    "capture_corrupt_redemption_lines": (Q.capture_corrupt_redemption_lines, R.CAPTURE_CORRUPT_REDEMPTION_LINES_SQL),
    "check_negative_miles": (Q.check_negative_miles, R.CHECK_NEGATIVE_MILES_SQL),
    "check_duplicate_txns": (Q.check_duplicate_txns, R.CHECK_DUPLICATE_TXNS_SQL),
    "check_unknown_statuses": (Q.check_unknown_statuses, R.CHECK_UNKNOWN_STATUSES_SQL),
    "check_orphan_redemptions": (Q.check_orphan_redemptions, R.CHECK_ORPHAN_REDEMPTIONS_SQL),
    "enrich_redemptions": (Q.enrich_redemptions, R.ENRICH_REDEMPTIONS_SQL),
    "quarantine_redemptions": (quarantine.quarantine_redemptions, R.QUARANTINE_REDEMPTIONS_SQL),
    "release_orphan_redemptions": (quarantine.release_orphan_redemptions, R.RELEASED_ORPHANS_SQL),
    "settle_redemptions": (quarantine.settle_redemptions, R.SETTLED_REDEMPTIONS_SQL),
    "member_identity_conflicts": (Q.member_identity_conflicts, R.MEMBER_IDENTITY_CONFLICTS_SQL),
    "missing_feed_days": (Q.missing_feed_days, R.MISSING_FEED_DAYS_SQL),
    "redemptions_at_txn_date": (Q.redemptions_at_txn_date, R.REDEMPTIONS_AT_TXN_DATE_SQL),
    "redemption_reject_counts": (Q.redemption_reject_counts, R.REDEMPTION_REJECT_COUNTS_SQL),
    "file_quality_metrics": (Q.file_quality_metrics, R.FILE_QUALITY_METRICS_SQL),
    "members_by_country": (Q.members_by_country, R.MEMBERS_BY_COUNTRY_SQL),
    "miles_by_country_tier": (Q.miles_by_country_tier, R.MILES_BY_COUNTRY_TIER_SQL),
    "stale_members_by_country": (Q.stale_members_by_country, R.STALE_MEMBERS_BY_COUNTRY_SQL),
    "member_key_skew": (Q.member_key_skew, R.MEMBER_KEY_SKEW_SQL),
    "pending_feed_files": (pending_feed_files, R.PENDING_FEED_FILES_SQL),
    "member_tier_changes": (Q.member_tier_changes, R.MEMBER_TIER_CHANGES_SQL),
    "redemptions_by_partner_month": (Q.redemptions_by_partner_month, R.REDEMPTIONS_BY_PARTNER_MONTH_SQL),
    "stale_members_report": (Q.stale_members_report, R.STALE_MEMBERS_REPORT_SQL),
}

ORDERED = {"members_by_country", "miles_by_country_tier", "member_key_skew"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, folder, con, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, folder), con, sql, ordered=name in ORDERED)
