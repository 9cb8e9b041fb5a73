"""Every job with reference SQL returns the rows the SQL states, on clean and on odd data."""

from __future__ import annotations

import pytest

from sensorlake.jobs import audits, insights, maintenance, streams, zones
from tests.compare import assert_same

CASES = [
    ("customer_trusted", zones.customer_trusted, zones.CUSTOMER_TRUSTED_SQL),
    ("accelerometer_trusted", zones.accelerometer_trusted, zones.ACCELEROMETER_TRUSTED_SQL),
    ("step_trainer_trusted", zones.step_trainer_trusted, zones.STEP_TRAINER_TRUSTED_SQL),
    ("customer_curated", zones.customer_curated, zones.CUSTOMER_CURATED_SQL),
    ("step_trainer_curated", zones.step_trainer_curated, zones.STEP_TRAINER_CURATED_SQL),
    ("machine_learning_curated", zones.machine_learning_curated, zones.MACHINE_LEARNING_CURATED_SQL),
    ("machine_learning_curated_basic", zones.machine_learning_curated_basic, zones.MACHINE_LEARNING_CURATED_BASIC_SQL),
    ("zone_build_gated", zones.zone_build_gated, zones.ZONE_BUILD_GATED_SQL),
    ("customer_instants_normalised", audits.customer_instants_normalised, audits.CUSTOMER_INSTANTS_NORMALISED_SQL),
    ("email_normalisation_map", audits.email_normalisation_map, audits.EMAIL_NORMALISATION_MAP_SQL),
    ("serial_padding_audit", audits.serial_padding_audit, audits.SERIAL_PADDING_AUDIT_SQL),
    ("consent_present_customers", audits.consent_present_customers, audits.CONSENT_PRESENT_CUSTOMERS_SQL),
    ("consent_nonzero_customers", audits.consent_nonzero_customers, audits.CONSENT_NONZERO_CUSTOMERS_SQL),
    ("blank_consent_customers", audits.blank_consent_customers, audits.BLANK_CONSENT_CUSTOMERS_SQL),
    ("blank_consent_count", audits.blank_consent_count, audits.BLANK_CONSENT_COUNT_SQL),
    ("duplicate_row_audit", audits.duplicate_row_audit, audits.DUPLICATE_ROW_AUDIT_SQL),
    ("step_trainer_duplicate_audit", audits.step_trainer_duplicate_audit, audits.STEP_TRAINER_DUPLICATE_AUDIT_SQL),
    ("table_preview", audits.table_preview, audits.TABLE_PREVIEW_SQL),
    ("time_unit_audit", audits.time_unit_audit, audits.TIME_UNIT_AUDIT_SQL),
    ("late_arrival_report", audits.late_arrival_report, audits.LATE_ARRIVAL_REPORT_SQL),
    ("daily_feed_volume", audits.daily_feed_volume, audits.DAILY_FEED_VOLUME_SQL),
    ("top_users_by_readings", audits.top_users_by_readings, audits.TOP_USERS_BY_READINGS_SQL),
    ("customer_version_history", audits.customer_version_history, audits.CUSTOMER_VERSION_HISTORY_SQL),
    ("device_distance_profile", audits.device_distance_profile, audits.DEVICE_DISTANCE_PROFILE_SQL),
    ("orphan_accelerometer_readings", audits.orphan_accelerometer_readings, audits.ORPHAN_ACCELEROMETER_READINGS_SQL),
    ("orphan_step_devices", audits.orphan_step_devices, audits.ORPHAN_STEP_DEVICES_SQL),
    ("customer_latest_version", audits.customer_latest_version, audits.CUSTOMER_LATEST_VERSION_SQL),
    ("email_bucket_sizes", audits.email_bucket_sizes, audits.EMAIL_BUCKET_SIZES_SQL),
    ("customer_curated_anonymised", audits.customer_curated_anonymised, audits.CUSTOMER_CURATED_ANONYMISED_SQL),
    ("readings_with_device", audits.readings_with_device, audits.READINGS_WITH_DEVICE_SQL),
    ("distinct_curated_serials", audits.distinct_curated_serials, audits.DISTINCT_CURATED_SERIALS_SQL),
    ("consent_withdrawal_audit", audits.consent_withdrawal_audit, audits.CONSENT_WITHDRAWAL_AUDIT_SQL),
    ("zero_consent_audit", audits.zero_consent_audit, audits.ZERO_CONSENT_AUDIT_SQL),
    ("shared_serial_audit", audits.shared_serial_audit, audits.SHARED_SERIAL_AUDIT_SQL),
    ("readings_at_consent_instant", audits.readings_at_consent_instant, audits.READINGS_AT_CONSENT_INSTANT_SQL),
    ("customer_reading_summary", audits.customer_reading_summary, audits.CUSTOMER_READING_SUMMARY_SQL),
    ("device_match_summary", audits.device_match_summary, audits.DEVICE_MATCH_SUMMARY_SQL),
    ("feature_row_multiplicity", audits.feature_row_multiplicity, audits.FEATURE_ROW_MULTIPLICITY_SQL),
    ("pii_leak_check", audits.pii_leak_check, audits.PII_LEAK_CHECK_SQL),
    ("readings_consent_gated_basic", audits.readings_consent_gated_basic, audits.READINGS_CONSENT_GATED_BASIC_SQL),
    ("readings_of_trusted_customers", audits.readings_of_trusted_customers, audits.READINGS_OF_TRUSTED_CUSTOMERS_SQL),
    ("customers_with_readings_basic", audits.customers_with_readings_basic, audits.CUSTOMERS_WITH_READINGS_BASIC_SQL),
    ("steps_of_curated_devices_basic", audits.steps_of_curated_devices_basic, audits.STEPS_OF_CURATED_DEVICES_BASIC_SQL),
    ("profile_feature_diff", audits.profile_feature_diff, audits.PROFILE_FEATURE_DIFF_SQL),
    ("zone_counts", audits.zone_counts, audits.ZONE_COUNTS_SQL),
    ("zone_counts_basic", audits.zone_counts_basic, audits.ZONE_COUNTS_BASIC_SQL),
    ("reconcile_counts", audits.reconcile_counts, audits.RECONCILE_COUNTS_SQL),
    ("rubric_counts", audits.rubric_counts, audits.RUBRIC_COUNTS_SQL),
    ("accelerometer_trusted_stream", streams.accelerometer_trusted_stream, streams.ACCELEROMETER_TRUSTED_STREAM_SQL),
    ("accelerometer_stream_restart", streams.accelerometer_stream_restart, streams.ACCELEROMETER_STREAM_RESTART_SQL),
    ("customer_trusted_upsert", streams.customer_trusted_upsert, streams.CUSTOMER_TRUSTED_UPSERT_SQL),
    ("hourly_device_activity_stream", streams.hourly_device_activity_stream, streams.HOURLY_DEVICE_ACTIVITY_STREAM_SQL),
    ("landing_registration", maintenance.landing_registration, maintenance.LANDING_REGISTRATION_SQL),
    ("backfill_ingest_date", maintenance.backfill_ingest_date, maintenance.BACKFILL_INGEST_DATE_SQL),
    ("zone_build_resume", maintenance.zone_build_resume, maintenance.ZONE_BUILD_RESUME_SQL),
    ("consent_coverage_by_day", insights.consent_coverage_by_day, insights.CONSENT_COVERAGE_BY_DAY_SQL),
    ("device_reading_gaps", insights.device_reading_gaps, insights.DEVICE_READING_GAPS_SQL),
    ("device_pairing_rate", insights.device_pairing_rate, insights.DEVICE_PAIRING_RATE_SQL),
    ("consent_lag_by_month", insights.consent_lag_by_month, insights.CONSENT_LAG_BY_MONTH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data, name, job, sql):
    from tests.conftest import data_root

    folder = f"{data_root()}/{data}"
    assert_same(job(spark, folder), folder, sql)
