"""Test each query expressible in SQL against its reference SQL, on tables with edge-case rows."""

import pytest

from tests.support import assert_matches_sql
from wiresift.queries import (
    alerts,
    alerts_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    logs,
    logs_sql,
    series,
    series_sql,
    snmp,
    snmp_sql,
)

QUERIES_AND_SQL = [
    (logs.normalize_logs, logs_sql.NORMALIZED_LOGS),
    (logs.resolve_event_time, logs_sql.EVENT_TIMES),
    (logs.collect_syslog_files, logs_sql.SYSLOG_MESSAGES),
    (logs.follow_ndjson_logs, logs_sql.NDJSON_EVENTS),
    (logs.read_json_array_logs, logs_sql.DEVICE_RECORDS),
    (logs.unusable_log_files, logs_sql.UNUSABLE_FILES),
    (logs.export_message_text, logs_sql.EXPORTED_MESSAGE_LINES),
    (logs.export_recent_logs, logs_sql.RECENT_LOGS),
    (logs.stream_normalize_logs, logs_sql.NORMALIZED_LOGS),
    (features.hourly_log_etl, features_sql.PROCESSED_LOGS),
    (features.previous_hour_etl, features_sql.PREVIOUS_HOUR_LOGS),
    (features.hourly_text_log_etl, features_sql.PROCESSED_TEXT_LOGS),
    (features.encode_log_features, features_sql.ENCODED_FEATURES),
    (features.ecs_log_features, features_sql.NORMALIZED_FEATURES),
    (features.serialize_log_context, features_sql.LOG_CONTEXT),
    (features.feature_null_profile, features_sql.NULL_PROFILE),
    (features.distinct_log_events, features_sql.DISTINCT_EVENTS),
    (features.late_logs_by_hour, features_sql.LATE_LOGS),
    (ingest.ingest_receipts, ingest_sql.RECEIPTS),
    (ingest.archive_documents, ingest_sql.ARCHIVED_DOCUMENTS),
    (ingest.archive_to_log_index, ingest_sql.DOCUMENT_LOGS),
    (ingest.resume_ingest, ingest_sql.RESUMED_ARCHIVE),
    (ingest.validate_batch_lines, ingest_sql.VALIDATED_LINES),
    (ingest.skipped_documents, ingest_sql.SKIPPED_DOCUMENTS),
    (ingest.upsert_cursors, ingest_sql.LATEST_CURSORS),
    (ingest.cursor_lag, ingest_sql.CURSOR_LAG),
    (ingest.stream_ingest_documents, ingest_sql.RECEIPTS),
    (ingest.stream_dedupe_within_horizon, ingest_sql.DOCUMENTS_BEYOND_HORIZON),
    (ingest.stream_cursors, ingest_sql.LATEST_CURSORS),
    (snmp.read_snmp_walks, snmp_sql.WALK_READINGS),
    (snmp.attach_target_labels, snmp_sql.UP_SAMPLES),
    (snmp.scrape_health, snmp_sql.SCRAPE_HEALTH),
    (snmp.scrape_health_samples, snmp_sql.HEALTH_SAMPLES),
    (snmp.catalog_coverage, snmp_sql.CATALOG_COVERAGE),
    (snmp.select_module_readings, snmp_sql.SELECTED_READINGS),
    (snmp.filter_static_indexes, snmp_sql.STATICALLY_FILTERED_READINGS),
    (snmp.filter_dynamic_indexes, snmp_sql.DYNAMICALLY_FILTERED_READINGS),
    (snmp.match_metrics, snmp_sql.MATCHED_READINGS),
    (snmp.apply_metric_overrides, snmp_sql.OVERRIDDEN_READINGS),
    (snmp.numeric_samples, snmp_sql.NUMERIC_SAMPLES),
    (snmp.timestamp_samples, snmp_sql.TIMESTAMP_SAMPLES),
    (snmp.enum_info_samples, snmp_sql.ENUM_INFO_SAMPLES),
    (snmp.enum_state_samples, snmp_sql.ENUM_STATE_SAMPLES),
    (snmp.bit_flag_samples, snmp_sql.BIT_FLAG_SAMPLES),
    (series.merge_samples, series_sql.MERGED_SAMPLES),
    (series.select_series, series_sql.SELECTED_SAMPLES),
    (series.align_to_grid, series_sql.ALIGNED_POINTS),
    (series.combine_series, series_sql.COMBINED_POINTS),
    (series.filter_series, series_sql.FILTERED_POINTS),
    (series.union_series, series_sql.UNION_POINTS),
    (series.count_changes, series_sql.STATUS_CHANGES),
    (series.instant_rate, series_sql.INSTANT_RATES),
    (series.sum_series, series_sql.SUMMED_RATES),
    (series.interface_utilization_rates, series_sql.INTERFACE_UTILIZATION),
    (alerts.alert_interface_utilization, alerts_sql.INTERFACE_UTILIZATION_ALERTS),
    (alerts.alert_packet_errors, alerts_sql.PACKET_ERROR_ALERTS),
    (alerts.alert_cpu_utilization, alerts_sql.CPU_UTILIZATION_ALERTS),
    (alerts.alert_interface_flapping, alerts_sql.INTERFACE_FLAPPING_ALERTS),
    (alerts.alert_dropped_packets, alerts_sql.DROPPED_PACKET_ALERTS),
    (alerts.alert_device_down, alerts_sql.DEVICE_DOWN_ALERTS),
    (alerts.alert_snmp_down, alerts_sql.SNMP_DOWN_ALERTS),
    (alerts.alert_wifi_rx_errors, alerts_sql.WIFI_RX_ALERTS),
    (alerts.alert_wifi_tx_errors, alerts_sql.WIFI_TX_ALERTS),
    (alerts.annotate_alerts, alerts_sql.ANNOTATED_ALERTS),
    (alerts.evaluate_alert_rules, alerts_sql.ALERT_EPISODES),
    (alerts.continue_alert_history, alerts_sql.CONTINUED_EPISODES),
    (alerts.route_alerts, alerts_sql.ROUTED_POSTS),
    (alerts.alert_intervals, alerts_sql.ACTIVE_PERIODS),
    (alerts.stream_alerts, alerts_sql.FINAL_STATE_CHANGES),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERIES_AND_SQL,
    ids=[query.__name__ for query, _ in QUERIES_AND_SQL],
)
def test_query_matches_sql(result, duck, sql):
    assert_matches_sql(result, duck, sql)
