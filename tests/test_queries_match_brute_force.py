"""Test queries not fully expressible in SQL against Python references on the same tables."""

import json
import math
from collections import Counter
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import anomalies as fits
from tests.brute_force import snmp as decoding
from tests.brute_force.anomalies import XY
from tests.brute_force.labels import parse_label_key
from tests.brute_force.notifications import (
    generate_notifications,
    compute_active_periods,
    get_route,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    fetch_sql_records,
    read_table_records,
    collect_sorted_tuples,
)
from wiresift.operators.features import HOUR_KEY, MODEL_INPUTS
from wiresift.operators.notifications import NotificationTiming
from wiresift.operators.snmp.catalog import SIBLING_TYPES, TEXT_TYPES
from wiresift.queries import (
    alerts,
    alerts_sql,
    anomalies,
    features_sql,
    logs,
    logs_sql,
    series,
    series_sql,
    snmp,
    snmp_sql,
)
from wiresift.sources.catalog import load_catalog
from wiresift.sources.tables import read_table


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries)


@pytest.fixture(scope="module")
def catalog(spark, data_dir):
    tables = (
        read_table(spark, data_dir, name) for name in ("snmp_metrics", "snmp_modules")
    )
    return load_catalog(*tables)


@pytest.fixture(scope="module")
def decoded(data_dir, catalog):
    return list(
        decoding.decode_all(read_table_records(data_dir, "snmp_pdus"), catalog.metrics)
    )


@pytest.fixture(scope="module")
def fleet_samples(data_dir, catalog):
    readings, scrapes, targets = (
        read_table_records(data_dir, name)
        for name in ("snmp_pdus", "snmp_scrapes", "snmp_targets")
    )
    return list(decoding.samples(readings, catalog, scrapes, targets))


@pytest.fixture(scope="module")
def encoded_logs(duck):
    return duck.sql(f"""
        SELECT encoded.*, processed.event_ts, peer_ip, router_id, event_type, message,
               host.ip AS host_ip
        FROM ({features_sql.ENCODED_FEATURES}) encoded
        JOIN ({features_sql.PROCESSED_LOGS}) processed USING (log_id)
        JOIN indexed_logs USING (log_id) ORDER BY log_id
    """).df()


@pytest.fixture(scope="module")
def original_record(data_dir):
    file_bodies = {
        row["file_id"]: row["file_body"]
        for row in read_table_records(data_dir, "landed_files")
    }
    parse_json = cache(json.loads)
    return lambda row: parse_json(file_bodies[row["file_id"]])[row["record_no"] - 1]


@pytest.fixture(scope="module")
def outbox(data_dir):
    posts = read_table_records(data_dir, "alert_posts")
    end_ts = max(post["received_at"] for post in posts)
    return list(
        generate_notifications(
            compute_active_periods(posts), end_ts, NotificationTiming()
        )
    )


@parametrize_queries(logs.repair_device_logs)
def test_repaired_records_preserve_other_fields(result, duck, original_record):
    assert_matches_sql(
        result.drop_columns("record_json"), duck, logs_sql.REPAIRED_FIELDS
    )
    for row in collect_records(result):
        repaired_fields = {"timestamp": row["time_text"], "severity": row["severity"]}
        assert json.loads(row["record_json"]) == original_record(row) | repaired_fields
        assert "\n" not in row["record_json"]


@parametrize_queries(logs.export_ecs_csv)
def test_csv_rows_embed_the_enriched_record(result, duck, original_record):
    assert_matches_sql(result.drop_columns("full_json"), duck, logs_sql.ECS_FIELDS)
    for row in collect_records(result):
        record = original_record(row)
        non_null_fields = {
            name: value for name, value in record.items() if value is not None
        }
        assert json.loads(row["full_json"]) == record | {
            "@timestamp": row["time_text"],
            "log.level": row["level_name"],
            "log.level_num": non_null_fields.get("severity_num", 6),
            "host.name": row["host_name"],
            "observer.product": row["product"],
            "message": non_null_fields.get("msg", "unknown"),
        }


@parametrize_queries(series.export_samples_text)
def test_exposition_lines_round_trip(result, duck):
    assert_matches_sql(result.drop_columns("line"), duck, series_sql.EXPOSED_SERIES)
    for row in collect_records(result):
        series_text, value, millis = row["line"].rsplit(" ", 2)
        assert series_text == row["series_text"] and "\n" not in series_text
        assert repr(float(value)) == repr(row["sample_value"])
        assert math.isfinite(row["sample_value"]) or value in ("NaN", "+Inf", "-Inf")
        assert int(millis) == round(row["ts"].timestamp() * 1e6) // 1000


@pytest.mark.parametrize(
    ("query", "attribute"),
    [(snmp.label_table_rows, "index_labels"), (snmp.join_lookup_labels, "labels")],
)
def test_reading_labels(result, decoded, attribute):
    expected = [
        (record.reading["pdu_seq"], record.metric.metric, name, value)
        for record in decoded
        for name, value in getattr(record, attribute).items()
    ]
    assert_same_rows(collect_sorted_tuples(result), expected)


@parametrize_queries(snmp.text_samples)
def test_text_samples(result, decoded):
    expected = [
        (*_reading_key(record), name, name, text, value)
        for record in decoded
        if record.metric.metric_type in TEXT_TYPES and not record.metric.regex_extracts
        for name, text, value in record.samples
    ]
    assert_same_rows(collect_sorted_tuples(result), expected)


@parametrize_queries(snmp.resolve_sibling_types)
def test_sibling_typed_samples(result, decoded):
    expected = [
        (*_reading_key(record), name, record.resolved_type, name, text, value)
        for record in decoded
        if record.metric.metric_type in SIBLING_TYPES
        and not record.metric.regex_extracts
        for name, text, value in record.samples
    ]
    assert_same_rows(collect_sorted_tuples(result), expected)


@parametrize_queries(snmp.regex_samples)
def test_regex_samples(result, decoded):
    expected = [
        (*_reading_key(record), name, value)
        for record in decoded
        if record.metric.metric_type in TEXT_TYPES | SIBLING_TYPES
        and record.metric.regex_extracts
        for name, _, value in record.samples
    ]
    assert_same_rows(collect_sorted_tuples(result), expected)


@parametrize_queries(snmp.rejected_readings)
def test_rejected_readings(result, decoded):
    columns = ["pdu_seq", "instance", "module_name", "ts", "oid"]
    expected = [
        (
            *(record.reading[name] for name in columns),
            record.metric.metric,
            record.fault,
        )
        for record in decoded
        if record.fault
    ]
    assert_same_rows(collect_sorted_tuples(result), expected)


@parametrize_queries(snmp.snmp_to_samples, snmp.stream_snmp_samples)
def test_fleet_samples(result, fleet_samples):
    expected = [
        (reading["pdu_seq"], reading["ts"], *sample)
        for reading, *sample in fleet_samples
    ]
    assert_same_rows(collect_sorted_tuples(result), expected)


@parametrize_queries(snmp.export_poll_pages)
def test_poll_pages(result, data_dir, catalog):
    readings, scrapes = (
        read_table_records(data_dir, name) for name in ("snmp_pdus", "snmp_scrapes")
    )
    assert_same_rows(
        collect_sorted_tuples(result),
        list(decoding.render_page_lines(readings, catalog, scrapes)),
    )


@parametrize_queries(snmp.walks_to_samples)
def test_walk_samples(result, duck, catalog):
    readings_sql = f"""
        SELECT walk.*, file_id AS instance, module_name, landed_at AS ts, line_no AS pdu_seq,
               NULL AS float_value
        FROM ({snmp_sql.WALK_READINGS}) walk JOIN landed_files USING (file_id), snmp_modules
    """
    expected = [
        (
            reading["file_id"],
            reading["module_name"],
            reading["line_no"],
            reading["ts"],
            *sample,
        )
        for reading, *sample in decoding.samples(
            fetch_sql_records(duck, readings_sql), catalog
        )
    ]
    assert_same_rows(collect_sorted_tuples(result), expected)


@parametrize_queries(snmp.snmp_to_alerts)
def test_alerts_from_readings(result, duck, fleet_samples):
    up_samples = fetch_sql_records(duck, snmp_sql.UP_SAMPLES)
    rows = [
        (reading["pdu_seq"], reading["ts"], *sample)
        for reading, *sample in fleet_samples
    ]
    rows += [
        (0, row["ts"], "up", "gauge", row["series_key"], row["sample_value"])
        for row in up_samples
    ]
    seq, ts, metric, kind, series_keys, value = zip(*rows)
    labels = [parse_label_key(key) for key in series_keys]
    samples = pa.table(
        {
            "sample_seq": seq,
            "ts": ts,
            "metric": metric,
            "kind": kind,
            "instance": [label_set["instance"] for label_set in labels],
            "labels": pa.array(labels, pa.map_(pa.string(), pa.string())),
            "sample_value": pa.array(value, pa.float64()),
        }
    )
    connection = duckdb.connect().register("metric_samples", samples)
    assert_matches_sql(result, connection, alerts_sql.ALERT_EPISODES)


@parametrize_queries(alerts.group_notifications, alerts.stream_notifications)
def test_notifications_from_posts(result, outbox):
    assert_same_rows(collect_sorted_tuples(result), [row[:-2] for row in outbox])


@parametrize_queries(alerts.notified_alerts)
def test_notified_alerts(result, outbox):
    expected = [
        (*row[:4], key, status)
        for *row, firing, resolved in outbox
        for status, keys in [("firing", firing), ("resolved", resolved)]
        for key in keys
    ]
    assert_same_rows(collect_sorted_tuples(result), expected)


@parametrize_queries(alerts.samples_to_notifications)
def test_notifications_from_samples(result, duck):
    periods = [
        (
            get_route(episode["severity"]),
            episode["alertname"],
            episode["series_key"],
            episode["fired_at"],
            episode["ended_at"],
        )
        for episode in fetch_sql_records(duck, alerts_sql.ALERT_EPISODES)
        if episode["fired_at"]
    ]
    end_ts = fetch_sql_records(duck, "SELECT max(ts) AS ts FROM metric_samples")[0][
        "ts"
    ]
    expected = [
        row[:-2]
        for row in generate_notifications(periods, end_ts, NotificationTiming())
    ]
    assert_same_rows(collect_sorted_tuples(result), expected)


@parametrize_queries(anomalies.hourly_log_vectors)
def test_hourly_vectors(result, encoded_logs):
    actual = _index_by_log_id(result)
    expected = fits.hourly_vectors(encoded_logs)
    context_columns = [
        *HOUR_KEY,
        "peer_ip",
        "router_id",
        "event_type",
        "message",
        "host_ip",
    ]
    assert (
        actual[context_columns]
        .fillna("-")
        .equals(expected[context_columns].fillna("-"))
    )
    for _, hour_pdf in expected.groupby(list(HOUR_KEY)):
        fits.assert_close_vectors(
            actual.loc[hour_pdf.index, XY].to_numpy(), hour_pdf[XY].to_numpy()
        )


@parametrize_queries(anomalies.standardized_log_vectors)
def test_standardized_vectors(result, encoded_logs):
    actual = _index_by_log_id(result)
    points, variance_ratios = fits.project(
        encoded_logs[list(MODEL_INPUTS)].to_numpy(float), True
    )
    np.testing.assert_allclose(actual[XY], points, atol=1e-9)
    np.testing.assert_allclose(
        actual[["share_x", "share_y"]].drop_duplicates(), [variance_ratios]
    )


@parametrize_queries(anomalies.cluster_log_vectors)
def test_hourly_clusters(result, encoded_logs):
    actual = _index_by_log_id(result)
    expected = fits.hourly_vectors(encoded_logs)
    assert actual.index.equals(expected.index)
    for _, hour_pdf in actual.groupby(list(HOUR_KEY)):
        points = hour_pdf[XY].to_numpy()
        centers = hour_pdf[["center_x", "center_y"]].to_numpy()
        fits.assert_close_vectors(points, expected.loc[hour_pdf.index, XY].to_numpy())
        fits.assert_valid_clustering(points, centers, hour_pdf["distance"].to_numpy())
        assert list(hour_pdf["cluster_id"]) == list(
            np.unique(centers, axis=0, return_inverse=True)[1]
        )


@parametrize_queries(anomalies.distance_outliers)
def test_hourly_outliers(result, encoded_logs):
    expected = fits.hourly_vectors(encoded_logs)
    actual = _index_by_log_id(result)
    assert actual.index.equals(expected.index)
    offsets = expected[XY].to_numpy() - actual[["center_x", "center_y"]].to_numpy()
    np.testing.assert_allclose(
        actual["distance"], np.linalg.norm(offsets, axis=1), atol=1e-3
    )
    assert actual["is_outlier"].equals(actual["distance"] > actual["threshold"])
    for _, hour_pdf in actual.groupby(list(HOUR_KEY)):
        (threshold,) = set(hour_pdf["threshold"])
        fits.assert_95th_percentile(hour_pdf["distance"].to_numpy(), threshold)


@parametrize_queries(anomalies.hourly_anomaly_report, anomalies.stream_hourly_anomalies)
def test_hourly_reports(result, encoded_logs):
    report = result.to_pandas()
    fits.assert_report_matches_model(report, encoded_logs)


@parametrize_queries(anomalies.raw_logs_to_anomalies)
def test_reports_from_raw_logs(result, duck):
    encoded_pdf = duck.sql(f"""
        SELECT features.*, message, host_ip FROM ({features_sql.NORMALIZED_FEATURES}) features
        JOIN ({logs_sql.NORMALIZED_LOGS}) USING (log_id)
    """).df()
    report = result.to_pandas()
    fits.assert_report_matches_model(report, encoded_pdf)


@parametrize_queries(anomalies.text_log_anomalies)
def test_reports_from_plain_text(result, duck):
    text_logs_pdf = duck.sql(f"""
        SELECT processed.*, message, host.ip AS host_ip
        FROM ({features_sql.PROCESSED_TEXT_LOGS}) processed JOIN indexed_logs USING (log_id)
        WHERE in_model
    """).df()
    report = result.to_pandas()
    fits.assert_report_matches_model(report, fits.encode_logs(text_logs_pdf))


@parametrize_queries(anomalies.hourly_anomaly_counts)
def test_anomaly_counts_cover_every_hour(spark, data_dir, result, encoded_logs):
    reported_counts = Counter(
        collect_sorted_tuples(
            anomalies.hourly_anomaly_report(spark, data_dir), *HOUR_KEY
        )
    )
    logs_per_hour = encoded_logs.groupby(list(HOUR_KEY)).size()
    hourly_rows = collect_sorted_tuples(result)
    assert [row[:2] for row in hourly_rows] == list(logs_per_hour.index)
    for (*hour_key, status, anomaly_count), log_count in zip(
        hourly_rows, logs_per_hour
    ):
        assert status == ("ready" if log_count > 1 else "empty")
        assert (
            (log_count > 100)
            <= anomaly_count
            <= log_count - math.floor(0.94 * log_count)
        )
        assert anomaly_count == reported_counts[tuple(hour_key)]


@parametrize_queries(anomalies.period_anomalies_by_router)
def test_outliers_by_router(result, encoded_logs):
    rows = collect_records(result)
    ((threshold, *centers),) = {(row["threshold"], *row["centers"]) for row in rows}
    points, _ = fits.project(encoded_logs[list(MODEL_INPUTS)].to_numpy(float))
    distances = fits.distances_to(points, centers).min(axis=1)
    fits.assert_95th_percentile(distances, threshold, slack=1e-4)
    routers = encoded_logs["router_id"]
    assert len(rows) == routers.nunique(dropna=False)
    for row in rows:
        router_distances = distances[
            routers.isna() if row["router_id"] is None else routers == row["router_id"]
        ]
        assert (row["logs"], row["outliers"]) == (
            len(router_distances),
            (router_distances > threshold + 1e-4).sum(),
        )
        assert row["max_distance"] == pytest.approx(router_distances.max())


def _reading_key(record):
    return record.reading["pdu_seq"], record.reading["instance"], record.reading["ts"]


def _index_by_log_id(arrow_table):
    return arrow_table.to_pandas().set_index("log_id").sort_index()
