"""Explicit schemas for the input tables. Readers never infer a schema."""

RAW_LOGS = "log_id bigint, received_at timestamp, log_type string, host_ip string, message string"

INDEXED_LOGS = """
    log_id bigint, indexed_at timestamp, event_ts timestamp, doc_version string, log_type string,
    host struct<ip: string, name: string>, observer struct<product: string>,
    log_meta struct<level: string, level_num: int>, message string, tags array<string>,
    level_text string, value_text string
"""

LANDED_FILES = """
    file_id bigint, landed_at timestamp, file_format string, file_path string, source_host string,
    file_body string
"""

INGEST_BATCHES = "batch_seq bigint, received_at timestamp, batch_body string"

CURSOR_UPDATES = """
    update_seq bigint, received_at timestamp, stream_name string, last_ingested_iso string
"""

SNMP_PDUS = """
    pdu_seq bigint, instance string, module_name string, ts timestamp, oid string,
    wire_type string, int_value decimal(20, 0), float_value double, text_value string,
    bytes_value binary
"""

SNMP_SCRAPES = """
    instance string, module_name string, ts timestamp, ok boolean,
    failed_filter_oids array<string>, packets_sent bigint, packets_retried bigint,
    walk_seconds double, total_seconds double
"""

SNMP_TARGETS = "target_seq bigint, instance string, labels map<string, string>"

SNMP_MODULES = """
    module_name string, walk_oids array<string>, get_oids array<string>,
    static_filters array<struct<targets: array<string>, indices: array<string>>>,
    dynamic_filters array<struct<oid: string, targets: array<string>, regexes: array<string>>>,
    overrides array<struct<
        metric: string, ignored: boolean, new_name: string, new_type: string, new_help: string,
        value_scale: double, value_offset: double>>
"""

SNMP_METRICS = """
    module_name string, oid string, metric string, metric_type string, help_text string,
    index_defs array<struct<
        label_name: string, index_type: string, fixed_size: int, implied: boolean,
        enum_values: map<int, string>>>,
    lookups array<struct<
        source_labels: array<string>, label_name: string, oid: string, lookup_type: string>>,
    regex_extracts array<struct<suffix: string, regex: string, value_template: string>>,
    datetime_pattern string, enum_values map<int, string>, value_scale double, value_offset double
"""

METRIC_SAMPLES = """
    sample_seq bigint, received_at timestamp, ts timestamp, instance string, metric string,
    kind string, labels map<string, string>, sample_value double
"""

ALERT_POSTS = """
    post_seq bigint, received_at timestamp, alertname string, labels map<string, string>,
    starts_at timestamp, ends_at timestamp, summary string
"""

SCHEMAS_BY_TABLE = {
    "raw_logs": RAW_LOGS,
    "indexed_logs": INDEXED_LOGS,
    "landed_files": LANDED_FILES,
    "ingest_batches": INGEST_BATCHES,
    "cursor_updates": CURSOR_UPDATES,
    "snmp_pdus": SNMP_PDUS,
    "snmp_scrapes": SNMP_SCRAPES,
    "snmp_targets": SNMP_TARGETS,
    "snmp_modules": SNMP_MODULES,
    "snmp_metrics": SNMP_METRICS,
    "metric_samples": METRIC_SAMPLES,
    "alert_posts": ALERT_POSTS,
}
