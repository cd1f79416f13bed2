"""DuckDB SQL for the log queries. Columns with unspecified JSON formatting are omitted."""

from wiresift.queries.shared_sql import (
    file_lines,
    json_int,
    json_string,
    severity_name,
    strict_json,
    to_utc,
    try_parse_timestamp,
)

_PAYLOADS = rf"""
    SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS payload
    FROM (
        SELECT * REPLACE ({to_utc("received_at")} AS received_at),
               coalesce(log_type = 'cisco_logs' AND regexp_matches(message, '\{{.*\}}'), false)
                   AS tried,
               CASE WHEN tried THEN {strict_json("message")} END AS parsed
        FROM raw_logs
    )
"""
_PAYLOAD_TIMESTAMP = json_string("payload", "$.timestamp")

NORMALIZED_LOGS = rf"""
    SELECT log_id, log_type, host_ip, coalesce({try_parse_timestamp(_PAYLOAD_TIMESTAMP)}, received_at) AS event_ts,
           payload ->> 'hostname' AS host_name, payload ->> 'app_name' AS product,
           if(log_type = 'cisco_logs', (payload ->> 'msg'), message) AS message,
           CASE WHEN payload IS NOT NULL THEN {severity_name("number", "unknown")} END
               AS level_name,
           CASE WHEN payload IS NOT NULL THEN coalesce(number, -1) END AS level_num,
           tried AND parsed IS NULL AS parse_failed, message AS raw_message
    FROM (
        SELECT *, try_cast(regexp_extract((payload ->> 'severity_num'), '^[+-]?\d+$') AS INTEGER)
                      AS number
        FROM ({_PAYLOADS})
    )
"""

EVENT_TIMES = f"""
    SELECT log_id,
           CASE WHEN {try_parse_timestamp(_PAYLOAD_TIMESTAMP)} IS NOT NULL THEN 'payload'
                WHEN (payload ->> 'timestamp') IS NULL THEN 'missing'
                ELSE 'invalid' END AS origin,
           coalesce({try_parse_timestamp(_PAYLOAD_TIMESTAMP)}, received_at) AS event_ts,
           coalesce({try_parse_timestamp(_PAYLOAD_TIMESTAMP, "Asia/Dhaka")}, received_at) AS local_clock_ts
    FROM ({_PAYLOADS})
"""

SYSLOG_MESSAGES = f"""
    SELECT file_id, line_no, landed_at AS received_at, 'syslog' AS log_type, source_host,
           line AS message
    FROM ({file_lines("syslog")}) WHERE line <> ''
"""

NDJSON_EVENTS = f"""
    SELECT file_id, line_no,
           coalesce({try_parse_timestamp(json_string("event", '$."@timestamp"'))}, landed_at) AS event_ts,
           coalesce({json_string("event", "$.host.name")}, {json_string("event", '$."host.name"')},
                    source_host) AS host_name,
           coalesce({json_string("event", "$.log.level")}, {json_string("event", '$."log.level"')})
               AS level_name,
           if(event IS NULL, line, {json_string("event", "$.message")}) AS message,
           event IS NULL AS decode_failed
    FROM (
        SELECT *, {strict_json("line")} AS parsed,
               CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS event
        FROM ({file_lines("ndjson")}) WHERE trim(line, ' ' || chr(9)) <> ''
    )
"""

_RECORDS = f"""
    SELECT *, {json_string("record", "$.timestamp")} AS stated
    FROM (
        SELECT file_id, {to_utc("landed_at")} AS landed_at, unnest(elements) AS record,
               generate_subscripts(elements, 1)::INTEGER AS record_no
        FROM (SELECT *, json_extract({strict_json("file_body")}, '$[*]') AS elements
              FROM landed_files WHERE file_format = 'json_array')
    )
    WHERE json_type(record) = 'OBJECT'
"""
_RECORD_LEVEL = severity_name(json_int("record", "$.severity_num"), "informational")

UNUSABLE_FILES = rf"""
    SELECT file_id, {to_utc("landed_at")} AS landed_at,
           CASE WHEN NOT coalesce(regexp_matches(file_body, '\S'), false) THEN 'empty'
                WHEN parsed IS NULL THEN 'malformed' ELSE 'not_an_array' END AS reason
    FROM (SELECT *, {strict_json("file_body")} AS parsed FROM landed_files)
    WHERE file_format = 'json_array' AND json_type(parsed) IS DISTINCT FROM 'ARRAY'
"""

DEVICE_RECORDS = f"""
    SELECT file_id, record_no, {json_string("record", "$.hostname")} AS hostname,
           {json_string("record", "$.app_name")} AS app_name,
           {json_string("record", "$.msg")} AS msg,
           {json_int("record", "$.severity_num")} AS severity_num,
           {json_int("record", "$.facility")} AS facility, stated AS time_text
    FROM ({_RECORDS})
"""

REPAIRED_FIELDS = rf"""
    SELECT file_id, record_no,
           replace(strftime(clock, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
               || replace(zone_text, 'Z', '+00:00') AS time_text,
           time_replaced, {_RECORD_LEVEL} AS severity
    FROM (
        SELECT *, {try_parse_timestamp("stated")} IS NULL AS time_replaced,
               if(time_replaced, '', regexp_extract(stated, '(Z|[+-]\d\d:\d\d)$')) AS zone_text,
               if(time_replaced, landed_at,
                  try_cast(stated[:length(stated) - length(zone_text)] AS TIMESTAMP)) AS clock
        FROM ({_RECORDS})
    )
"""

ECS_FIELDS = f"""
    SELECT file_id, record_no,
           strftime(coalesce({try_parse_timestamp("stated")}, landed_at), '%Y-%m-%dT%H:%M:%S') AS time_text,
           coalesce(record ->> 'host_ip', '192.0.2.1') AS host_ip,
           coalesce(record ->> 'hostname', 'unknown') AS host_name, {_RECORD_LEVEL} AS level_name,
           coalesce(record ->> 'severity_num', '6') AS level_num,
           coalesce(record ->> 'app_name', 'unknown') AS product,
           replace(coalesce(record ->> 'msg', 'unknown'), chr(10), ' ') AS message
    FROM ({_RECORDS})
"""

EXPORTED_MESSAGE_LINES = f"""
    SELECT line, count(*) AS copies
    FROM (SELECT unnest(string_split(msg, chr(10))) AS line FROM ({DEVICE_RECORDS}))
    GROUP BY line
"""

RECENT_LOGS = f"""
    SELECT log_id, strftime(as_of, 'anomalies_%Y%m%d_%H%M%S.json') AS snapshot, event_ts,
           host.ip AS host_ip, message
    FROM (
        SELECT * REPLACE ({to_utc("event_ts")} AS event_ts), {to_utc("max(indexed_at) OVER ()")} AS as_of
        FROM indexed_logs
    )
    WHERE event_ts >= as_of - INTERVAL 1 MINUTE AND event_ts < as_of
"""
