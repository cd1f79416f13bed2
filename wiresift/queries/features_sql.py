"""DuckDB SQL for the feature queries."""

from wiresift.queries.logs_sql import NORMALIZED_LOGS
from wiresift.queries.shared_sql import json_int, strict_json, to_utc

_LOCAL_TIME = "timezone('Asia/Dhaka', timezone('UTC', event_ts))"
_HOUR_COLUMNS = f"""
    strftime({_LOCAL_TIME}, '%Y-%m-%d') AS day,
    strftime({_LOCAL_TIME}, '%H-') || strftime({_LOCAL_TIME} + INTERVAL 1 HOUR, '%H') AS hour_window
"""
_LOGS = f"""
    SELECT * REPLACE ({to_utc("event_ts")} AS event_ts, {to_utc("indexed_at")} AS indexed_at)
    FROM indexed_logs
"""
_EVENT_TYPE = """
    CASE WHEN contains(lower(text), 'incorrectly advertised') THEN 'Incorrectly Advertised'
         WHEN contains(lower(text), 'duplicate') THEN 'Duplicate'
         WHEN contains(lower(text), 'high latency') THEN 'High Latency'
         WHEN contains(lower(text), 'reset') THEN 'reset' END AS event_type
"""
_SIGNALS = r"""
    regexp_extract(text, '[0-9]{1,3}(\.[0-9]{1,3}){3}') AS peer_ip,
    length(text)::INTEGER AS message_length,
    regexp_matches(lower(text), 'error|timeout|failed|unreachable') AS has_keyword_error
"""
_FEATURES = f"""
    SELECT *, {_HOUR_COLUMNS}, record ->> 'hostname' AS router_id, {_EVENT_TYPE}, {_SIGNALS},
           {json_int("record", "$.severity_num")} AS severity_score
    FROM (SELECT *, {strict_json("message")} AS record, record ->> 'msg' AS text FROM ({_LOGS}))
"""
_OCTETS = "[try_cast(part AS BIGINT) FOR part IN string_split(peer_ip, '.')]"
_MODEL_INPUTS = f"""
    if(list_max({_OCTETS}) <= 255, list_reduce({_OCTETS}, lambda a, b: a * 256 + b), 0)
        AS peer_ip_int,
    coalesce(('0x' || md5(router_id)[:8])::BIGINT % 100000, 0) AS router_id_hash,
    coalesce(('0x' || md5(event_type)[:8])::BIGINT % 100, 0) AS event_type_hash,
    coalesce(severity_score, 0) AS severity_score, coalesce(message_length, 0) AS message_length,
    coalesce(has_keyword_error::INTEGER, 0) AS has_keyword_error_int
"""

PROCESSED_LOGS = f"""
    SELECT log_id, day, hour_window, event_ts, router_id, event_type, peer_ip, severity_score,
           message_length, has_keyword_error
    FROM ({_FEATURES})
"""

PREVIOUS_HOUR_LOGS = f"""
    SELECT * FROM ({PROCESSED_LOGS})
    WHERE date_trunc('hour', event_ts)
        = (SELECT date_trunc('hour', max(indexed_at)) - INTERVAL 1 HOUR FROM ({_LOGS}))
"""

PROCESSED_TEXT_LOGS = f"""
    SELECT log_id, {_HOUR_COLUMNS}, event_ts, regexp_extract(text, '^Router[0-9]+') AS router_id,
           regexp_extract(text, 'Incorrectly Advertised|Duplicate|High Latency|reset')
               AS event_type,
           CASE log_meta.level WHEN 'INFO' THEN 1 WHEN 'WARN' THEN 2 WHEN 'ERROR' THEN 3 ELSE 0 END
               AS severity_score,
           {_SIGNALS}, text IS NOT NULL AS in_model
    FROM (SELECT *, message AS text FROM ({_LOGS}))
"""

ENCODED_FEATURES = (
    f"SELECT log_id, day, hour_window, {_MODEL_INPUTS} FROM ({_FEATURES})"
)

NORMALIZED_FEATURES = f"""
    SELECT log_id, {_HOUR_COLUMNS}, event_ts, router_id, event_type, peer_ip, {_MODEL_INPUTS}
    FROM (
        SELECT *, host_name AS router_id, level_num AS severity_score, {_EVENT_TYPE}, {_SIGNALS}
        FROM (SELECT *, message AS text FROM ({NORMALIZED_LOGS}))
    )
"""

LOG_CONTEXT = r"""
    SELECT log_id, level_text,
           CASE WHEN regexp_full_match(value_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(value_text AS FLOAT) END AS parsed_value,
           CASE WHEN tags IS NOT NULL THEN coalesce(list_aggr(tags, 'string_agg', ','), '') END
               AS tags_string,
           to_json(tags)::VARCHAR AS tags_json,
           CASE WHEN host IS NOT NULL THEN '{' || concat_ws(',',
               '"ip_address":' || to_json(host.ip), '"name":' || to_json(host.name)) || '}'
           END AS host_json
    FROM indexed_logs
"""

NULL_PROFILE = f"""
    SELECT day, hour_window, feature, count(*) AS total_rows,
           count(*) FILTER (is_null) AS null_rows
    FROM (
        SELECT day, hour_window,
               unnest(['router_id', 'event_type', 'peer_ip', 'severity_score', 'message_length',
                       'has_keyword_error', 'tags_string']) AS feature,
               unnest([router_id IS NULL, event_type IS NULL, peer_ip IS NULL,
                       severity_score IS NULL, message_length IS NULL, has_keyword_error IS NULL,
                       tags IS NULL]) AS is_null
        FROM ({_FEATURES})
    )
    GROUP BY ALL
"""

DISTINCT_EVENTS = f"""
    SELECT first(log_id ORDER BY event_ts, log_id) AS log_id, day, hour_window,
           min(event_ts) AS event_ts, peer_ip, router_id, event_type, message, count(*) AS copies
    FROM ({_FEATURES})
    GROUP BY day, hour_window, peer_ip, router_id, event_type, message
"""

LATE_LOGS = f"""
    SELECT day, hour_window, count(*) AS logs, count(*) FILTER (late) AS late_logs,
           count(DISTINCT host.ip) FILTER (late) AS late_hosts,
           max(indexed_at) FILTER (late) AS last_late_at
    FROM (
        SELECT *, {_HOUR_COLUMNS}, indexed_at >= date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS late
        FROM ({_LOGS})
    )
    GROUP BY day, hour_window
"""
