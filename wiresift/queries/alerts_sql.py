"""DuckDB SQL for the alert queries. Notification grouping is sequential and has no SQL version."""

from wiresift.queries.series_sql import series_ctes
from wiresift.queries.shared_sql import label_key, to_utc


def _value_above(value: str, threshold: float) -> str:
    return f"CASE WHEN {value} > {threshold} AND NOT isnan({value}) THEN {value} END"


def _ratio_above(numerator: str, denominator: str, threshold: float) -> str:
    return f"CASE WHEN {denominator} > 0 THEN {_value_above(f'({numerator}) / ({denominator})', threshold)} END"


def _packet_error_ratio(direction: str) -> str:
    failed_packets = f"v['unifiVap{direction}Dropped'] + v['unifiVap{direction}Errors']"
    return f"({failed_packets}) / v['unifiVap{direction}Packets']"


_TOTAL_OCTETS = "v['ifHCInOctets'] + v['ifHCOutOctets']"
_TOTAL_ERRORS = "v['ifInErrors'] + v['ifOutErrors']"
_DISCARDS = f"""coalesce(
    {_ratio_above("v['ifInDiscards']", "v['ifHCInOctets']", 0.01)},
    {_ratio_above("v['ifOutDiscards']", "v['ifHCOutOctets']", 0.01)}
)"""
_DOWN = "CASE WHEN job = 'snmp' AND v['up'] = 0 THEN v['up'] END"
_NOT_UP = "CASE WHEN job LIKE 'snmp%' AND v['up'] <> 1 THEN v['up'] END"
_UTILIZATION = _ratio_above(_TOTAL_OCTETS, "v['ifSpeed']", 0.9)

# Rule name -> (severity, minutes pending before firing, source table, value expression).
_RULES = {
    "InterfaceUtilizationHigh": ("pending_ai", 5, "operands", _UTILIZATION),
    "PacketErrorsHigh": (
        "pending_ai",
        5,
        "operands",
        _ratio_above(_TOTAL_ERRORS, _TOTAL_OCTETS, 0.02),
    ),
    "CPUUtilizationHigh": (
        "pending_ai",
        10,
        "operands",
        _value_above("v['hrProcessorLoad']", 90),
    ),
    "InterfaceFlapping": (
        "pending_ai",
        2,
        "status_changes",
        _value_above("changes::DOUBLE", 5),
    ),
    "DroppedPacketsHigh": ("pending_ai", 5, "operands", _DISCARDS),
    "SNMPDeviceDown": ("pending_ai", 10, "operands", _DOWN),
    "SNMPDown": ("critical", 5, "operands", _NOT_UP),
    "SNMPUbiquitiRxErrorRate": (
        "warning",
        5,
        "device_rates",
        _value_above(_packet_error_ratio("Rx"), 0.2),
    ),
    "SNMPUbiquitiTxErrorRate": (
        "warning",
        5,
        "device_rates",
        _value_above(_packet_error_ratio("Tx"), 0.05),
    ),
}


def _alert_ctes(rule_names: list[str], condition: str = "true") -> str:
    evaluations = " UNION ALL ".join(
        f"""SELECT series_key, eval_ts, '{name}' AS alertname, '{severity}' AS severity,
                   INTERVAL {hold_minutes} MINUTE AS hold, {value} AS alert_value FROM {table}"""
        for name, (severity, hold_minutes, table, value) in _RULES.items()
        if name in rule_names
    )
    return f"""
    {series_ctes(condition)},
    device_rates AS (
        SELECT {label_key("MAP {'instance': instance}")} AS series_key, eval_ts, v
        FROM (
            SELECT instance, eval_ts, map_from_entries(list((metric, total))) AS v
            FROM (SELECT instance, eval_ts, metric, sum(rate) AS total FROM rates
                  WHERE job LIKE 'snmp%' GROUP BY ALL)
            GROUP BY ALL
        )
    ),
    hits AS (
        SELECT *, lag(eval_ts) OVER (PARTITION BY alertname, series_key ORDER BY eval_ts)
                      IS DISTINCT FROM eval_ts - INTERVAL 30 SECOND AS starts_run
        FROM ({evaluations}) WHERE alert_value IS NOT NULL
    ),
    alerts AS (
        SELECT series_key, eval_ts, alertname, severity,
               max(eval_ts) FILTER (starts_run)
                   OVER (PARTITION BY alertname, series_key ORDER BY eval_ts) AS active_since,
               if(eval_ts >= active_since + hold, 'firing', 'pending') AS state, alert_value
        FROM hits
    ),
    episodes AS (
        SELECT alertname, series_key, active_since, severity,
               min(eval_ts) FILTER (state = 'firing') AS fired_at,
               CASE WHEN max(eval_ts) + INTERVAL 30 SECOND <= (SELECT max(ts) FROM reports)
                    THEN max(eval_ts) + INTERVAL 30 SECOND END AS ended_at,
               arg_max(alert_value, eval_ts) AS last_value
        FROM alerts GROUP BY alertname, series_key, active_since, severity
    )
    """


def _active_alerts(rule_name: str) -> str:
    return f"{_alert_ctes([rule_name])} SELECT * FROM alerts"


INTERFACE_UTILIZATION_ALERTS = _active_alerts("InterfaceUtilizationHigh")
PACKET_ERROR_ALERTS = _active_alerts("PacketErrorsHigh")
CPU_UTILIZATION_ALERTS = _active_alerts("CPUUtilizationHigh")
INTERFACE_FLAPPING_ALERTS = _active_alerts("InterfaceFlapping")
DROPPED_PACKET_ALERTS = _active_alerts("DroppedPacketsHigh")
DEVICE_DOWN_ALERTS = _active_alerts("SNMPDeviceDown")
SNMP_DOWN_ALERTS = _active_alerts("SNMPDown")
WIFI_RX_ALERTS = _active_alerts("SNMPUbiquitiRxErrorRate")
WIFI_TX_ALERTS = _active_alerts("SNMPUbiquitiTxErrorRate")

ALERT_EPISODES = f"""
    {_alert_ctes(list(_RULES))}
    SELECT *, if(ended_at IS NULL, if(fired_at IS NULL, 'pending', 'firing'),
                 if(fired_at IS NULL, 'cancelled', 'resolved')) AS outcome
    FROM episodes
"""

CONTINUED_EPISODES = f"""
    SELECT episode.*,
           CASE WHEN active_since > middle THEN NULL WHEN ended_at <= middle THEN outcome
                WHEN fired_at <= middle THEN 'firing' ELSE 'pending' END AS first_outcome
    FROM ({ALERT_EPISODES}) episode, (
        SELECT make_timestamp((epoch_us(min(ts)) + epoch_us(max(ts))) // 60000000 * 30000000)
            AS middle
        FROM metric_samples
    )
"""

ANNOTATED_ALERTS = f"""
    {_alert_ctes(list(_RULES))},
    texts(alertname, summary, description) AS (VALUES
        ('InterfaceUtilizationHigh', 'High Interface Utilization',
         'Interface utilization exceeds 90% on <i> for more than 5 minutes.'),
        ('PacketErrorsHigh', 'High Packet Errors',
         'Packet errors exceed 2% on <i> for more than 5 minutes.'),
        ('CPUUtilizationHigh', 'High CPU Utilization',
         'CPU utilization exceeds 90% on <i> for more than 10 minutes.'),
        ('InterfaceFlapping', 'Interface Flapping Detected',
         'Interface is flapping (more than 5 state changes within 2 minutes) on <i>.'),
        ('DroppedPacketsHigh', 'High Dropped Packets',
         'Dropped packets exceed 1% of total traffic on <i>.'),
        ('SNMPDeviceDown', 'SNMP Device <i> is Down', 'No SNMP response for more than 10 minutes.'),
        ('SNMPDown', 'SNMP device down.', 'SNMP device <i> from job <j> is down.'),
        ('SNMPUbiquitiRxErrorRate', 'High input error rate.',
         'Access point <i> from job <j> has input error rate > 20%.'),
        ('SNMPUbiquitiTxErrorRate', 'High output error rate.',
         'Access point <i> from job <j> has output error rate > 5%.')
    ),
    label_sets AS (
        SELECT series_key, instance, job FROM samples
        UNION SELECT {label_key("MAP {'instance': instance}")}, instance, '' FROM samples
    )
    SELECT alertname, series_key, fired_at, severity, replace(summary, '<i>', instance) AS summary,
           replace(replace(description, '<j>', job), '<i>', instance) AS description
    FROM episodes JOIN texts USING (alertname) JOIN label_sets USING (series_key)
    WHERE fired_at IS NOT NULL
"""

FINAL_STATE_CHANGES = f"""
    {_alert_ctes(list(_RULES), "received_at <= metric_samples.ts + INTERVAL 10 MINUTE")}
    SELECT * FROM (
        SELECT alertname, series_key, unnest([active_since, fired_at, ended_at]) AS change_ts,
               unnest(['pending', 'firing', if(fired_at IS NULL, 'cancelled', 'resolved')])
                   AS state,
               active_since, severity
        FROM episodes
    )
    WHERE change_ts < (SELECT max(ts) - INTERVAL 10 MINUTE FROM reports)
"""

_POSTS = f"""
    SELECT DISTINCT post_seq, {to_utc("received_at")} AS received_at, alertname,
           {label_key("labels")} AS alert_key,
           if(labels['severity'] IN ('pending_ai', 'ai_processed', 'critical', 'auto_remediate'),
              labels['severity'], 'default') AS route,
           CASE route WHEN 'ai_processed' THEN 'history' WHEN 'critical' THEN 'orchestration'
                      WHEN 'auto_remediate' THEN 'automation' ELSE 'analysis' END AS receiver,
           {to_utc("coalesce(ends_at, alert_posts.received_at + INTERVAL 5 MINUTE)")} AS expires_at
    FROM alert_posts
"""

ROUTED_POSTS = f"SELECT * EXCLUDE (expires_at) FROM ({_POSTS})"

ACTIVE_PERIODS = f"""
    WITH posts AS ({_POSTS}),
    reigns AS (
        SELECT *, least(expires_at, lead(received_at) OVER (
                      PARTITION BY alertname, alert_key ORDER BY received_at, post_seq)) AS until
        FROM posts QUALIFY until > received_at
    ),
    numbered AS (
        SELECT *, count(*) FILTER (opens)
                      OVER (PARTITION BY alertname, alert_key ORDER BY received_at) AS period
        FROM (
            SELECT *, lag(until) OVER (PARTITION BY alertname, alert_key ORDER BY received_at)
                          IS DISTINCT FROM received_at AS opens
            FROM reigns
        )
    ),
    periods AS (
        SELECT alertname, alert_key, min(received_at) AS active_from, max(until) AS active_to
        FROM numbered GROUP BY alertname, alert_key, period
    )
    SELECT alertname, alert_key, active_from, active_to, count(*) AS posts, route, receiver
    FROM periods JOIN posts USING (alertname, alert_key)
    WHERE received_at >= active_from AND received_at < active_to
    GROUP BY ALL
"""
