"""DuckDB SQL versions of the series queries, computed directly from each sliding window's samples."""

from wiresift.queries.shared_sql import label_key, to_utc

_ALL_LABELS = "map_concat(coalesce(labels, MAP {}), MAP {'instance': instance})"


def series_ctes(condition: str = "true") -> str:
    """Build the shared CTEs over the reported samples that match ``condition``."""
    return f"""
    WITH reports AS (SELECT * REPLACE ({to_utc("ts")} AS ts) FROM metric_samples WHERE {condition}),
    samples AS (
        SELECT metric, {label_key(_ALL_LABELS)} AS series_key, ts, kind, sample_value, sample_seq,
               instance, labels, coalesce(labels['job'], '') AS job
        FROM reports WHERE sample_value IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY metric, series_key, ts ORDER BY sample_seq) = 1
    ),
    in_range AS (
        SELECT * EXCLUDE (labels) FROM (
            SELECT *, unnest(generate_series(time_bucket(INTERVAL 30 SECOND, ts),
                                             ts + INTERVAL 5 MINUTE, INTERVAL 30 SECOND)) AS eval_ts
            FROM samples
        )
        WHERE ts <= eval_ts AND ts > eval_ts - INTERVAL 5 MINUTE
          AND eval_ts <= (SELECT max(ts) FROM reports)
    ),
    points AS (
        SELECT metric, series_key, job, eval_ts, max(ts) AS sample_ts,
               arg_max(sample_value, ts) AS sample_value
        FROM in_range GROUP BY ALL
    ),
    rates AS (
        SELECT metric, series_key, instance, job, eval_ts,
               if(v[1] < v[2] AND NOT isnan(v[2]), v[1], v[1] - v[2])
                   / ((t[1] - t[2]) / 1e6) AS rate
        FROM (
            SELECT metric, series_key, instance, job, eval_ts, arg_max(sample_value, ts, 2) AS v,
                   max(epoch_us(ts), 2) AS t
            FROM in_range WHERE kind = 'counter' GROUP BY ALL HAVING count(*) >= 2
        )
    ),
    status_changes AS (
        SELECT series_key, eval_ts, len(v) AS samples,
               len([i FOR i IN range(1, len(v)) IF v[i] <> v[i + 1]]) AS changes
        FROM (
            SELECT series_key, eval_ts, list(sample_value ORDER BY ts) AS v FROM in_range
            WHERE metric = 'ifOperStatus' AND ts > eval_ts - INTERVAL 2 MINUTE GROUP BY ALL
        )
    ),
    operands AS (
        SELECT series_key, job, eval_ts, map_from_entries(list((metric, sample_value))) AS v
        FROM points GROUP BY ALL
    )
    """


_SERIES_CTES = series_ctes()

MERGED_SAMPLES = f"""
    {_SERIES_CTES} SELECT metric, series_key, ts, kind, sample_value, sample_seq FROM samples
"""

EXPOSED_SERIES = f"""
    {_SERIES_CTES}
    SELECT metric || '{{' || series_key || '}}' AS series_text, ts, sample_value FROM samples
"""

SELECTED_SAMPLES = f"""
    {_SERIES_CTES}
    SELECT * FROM (
        SELECT unnest([
                   CASE WHEN metric = 'up' AND job = 'snmp' THEN 'snmp_up' END,
                   CASE WHEN metric = 'up' AND job LIKE 'snmp%' THEN 'any_snmp_up' END,
                   CASE WHEN metric = 'ifOperStatus' AND labels['ifName'] LIKE 'ge-%'
                             AND job = 'snmp' THEN 'ge_status' END,
                   CASE WHEN metric = 'up' AND coalesce(labels['site'], '') = '' THEN 'no_site' END
               ]) AS selector,
               metric, series_key, ts, sample_value
        FROM samples
    )
    WHERE selector IS NOT NULL
"""

ALIGNED_POINTS = f"{_SERIES_CTES} SELECT * EXCLUDE (job) FROM points"

COMBINED_POINTS = f"""
    {_SERIES_CTES}
    SELECT * FROM (
        SELECT unnest(['total_octets', 'discard_ratio']) AS operation, series_key, eval_ts,
               unnest([v['ifHCInOctets'] + v['ifHCOutOctets'],
                       v['ifOutDiscards'] / v['ifHCOutOctets']]) AS result
        FROM operands
    )
    WHERE result IS NOT NULL
"""

FILTERED_POINTS = f"""
    {_SERIES_CTES}
    SELECT CASE WHEN metric = 'hrProcessorLoad' AND sample_value > 90 AND NOT isnan(sample_value)
                    THEN 'busy'
                WHEN metric = 'up' AND sample_value = 0 THEN 'down'
                WHEN metric = 'ifOperStatus' AND sample_value <> 1 THEN 'not_running'
           END AS comparison, series_key, eval_ts, sample_value
    FROM points WHERE comparison IS NOT NULL
"""

UNION_POINTS = f"""
    {_SERIES_CTES}
    SELECT series_key, eval_ts, if(metric = 'ifInDiscards', 'left', 'right') AS side, sample_value
    FROM points
    WHERE metric IN ('ifInDiscards', 'ifOutDiscards') AND sample_value > 0
      AND NOT isnan(sample_value)
    QUALIFY row_number() OVER (PARTITION BY series_key, eval_ts ORDER BY side) = 1
"""

STATUS_CHANGES = f"{_SERIES_CTES} SELECT * FROM status_changes"

INSTANT_RATES = f"{_SERIES_CTES} SELECT metric, series_key, eval_ts, rate FROM rates"

SUMMED_RATES = f"""
    {_SERIES_CTES}
    SELECT metric, instance, eval_ts, sum(rate) AS total_rate, count(*) AS series_count
    FROM rates GROUP BY ALL
"""

INTERFACE_UTILIZATION = f"""
    {_SERIES_CTES}
    SELECT series_key, count(*) AS evaluations, avg(used) AS mean_utilization,
           max(used) AS peak_utilization, count(*) FILTER (used > 0.9) AS busy_evaluations
    FROM (
        SELECT series_key, 8 * (inbound.rate + outbound.rate) / speed.sample_value AS used
        FROM rates inbound
        JOIN rates outbound USING (series_key, eval_ts)
        JOIN points speed USING (series_key, eval_ts)
        WHERE inbound.metric = 'ifHCInOctets' AND outbound.metric = 'ifHCOutOctets'
          AND speed.metric = 'ifSpeed' AND speed.sample_value > 0
    )
    WHERE isfinite(used) GROUP BY series_key
"""
