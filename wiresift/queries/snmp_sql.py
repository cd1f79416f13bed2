"""DuckDB SQL versions of the SNMP queries, except those that decode indexes or repair invalid UTF-8."""

from wiresift.queries.shared_sql import file_lines, label_key, to_utc

_READINGS = f"(SELECT * REPLACE ({to_utc('ts')} AS ts) FROM snmp_pdus)"
_SCRAPES = f"(SELECT * REPLACE ({to_utc('ts')} AS ts) FROM snmp_scrapes)"
_HAS_VALUE = "wire_type NOT IN ('NoSuchObject', 'NoSuchInstance')"
_LATEST_READINGS = f"""(
    SELECT * FROM {_READINGS} WHERE {_HAS_VALUE}
    QUALIFY pdu_seq = max(pdu_seq) OVER (PARTITION BY instance, module_name, ts, oid)
)"""
_SCALE_AND_OFFSET = "* if(value_scale = 0, 1, value_scale) + value_offset"
_NUMERIC_VALUE = f"""
    coalesce(if(wire_type = 'Counter64', int_value::HUGEINT % 9007199254740992, int_value::HUGEINT)
             ::DOUBLE, float_value, 0) {_SCALE_AND_OFFSET}
"""
_IS_NUMERIC = "metric_type IN ('counter', 'gauge', 'Float', 'Double')"


def _join_catalog(catalog: str = "snmp_metrics") -> str:
    return f"""(
        SELECT reading.*, entry.* EXCLUDE (module_name, oid), entry.oid AS metric_oid,
               reading.oid[length(entry.oid) + 2:] AS index_arcs
        FROM {_LATEST_READINGS} reading JOIN {catalog} entry
          ON reading.module_name = entry.module_name
         AND starts_with(reading.oid || '.', entry.oid || '.')
        QUALIFY row_number() OVER (PARTITION BY pdu_seq ORDER BY length(entry.oid)) = 1
    )"""


def _octets_to_int(first: str, count: int = 1) -> str:
    hex_digits = f"substr(hex(bytes_value), 2 * ({first}) - 1, {2 * count})"
    return f"try_cast('0x' || {hex_digits} AS BIGINT)"


WALK_READINGS = rf"""
    SELECT file_id, line_no, oid,
           MAP {{'2': 'Integer', '65': 'Counter32', '66': 'Gauge32', '67': 'TimeTicks',
                 '70': 'Counter64', '6': 'ObjectIdentifier', '64': 'IPAddress',
                 '4': 'OctetString', '4x': 'OctetString'}}[tag] AS wire_type,
           CASE WHEN tag IN ('2', '65', '66', '67', '70')
                     AND regexp_full_match(bare, '-?\d{{1,20}}')
                THEN try_cast(bare AS DECIMAL(20, 0)) END AS int_value,
           CASE WHEN tag IN ('6', '64') THEN content END AS text_value,
           CASE WHEN tag = '4' THEN encode(content)
                WHEN tag = '4x' AND regexp_full_match(content, '([0-9a-fA-F]{{2}})*')
                    THEN try(unhex(content)) END AS bytes_value
    FROM (
        SELECT *, part[1] AS oid, split_part(part[2], ':', 1) AS tag,
               line[length(part[1]) + length(part[2]) + 3:] AS rest,
               [regexp_replace(setting, '^\w+=', '') FOR setting IN string_split(rest, ',')
                IF regexp_matches(setting, '^(initial|value)=')][1] AS constant,
               if(contains(part[2], ':'), constant, rest) AS content,
               trim(string_split(content, '#')[1], ' ') AS bare
        FROM (SELECT *, string_split(line, '|') AS part FROM ({file_lines("snmprec")}))
        WHERE len(part) >= 3 AND regexp_full_match(part[1], '\d+(\.\d+)*')
    )
    WHERE int_value IS NOT NULL OR text_value IS NOT NULL OR bytes_value IS NOT NULL
"""

_TARGET_LABELS = """map_concat(
    coalesce(labels, MAP {}),
    MAP {'job': coalesce(nullif(labels['job'], ''), 'snmp'), 'instance': instance}
)"""

_CURRENT_TARGETS = """(
    SELECT * FROM snmp_targets QUALIFY target_seq = max(target_seq) OVER (PARTITION BY instance)
)"""

UP_SAMPLES = f"""
    SELECT instance, ts, 'up' AS metric, {label_key(_TARGET_LABELS)} AS series_key, sample_value
    FROM (SELECT instance, ts, min(ok::DOUBLE) AS sample_value FROM {_SCRAPES} GROUP BY ALL)
    LEFT JOIN {_CURRENT_TARGETS} USING (instance)
"""

SCRAPE_HEALTH = f"""
    SELECT instance, module_name, ts, ok::INTEGER AS up,
           CASE WHEN ok THEN (
               SELECT count(*) FROM {_READINGS} reading
               WHERE reading.instance = scrape.instance AND reading.ts = scrape.ts
                 AND reading.module_name = scrape.module_name AND {_HAS_VALUE}
           ) END AS pdus_returned,
           packets_sent, packets_retried, walk_seconds, total_seconds
    FROM {_SCRAPES} scrape
"""

_MODULE_LABEL = (
    "MAP {if(labels['module'] <> '', 'exported_module', 'module'): module_name}"
)

HEALTH_SAMPLES = f"""
    SELECT series_key, ts, 'snmp_scrape_' || figure AS metric, sample_value
    FROM (
        SELECT {label_key(f"map_concat({_MODULE_LABEL}, {_TARGET_LABELS})")} AS series_key, ts,
               walk_seconds AS walk_duration_seconds, total_seconds AS duration_seconds,
               packets_sent, packets_retried, pdus_returned
        FROM ({SCRAPE_HEALTH}) LEFT JOIN {_CURRENT_TARGETS} USING (instance)
        WHERE up = 1
    ) UNPIVOT (sample_value FOR figure IN (COLUMNS(* EXCLUDE (series_key, ts))))
"""

CATALOG_COVERAGE = f"""
    WITH matched AS {_join_catalog()}
    SELECT entry.module_name, entry.oid AS metric_oid, entry.metric, count(pdu_seq) AS readings,
           count(DISTINCT instance) AS devices, max(ts) AS last_ts
    FROM snmp_metrics entry
    LEFT JOIN matched ON matched.module_name = entry.module_name AND matched.metric_oid = entry.oid
    GROUP BY ALL
    UNION ALL
    SELECT module_name, '', NULL, count(*), count(DISTINCT instance), max(ts)
    FROM {_LATEST_READINGS} ANTI JOIN matched USING (pdu_seq) GROUP BY module_name
"""

SELECTED_READINGS = f"""
    SELECT pdu_seq, instance, module_name, ts, oid, wire_type
    FROM {_READINGS} JOIN snmp_modules USING (module_name)
    LEFT JOIN {_SCRAPES} USING (instance, module_name, ts)
    WHERE {_HAS_VALUE} AND ok IS NOT FALSE
      AND (list_contains(get_oids, oid)
           OR list_bool_or([starts_with(oid || '.', root || '.') FOR root IN walk_oids]))
"""

STATICALLY_FILTERED_READINGS = f"""
    WITH entries AS (SELECT module_name, unnest(static_filters) AS entry FROM snmp_modules),
    restrictions AS (
        SELECT module_name, unnest(entry.targets) AS restricted, entry.indices FROM entries
        UNION ALL
        SELECT module_name, oid, entry.indices FROM entries JOIN snmp_metrics USING (module_name)
        WHERE list_has_any(entry.targets, [lookup.oid FOR lookup IN lookups])
    )
    SELECT pdu_seq, instance, module_name, ts, oid FROM {_READINGS}
    WHERE pdu_seq NOT IN (
        SELECT pdu_seq FROM snmp_pdus JOIN restrictions USING (module_name)
        WHERE starts_with(oid, restricted || '.') GROUP BY pdu_seq, restricted
        HAVING NOT bool_or(list_contains(indices, oid[length(restricted) + 2:]))
    )
"""

DYNAMICALLY_FILTERED_READINGS = f"""
    WITH filters AS (
        SELECT module_name, unnest(dynamic_filters) AS entry,
               generate_subscripts(dynamic_filters, 1) AS filter_no
        FROM snmp_modules
    ),
    allowed AS (
        SELECT instance, module_name, ts, filter_no, string_split(oid, '.')[-1] AS arc
        FROM (
            SELECT *, coalesce(int_value::VARCHAR, text_value, decode(bytes_value, 'replace'), '')
                          AS text
            FROM snmp_pdus
        ) JOIN filters USING (module_name)
        WHERE starts_with(oid, entry.oid || '.')
          AND list_bool_or([regexp_matches(text, regex) FOR regex IN entry.regexes])
    ),
    governed AS (
        SELECT pdu_seq, instance, module_name, ts, filter_no, oid[length(target) + 2:] AS arc
        FROM snmp_pdus
        JOIN (SELECT *, unnest(entry.targets) AS target FROM filters) USING (module_name)
        LEFT JOIN snmp_scrapes USING (instance, module_name, ts)
        WHERE starts_with(oid, target || '.')
          AND list_contains(failed_filter_oids, entry.oid) IS NOT TRUE
        QUALIFY filter_no = max(filter_no) OVER (PARTITION BY pdu_seq, target)
    )
    SELECT pdu_seq, instance, module_name, ts, oid FROM {_READINGS}
    WHERE pdu_seq NOT IN (
        SELECT pdu_seq
        FROM governed ANTI JOIN allowed USING (instance, module_name, ts, filter_no, arc)
    )
"""

MATCHED_READINGS = f"""
    SELECT pdu_seq, instance, module_name, ts, oid, metric, metric_type, index_arcs
    FROM {_join_catalog()}
"""

_OVERRIDDEN_CATALOG = """(
    SELECT entry.module_name, oid,
           regexp_replace(coalesce(nullif(change.new_name, ''), metric), '[^A-Za-z0-9_]', '_', 'g')
               AS metric,
           coalesce(nullif(change.new_type, ''), metric_type) AS metric_type,
           coalesce(nullif(change.new_help, ''), help_text) AS help_text,
           coalesce(change.value_scale, value_scale) AS value_scale,
           coalesce(change.value_offset, value_offset) AS value_offset
    FROM snmp_metrics entry LEFT JOIN (
        SELECT module_name, unnest(overrides) AS change, generate_subscripts(overrides, 1) AS place
        FROM snmp_modules
    ) changes ON changes.module_name = entry.module_name AND change.metric IN (entry.metric, oid)
    QUALIFY row_number() OVER (PARTITION BY entry.module_name, oid ORDER BY place DESC) = 1
        AND change.ignored IS NOT TRUE
)"""

OVERRIDDEN_READINGS = f"""
    SELECT pdu_seq, instance, ts, metric, metric_type, help_text,
           CASE WHEN {_IS_NUMERIC} THEN {_NUMERIC_VALUE} END AS sample_value
    FROM {_join_catalog(_OVERRIDDEN_CATALOG)}
"""

NUMERIC_SAMPLES = f"""
    SELECT pdu_seq, instance, ts, metric, index_arcs,
           if(metric_type = 'counter', 'counter', 'gauge') AS kind, {_NUMERIC_VALUE} AS sample_value
    FROM {_join_catalog()} WHERE {_IS_NUMERIC}
"""

TIMESTAMP_SAMPLES = f"""
    SELECT pdu_seq, instance, ts, metric, whole_seconds {_SCALE_AND_OFFSET} AS sample_value
    FROM (
        SELECT *, try(decode(bytes_value)) AS text,
               CASE metric_type
               WHEN 'NTPTimeStamp'
                   THEN if(octet_length(bytes_value) >= 8, {_octets_to_int("1", 4)} - 2208988800, NULL)
               WHEN 'DateAndTime' THEN epoch(try_strptime(
                       concat_ws(' ', {_octets_to_int("1", 2)}, {", ".join(map(_octets_to_int, "34567"))}),
                       '%Y %m %d %H %M %S'))
                   - CASE octet_length(bytes_value) WHEN 8 THEN 0 WHEN 11 THEN
                         MAP {{43: 1, 45: -1}}[{_octets_to_int("9")}]
                         * ({_octets_to_int("10")} * 3600 + {_octets_to_int("11")} * 60) END
               WHEN 'ParseDateAndTime' THEN epoch(CASE
                   WHEN datetime_pattern = '%m/%d/%Y' AND length(text) = 10
                       THEN try_strptime(text, '%m/%d/%Y')
                   WHEN datetime_pattern = '%a %b %d %H:%M:%S %Y' AND length(text) = 24
                       THEN try_strptime(text, '%a %b %d %H:%M:%S %Y') END)
               END AS whole_seconds
        FROM {_join_catalog()}
    )
    WHERE whole_seconds IS NOT NULL
"""

_ENUM_READINGS = f"""(
    SELECT *, coalesce(int_value, 0) AS code,
           coalesce(enum_values[try_cast(code AS INTEGER)], code::VARCHAR) AS current_state
    FROM {_join_catalog()}
)"""

ENUM_INFO_SAMPLES = f"""
    SELECT pdu_seq, instance, ts, reading.metric || '_info' AS metric, reading.metric AS label_name,
           current_state AS label_value, 1::DOUBLE AS sample_value
    FROM {_ENUM_READINGS} reading WHERE metric_type = 'EnumAsInfo'
"""

ENUM_STATE_SAMPLES = f"""
    SELECT pdu_seq, instance, ts, metric, metric AS label_name, label_value,
           (label_value = current_state)::DOUBLE AS sample_value
    FROM (
        SELECT *, unnest(list_distinct(map_values(enum_values) || [current_state])) AS label_value
        FROM {_ENUM_READINGS} WHERE metric_type = 'EnumAsStateSet'
    )
"""

BIT_FLAG_SAMPLES = f"""
    SELECT pdu_seq, instance, ts, metric, bit_no, metric AS label_name, label_value,
           ((coalesce({_octets_to_int("bit_no // 8 + 1")}, 0) >> (7 - bit_no % 8)) & 1)::DOUBLE
               AS sample_value
    FROM (
        SELECT *, unnest(map_keys(enum_values)) AS bit_no,
               unnest(map_values(enum_values)) AS label_value
        FROM {_join_catalog()} WHERE metric_type = 'Bits' AND bytes_value IS NOT NULL
    )
"""
