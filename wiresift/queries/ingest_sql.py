"""DuckDB SQL for the ingest queries."""

from wiresift.queries.shared_sql import (
    json_string,
    strict_json,
    to_utc,
    try_parse_timestamp,
)

_TRIM_PATTERN = r"^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$"

VALIDATED_LINES = f"""
    SELECT batch_seq, line_no,
           CASE WHEN parsed IS NULL THEN 'invalid_json'
                WHEN json_type(parsed, ['$._index', '$._id', '$._source'])
                    IS NOT DISTINCT FROM ['VARCHAR', 'VARCHAR', 'OBJECT'] THEN 'valid'
                ELSE 'invalid_envelope' END AS verdict,
           CASE WHEN verdict = 'valid' THEN (parsed ->> '_index') END AS doc_index,
           CASE WHEN verdict = 'valid' THEN (parsed ->> '_id') END AS doc_id, line
    FROM (
        SELECT *, regexp_replace(piece, '{_TRIM_PATTERN}', '', 'g') AS line,
               {strict_json("line")} AS parsed
        FROM (
            SELECT batch_seq, unnest(pieces) AS piece,
                   generate_subscripts(pieces, 1)::INTEGER AS line_no
            FROM (
                SELECT batch_seq,
                       string_split(regexp_replace(batch_body, '{_TRIM_PATTERN}', '', 'g'), chr(10))
                           AS pieces
                FROM ingest_batches
            )
        )
    )
    WHERE line <> ''
"""

_ACCEPTED_CTES = f"""
    WITH RECURSIVE lines AS MATERIALIZED ({VALIDATED_LINES}),
    accepted AS MATERIALIZED (
        SELECT lines.*, received_at, strftime({to_utc("received_at")}, '%Y/%m/%d/%H') AS folder,
               row_number() OVER copies AS copy_no, first(line) OVER copies AS first_line
        FROM lines JOIN ingest_batches USING (batch_seq)
        WHERE batch_seq NOT IN (SELECT batch_seq FROM lines WHERE verdict <> 'valid')
        WINDOW copies AS (PARTITION BY doc_index, doc_id ORDER BY batch_seq, line_no)
    )
"""

ARCHIVED_DOCUMENTS = f"""
    {_ACCEPTED_CTES}
    SELECT doc_index, doc_id, batch_seq, line_no, folder, line FROM accepted WHERE copy_no = 1
"""

DOCUMENT_LOGS = f"""
    SELECT * EXCLUDE (source, clock), strftime(clock, '%Y-%m-%d') AS day,
           strftime(clock, '%H-') || strftime(clock + INTERVAL 1 HOUR, '%H') AS hour_window,
           source ->> 'message' AS message, source ->> 'level' AS level_text,
           source ->> 'value' AS value_text, source ->> '$.host.ip' AS host_ip,
           source ->> '$.host.name' AS host_name,
           CASE WHEN json_type(source, 'tags') = 'ARRAY' THEN source ->> '$.tags[*]'
                WHEN (source ->> 'tags') IS NOT NULL THEN [source ->> 'tags'] END AS tags
    FROM (
        SELECT doc_index, doc_id, {to_utc("received_at")} AS indexed_at, line -> '_source' AS source,
               {try_parse_timestamp(json_string("source", '$."@timestamp"'))} AS event_ts,
               timezone('Asia/Dhaka', timezone('UTC', event_ts)) AS clock
        FROM ({ARCHIVED_DOCUMENTS}) JOIN ingest_batches USING (batch_seq)
    )
"""

RESUMED_ARCHIVE = f"""
    SELECT *, if(batch_seq <= (SELECT (min(batch_seq) + max(batch_seq)) // 2 FROM ingest_batches),
                 1, 2) AS run_no
    FROM ({ARCHIVED_DOCUMENTS})
"""

RECEIPTS = f"""
    {_ACCEPTED_CTES},
    counts AS (
        SELECT batch_seq, count(*) AS received, count(*) FILTER (copy_no = 1) AS written,
               count(*) FILTER (copy_no > 1) AS skipped, max(folder) FILTER (copy_no = 1) AS folder
        FROM accepted GROUP BY batch_seq
    ),
    faults AS (
        SELECT batch_seq, min(line_no) AS error_line, arg_min(verdict, line_no) AS verdict
        FROM lines WHERE verdict <> 'valid' GROUP BY batch_seq
    )
    SELECT batch_seq, received IS NOT NULL AS ok, received, written, skipped, folder, error_line,
           CASE WHEN NOT ok THEN coalesce(verdict, 'empty_body') END AS error
    FROM ingest_batches LEFT JOIN counts USING (batch_seq) LEFT JOIN faults USING (batch_seq)
"""

SKIPPED_DOCUMENTS = f"""
    {_ACCEPTED_CTES}
    SELECT doc_index, doc_id, min(batch_seq) AS batch_seq, arg_min(line_no, copy_no) AS line_no,
           count(*) - 1 AS skipped, count(*) FILTER (line <> first_line) AS differing,
           max(accepted.batch_seq) AS last_batch_seq
    FROM accepted GROUP BY doc_index, doc_id HAVING count(*) > 1
"""

DOCUMENTS_BEYOND_HORIZON = f"""
    {_ACCEPTED_CTES},
    ordered AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY received_at, batch_seq, line_no) AS place
        FROM accepted
    ),
    written AS (
        SELECT doc_index, doc_id, min(place) AS place, min(received_at) AS written_at
        FROM ordered GROUP BY doc_index, doc_id
        UNION ALL
        SELECT doc_index, doc_id, min(ordered.place), min(received_at)
        FROM written JOIN ordered USING (doc_index, doc_id)
        WHERE received_at >= written_at + INTERVAL 1 HOUR GROUP BY doc_index, doc_id
    )
    SELECT doc_index, doc_id, batch_seq, line_no, folder, line
    FROM ordered WHERE place IN (SELECT place FROM written)
"""

LATEST_CURSORS = f"""
    SELECT DISTINCT ON (stream_name) stream_name, last_ingested_iso, update_seq,
           {to_utc("received_at")} AS received_at
    FROM cursor_updates ORDER BY stream_name, update_seq DESC
"""

CURSOR_LAG = f"""
    SELECT stream_name, cursor_ts, count(doc_id) AS documents,
           count(doc_id) - count(doc_ts) AS undated, max(doc_ts) AS newest_ts,
           CASE WHEN cursor_ts IS NOT NULL THEN count(*) FILTER (doc_ts > cursor_ts) END
               AS beyond_cursor
    FROM (
        SELECT stream_name, {try_parse_timestamp("last_ingested_iso")} AS cursor_ts FROM ({LATEST_CURSORS})
    ) FULL JOIN (
        SELECT doc_index AS stream_name, doc_id,
               {try_parse_timestamp(json_string("line", '$._source."@timestamp"'))} AS doc_ts
        FROM ({ARCHIVED_DOCUMENTS})
    ) USING (stream_name)
    GROUP BY stream_name, cursor_ts
"""
