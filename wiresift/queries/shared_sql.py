"""DuckDB expression builders shared by the ``*_sql`` modules. Timestamps are timezone-naive UTC."""

_DATETIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"


def to_utc(column: str) -> str:
    """Convert a timezone-aware timestamp to a naive UTC timestamp."""
    return f"timezone('UTC', {column})"


def try_parse_timestamp(text: str, zone: str = "UTC") -> str:
    """Parse an ISO 8601 string as a UTC timestamp, or null if it is invalid."""
    return f"""CASE
        WHEN regexp_full_match({text}, '{_DATETIME_PATTERN}')
            THEN {to_utc(f"timezone('{zone}', try_cast({text} AS TIMESTAMP))")}
        WHEN regexp_full_match({text}, '{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}')
            THEN {to_utc(f"try_cast({text} AS TIMESTAMPTZ)")}
    END"""


def strict_json(text: str) -> str:
    """Keep valid JSON, else null. DuckDB alone accepts trailing commas, NaN and infinities."""
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return f"CASE WHEN json_valid({text}) AND NOT {is_nonstandard} THEN {text} END"


def json_string(value: str, path: str) -> str:
    """Extract the value at ``path`` if it is a JSON string, otherwise null."""
    return f"CASE WHEN json_type({value}, '{path}') = 'VARCHAR' THEN ({value} ->> '{path}') END"


def json_int(value: str, path: str) -> str:
    """Extract the value at ``path`` if it is a 32-bit JSON integer, otherwise null."""
    is_integer = f"json_type({value}, '{path}') IN ('BIGINT', 'UBIGINT')"
    return (
        f"CASE WHEN {is_integer} THEN try_cast(({value} ->> '{path}') AS INTEGER) END"
    )


def severity_name(code: str, default: str) -> str:
    """Map a syslog severity code to its name."""
    return f"""CASE {code}
        WHEN 0 THEN 'emergency' WHEN 1 THEN 'alert' WHEN 2 THEN 'critical' WHEN 3 THEN 'error'
        WHEN 4 THEN 'warning' WHEN 5 THEN 'notice' WHEN 6 THEN 'informational' WHEN 7 THEN 'debug'
        ELSE '{default}'
    END"""


def label_key(labels: str) -> str:
    """Serialize a label map to its canonical string."""
    escaped = (
        r"""replace(replace(replace(e.value, '\', '\\'), '"', '\"'), chr(10), '\n')"""
    )
    entries = f"list_sort(map_entries({labels}))"
    pairs = (
        f"""[e.key || '="' || {escaped} || '"' FOR e IN {entries} IF e.value <> '']"""
    )
    return f"coalesce(array_to_string({pairs}, ','), '')"


def file_lines(file_format: str) -> str:
    """Split landed files of the given format into numbered lines."""
    return rf"""
        SELECT file_id, {to_utc("landed_at")} AS landed_at, source_host, unnest(lines) AS line,
               generate_subscripts(lines, 1)::INTEGER AS line_no
        FROM (SELECT *, regexp_split_to_array(file_body, '\r?\n') AS lines
              FROM landed_files WHERE file_format = '{file_format}')
    """
