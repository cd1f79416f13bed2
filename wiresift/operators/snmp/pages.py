"""Render each poll's samples as a metrics page in the Prometheus text exposition format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiresift.functions.text import non_finite_text, replace_each
from wiresift.relational import first_per_key

POLL_KEY = ("instance", "ts")
LINES_PER_PART = 10_000

_HELP_ESCAPES = [("\\", "\\\\"), ("\n", "\\n")]


def render_page_lines(samples: DataFrame) -> DataFrame:
    """Return one row per line of each poll's metrics page. ``samples`` must include ``help_text``.

    Lines are ordered by metric and then by labels, with HELP and TYPE lines before each metric's
    first sample. Duplicate samples and conflicting metadata resolve to the lowest ``pdu_seq``.
    """
    columns = (
        *POLL_KEY,
        "metric",
        "series_key",
        "pdu_seq",
        "kind",
        "help_text",
        "sample_value",
    )
    deduplicated = first_per_key(samples.select(*columns), columns[:4], ["pdu_seq"])
    poll_window = Window.partitionBy(*POLL_KEY)
    metric = F.col("metric")
    by_series = poll_window.orderBy("metric", "series_key")
    by_metric = poll_window.orderBy("metric")
    metric_frame = by_metric.rangeBetween(Window.currentRow, Window.currentRow)
    numbered = deduplicated.withColumns(
        {
            "number": F.row_number().over(by_series)
            + 2 * F.dense_rank().over(by_metric),
            "opens_metric": ~F.lag(metric).over(by_series).eqNullSafe(metric),
            "first": F.min_by(F.struct("kind", "help_text"), "pdu_seq").over(
                metric_frame
            ),
        }
    )

    def build_line(offset: int, text: Column, value: Column | None = None) -> Column:
        return F.struct(
            (F.col("number") - offset).alias("line_no"),
            metric,
            text.alias("line_text"),
            F.lit(value).cast("double").alias("sample_value"),
        )

    def format_comment(keyword: str, text: Column) -> Column:
        return F.concat_ws(" ", F.lit(f"# {keyword}"), metric, text)

    labels = F.concat(F.lit("{"), F.nullif("series_key", F.lit("")), F.lit("}"))
    sample_line = build_line(0, F.concat_ws("", metric, labels), F.col("sample_value"))
    help_line = build_line(
        2, format_comment("HELP", replace_each(F.col("first.help_text"), _HELP_ESCAPES))
    )
    type_line = build_line(1, format_comment("TYPE", F.col("first.kind")))
    lines = F.when(F.col("opens_metric"), F.array(help_line, type_line, sample_line))
    return numbered.select(*POLL_KEY, F.inline(lines.otherwise(F.array(sample_line))))


def render_page_texts(lines: DataFrame) -> DataFrame:
    """Concatenate `render_page_lines` output into page ``text``, in parts of bounded line count."""
    value = F.col("sample_value")
    text = F.concat_ws(
        " ", "line_text", F.coalesce(non_finite_text(value), value.cast("string"))
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("line_no", text.alias("text")))
    )["text"]
    parts = lines.groupBy(
        *POLL_KEY, F.expr(f"int(line_no div {LINES_PER_PART}) AS part")
    )
    return parts.agg(
        F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).alias("text")
    )
