"""Bronze layer: parse raw CSV lines into string columns and reject malformed lines.

The input has the columns ``feed``, ``file_name``, ``raw_line`` and ``is_header``. Files are
comma-separated without quoting. Lines are rejected only for their field count, never their content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, expr, regexp_replace, when

from smeltery.functions import ascii_lower
from smeltery.operators.rows import union_all
from smeltery.sources.feeds import FEEDS, Feed, Layer

MAX_REJECTS = 10
WELL_FORMED = "field_count = expected_count"
REJECT_COLUMNS = ("feed", "file_name", "raw_line", "field_count", "expected_count")

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_IS_DATA = "NOT is_header AND rtrim(raw_line) != ''"


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Return the non-header, non-blank lines, with their ``field_count`` and ``expected_count``."""
    return _with_field_counts(lines).filter(_IS_DATA)


def parse_fields(data_lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's data lines into its columns. Empty fields become null; others are unchanged."""
    split_lines = data_lines.filter(f"feed = '{feed.name}'").selectExpr(
        "*", "split(raw_line, ',') AS _fields"
    )
    fields = (
        f"nullif(get(_fields, {index}), '') AS {name}"
        for index, name in enumerate(feed.columns)
    )
    return split_lines.selectExpr("* EXCEPT (_fields)", *fields)


def build_bronze_layer(lines: DataFrame, *passthrough_cols: str) -> Layer:
    """Build the bronze layer that ingesting ``lines`` would produce, keeping ``passthrough_cols``."""
    valid_lines = filter_data_lines(lines).filter(WELL_FORMED)
    return Layer(
        lambda feed: parse_fields(valid_lines, feed).select(
            *feed.columns, *passthrough_cols
        )
    )


def get_rejected_lines(data_lines: DataFrame) -> DataFrame:
    """Return the malformed data lines with their rejection reason."""
    reason = "IF(field_count < expected_count, 'too_few_fields', 'too_many_fields') AS reason"
    return data_lines.filter(f"NOT {WELL_FORMED}").selectExpr(*REJECT_COLUMNS, reason)


def validate_files(lines: DataFrame, max_rejects: int = MAX_REJECTS) -> DataFrame:
    """Return one row per file, accepted if it has a valid header and at most ``max_rejects`` rejects."""
    header = ascii_lower(regexp_replace("raw_line", _BYTE_ORDER_MARK, ""))
    expected_header = _case_by_feed(lambda feed: ",".join(feed.columns))
    file_stats = (
        _with_field_counts(lines)
        .groupBy("feed", "file_name")
        .agg(
            bool_or(col("is_header") & (header == expected_header)).alias("header_ok"),
            expr(f"count_if({_IS_DATA}) AS data_lines"),
            expr(f"count_if({_IS_DATA} AND NOT {WELL_FORMED}) AS rejected_lines"),
        )
    )
    return file_stats.selectExpr(
        "*", f"header_ok AND rejected_lines <= {max_rejects} AS accepted"
    )


def union_bronze_tables(bronze: Layer) -> DataFrame:
    """Union all six tables into one DataFrame with ``feed``, then ``field_1`` to ``field_9``."""
    max_columns = max(len(feed.columns) for feed in FEEDS)

    def pad_columns(feed: Feed) -> DataFrame:
        values = [*feed.columns, *["string(NULL)"] * (max_columns - len(feed.columns))]
        fields = (
            f"{value} AS field_{position}"
            for position, value in enumerate(values, start=1)
        )
        return bronze[feed].selectExpr(f"'{feed.name}' AS feed", *fields)

    return union_all(pad_columns(feed) for feed in FEEDS)


def _with_field_counts(lines: DataFrame) -> DataFrame:
    """Strip one trailing carriage return, add field counts and drop lines from unknown feeds."""
    stripped_line = (
        r"IF(endswith(raw_line, '\r'), left(raw_line, length(raw_line) - 1), raw_line)"
    )
    count_cols = {
        "field_count": expr(
            "octet_length(raw_line) - octet_length(replace(raw_line, ',')) + 1"
        ),
        "expected_count": _case_by_feed(lambda feed: len(feed.columns)),
    }
    lines_with_counts = lines.withColumn("raw_line", expr(stripped_line)).withColumns(
        count_cols
    )
    return lines_with_counts.filter("expected_count IS NOT NULL")


def _case_by_feed(get_value: Callable[[Feed], str | int]) -> Column:
    return coalesce(
        *(when(col("feed") == feed.name, get_value(feed)) for feed in FEEDS)
    )
