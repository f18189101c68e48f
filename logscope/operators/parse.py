"""Turning raw access-log lines into typed records, and quarantining the rest.

Both outputs come from one classification pass, so parsed plus rejected lines
always hold every input line exactly once.  Identical lines are separate requests
and are all kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.functions.gate import select_where
from logscope.functions.grammar import ACCESS_LINE_PATTERN, parsed_line_columns
from logscope.schema import RECORD_COLUMNS


def classify_lines(lines: DataFrame, value_col: str = "value",
                   pattern: str = ACCESS_LINE_PATTERN) -> DataFrame:
    """Add the ten parsed fields, ``accepted`` and ``reason`` to every line.

    The input columns are kept.  A wider ``pattern`` with the same ten groups may
    be passed to accept more of the traffic the default grammar turns away.
    """
    cols = parsed_line_columns(F.col(value_col), pattern)
    return lines.select("*", *[c.alias(n) for n, c in cols.items()])


def parse_access_logs(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no"),
                      pattern: str = ACCESS_LINE_PATTERN) -> DataFrame:
    """Accepted lines as typed ten-field records, with the ``keep`` columns first."""
    cols = parsed_line_columns(F.col("value"), pattern)
    return select_where(lines, cols["accepted"],
                        [*[F.col(k) for k in keep], *[cols[n].alias(n) for n in RECORD_COLUMNS]])


def rejected_lines(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no"),
                   pattern: str = ACCESS_LINE_PATTERN) -> DataFrame:
    """Lines the grammar does not accept, unchanged, with a reason.

    ``reason`` is 'overflow' when the pattern matches but an integer does not fit
    32 bits, else 'format'.
    """
    cols = parsed_line_columns(F.col("value"), pattern)
    return select_where(lines, ~cols["accepted"],
                        [*[F.col(k) for k in keep], F.col("value"), cols["reason"].alias("reason")])
