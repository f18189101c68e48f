"""The access-log line grammar as one Spark expression.

A line is the combined log format followed by a response time.  The pattern
below states the accepted grammar; groups 1 to 10 are ipAddress, dateTime,
request, endpoint, protocol, status, bytes, referrer, the quoted user-agent
text and responseTime.  ``\\w``, ``\\d`` and ``\\s`` are ASCII classes.

The pattern is evaluated once per line: a matching line is rewritten into its
groups joined by double quotes, which is then split.  That is one regex pass
instead of one per extracted group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted access-log line grammar (combined log format plus response time).
ACCESS_LINE_PATTERN = (
    r'^\s*(\d{1,3}(?:\.\d{1,3}){3})\s*-\s*-\s*\[(\d{2}/\w+/\d{4}(?::\d{2}){3} \+\d{4})\]'
    r'\s*"(GET|POST|PUT|DELETE) \s*([\w/-]+)\s+(HTTP/\d\.\d)\s*"\s*(\d{3})\s*(\d+)'
    r'\s*"(-|http://[\w./-]*)\s*(".*")\s*(\d+)[^"]*$'
)

# The same groups with any client address form, user name, method, path, HTTP version, signed
# offset and referrer, and '-' for no bytes: ordinary requests that the grammar above rejects.
WIDER_LINE_PATTERN = (
    r'^\s*([\w.:]+)\s+\S+\s+\S+\s*\[(\d{2}/\w+/\d{4}(?::\d{2}){3} [+-]\d{4})\]'
    r'\s*"([A-Z]+)\s+([^\s"]+)\s+(HTTP/\d(?:\.\d)?)\s*"\s*(\d{3})\s+(\d+|-)'
    r'\s*"([^"]*)(".*")\s*(\d+)[^"]*$'
)

# Group separator for the packed form.  Only the user-agent group may contain it,
# and that group is packed last, so a bounded split keeps it whole.
_SEP = '"'
_PACK_ORDER = (1, 2, 3, 4, 5, 6, 7, 8, 10, 9)
_PACKED = _SEP.join(f"${g}" for g in _PACK_ORDER)

REASON_FORMAT = "format"
REASON_OVERFLOW = "overflow"


def parsed_line_columns(value: Column, pattern: str = ACCESS_LINE_PATTERN) -> dict[str, Column]:
    """Expressions for the ten record fields plus ``accepted`` and ``reason``.

    The fields are meaningful only where ``accepted`` holds (filter on it
    first).  ``reason`` is null for accepted lines, 'overflow' when the pattern
    matches but an integer group does not fit 32 bits, and 'format' otherwise.
    """
    packed = F.regexp_replace(value, pattern, _PACKED)
    # A match rewrites the line (the separator follows the address, where the
    # line has a space or dash), so an unchanged line is a line that did not match.
    matched = F.coalesce(packed != value, F.lit(False))
    pieces = F.split(packed, _SEP, len(_PACK_ORDER))

    def part(i: int) -> Column:
        return F.try_element_at(pieces, F.lit(i + 1))

    agent = F.replace(F.replace(part(9), F.lit('" "'), F.lit("")), F.lit('"'), F.lit(""))
    status = part(5).try_cast("int")
    size = part(6).try_cast("int")
    rtime = part(8).try_cast("int")
    fits = status.isNotNull() & (size.isNotNull() | (part(6) == "-")) & rtime.isNotNull()
    accepted = matched & F.coalesce(fits, F.lit(False))
    reason = (F.when(accepted, F.lit(None).cast("string"))
              .when(matched, F.lit(REASON_OVERFLOW))
              .otherwise(F.lit(REASON_FORMAT)))
    return {
        "ipAddress": part(0),
        "dateTime": part(1),
        "request": part(2),
        "endpoint": part(3),
        "protocol": part(4),
        "status": status,
        "bytes": size,
        "referrer": part(7),
        "userAgent": agent,
        "responseTime": rtime,
        "accepted": accepted,
        "reason": reason,
    }
