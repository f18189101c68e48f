"""Text rules shared by the document operations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
# Python's bytes.split() splits on exactly these.
SPACE = r"\x20\x09-\x0D"


def single_spaced(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null counts as empty.

    The pattern skips single spaces, which would be replaced by themselves.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"[{SPACE}]{{2,}}|[\x09-\x0D]", " ")


def word_count(text: Column) -> Column:
    """Number of words: longest runs free of ASCII white space (null: 0)."""
    spaced = F.trim(single_spaced(text))
    spaces = F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))
    return F.when(spaced == "", F.lit(0)).otherwise(spaces + 1).cast("long")


def remainder_of_id(doc_id: Column, parts: int) -> Column:
    """crc32 of the id written as text, modulo ``parts``: a fixed split of the documents."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts
