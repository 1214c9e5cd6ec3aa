"""Text expressions for fixed-width reports and landed file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FORM_FEED = "\u000c"


# Whitespace that trimming removes: space, tab, LF, vertical tab, form feed, CR.
WHITESPACE = " \t\n\u000b\u000c\r"


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs and other ASCII blanks)."""
    # Spaces alone go much faster, and mostly nothing else is left.
    return F.btrim(F.trim(text), F.lit(WHITESPACE))


def split_lines(body: Column) -> Column:
    """The lines of a text without form feeds, ended by CRLF, CR or LF; a line break at the very end starts no further line.

    Breaks are made equal first, because searching for three kinds takes a pattern and far longer.
    """
    plain = F.replace(F.replace(body, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))
    ended = F.when(plain.endswith("\n"), F.left(plain, F.length(plain) - 1)).otherwise(plain)
    return F.split(F.replace(ended, F.lit(FORM_FEED), F.lit("")), "\n", -1)


def clean_line(line: Column) -> Column:
    """Delete trailing spaces and tabs."""
    return F.call_function("rtrim", F.lit(" \t"), F.rtrim(line))


def fixed_width(line: Column, start: int, length: int) -> Column:
    """Characters ``start`` .. ``start+length-1`` (1-based) of a line, trimmed; empty if the line is shorter."""
    return strip_ws(F.substring(line, start, length))


def extract_file_name(source: Column, start: Column, end: Column, backfill: Column) -> Column:
    """``<source>[_backfill]_<start>_to_<end>.txt``, the name under which an extract is landed."""
    return F.concat(
        source,
        F.when(backfill, F.lit("_backfill")).otherwise(F.lit("")),
        F.lit("_"), start, F.lit("_to_"), end, F.lit(".txt"),
    )
