"""Parse CSV stored in a string column, either as a whole file or line by line.

Spark's CSV functions require one schema for all rows, but here each file has its own header.
The regexes use possessive quantifiers to run in linear time and constant stack space on any input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# A quote only opens a quoted section at the start of a field; elsewhere it is a literal.
_QUOTED = r'(?:"[^"]*+")*+'
_FIELD = rf"{_QUOTED}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_LINE_ENDS = r"(?:\r?\n)*+"
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"


def extract_header(content: Column) -> Column:
    """Return the first record without a BOM; null if the file is empty or its first line blank."""
    line = regexp_extract(content, rf"\A{_BYTE_ORDER_MARK}({_RECORD})", 1)
    return nullif(line, lit(""))


def has_records(content: Column) -> Column:
    """Return whether the file has a header followed by anything other than line endings."""
    return content.rlike(rf"\A{_BYTE_ORDER_MARK}(?!\r?\n){_RECORD}{_LINE_ENDS}(?!\z)")


def lines(content: Column) -> Column:
    """Split a file into its header and records, skipping blank lines and keeping quoted newlines.

    A file that starts with a blank line has no header and therefore no records.
    """
    pattern = rf"\G{_BYTE_ORDER_MARK}(?!\r?\n|\z)({_RECORD}){_LINE_ENDS}"
    return regexp_extract_all(content, lit(pattern), 1)


def ends_quoted(line: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(rf'\A(?:{_FIELD},)*?{_QUOTED}"[^"]*+\z')


def ends_inside_quotes(line: Column) -> Column:
    """Return whether a line that starts inside a quoted field also ends inside one."""
    return ~line.contains('"') | ends_quoted(concat(lit('"'), line))


def strip_line_ending(line: Column) -> Column:
    """Strip the trailing CR left by splitting CRLF text on LF."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def fields(line: Column) -> Column:
    """Split a record into unquoted fields. Empty fields are returned as empty strings."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"({_QUOTED}[^,]*+),"), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
