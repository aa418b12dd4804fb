"""Column expressions for raw CSV lines and file paths.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.

The line model is deliberately naive, as the pairing job expects: a line is
split at every comma, quotes are ordinary characters, empty fields at the end
of a line are dropped, and a key is trimmed of the ASCII control and space
characters only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points U+0000 to U+0020: what a key is trimmed of at both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# The byte-order mark some exporters put before the first header name.
BOM = "﻿"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folder_of(path: Column | str) -> Column:
    """The text before the last '/' of a path ('' when there is none)."""
    p = _col(path)
    name = F.substring_index(p, "/", -1)
    return _prefix(p, F.length(p) - F.length(name) - 1)


def _prefix(s: Column, n: Column) -> Column:
    # substring(s, 1, n) with a column length; n < 0 gives ''.
    return F.when(n > 0, F.substring(s, F.lit(1), n)).otherwise(F.lit(""))


def file_name_of(path: Column | str) -> Column:
    """The text after the last '/' of a path."""
    return F.substring_index(_col(path), "/", -1)


def is_csv_name(path: Column | str) -> Column:
    """True when the file name ends in '.csv' (case-sensitive)."""
    return _col(path).endswith(".csv")


def strip_final_cr(line: Column | str) -> Column:
    """Remove one final carriage return, so CRLF and LF files read alike."""
    s = _col(line)
    return F.when(s.endswith("\r"), _prefix(s, F.length(s) - 1)).otherwise(s)


def strip_bom(line: Column | str) -> Column:
    """Remove one leading U+FEFF."""
    s = _col(line)
    return F.when(s.startswith(BOM), F.substring(s, 2, 1 << 30)).otherwise(s)


def csv_fields(line: Column | str) -> Column:
    """Fields of a line split at every comma, with empty fields at the end dropped.

    An empty line, or one of commas only, has no fields at all.
    """
    stripped = F.rtrim(_col(line), F.lit(","))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, ",", -1)
    )


def trim_key(field: Column | str) -> Column:
    """Trim code points U+0000 to U+0020 from both ends; other spaces stay."""
    return F.btrim(_col(field), F.lit(CONTROL_AND_SPACE))


def field_at(line: Column | str, pos: Column | int) -> Column:
    """The raw field at 0-based `pos`, or null when the line is too short or pos is null."""
    p = pos if isinstance(pos, Column) else F.lit(pos)
    return F.get(csv_fields(line), p)


def key_at(line: Column | str, pos: Column | int) -> Column:
    """The trimmed key at 0-based `pos`; null when pos is null or out of range."""
    return trim_key(field_at(line, pos))


def drop_reason(line: Column | str, pos: Column | int) -> Column:
    """Why the pairing job drops a line keyed at `pos`, or null when it keeps it.

    'no_mapping' when pos is null, 'short_row' when no field remains at pos
    after dropping empty fields at the end (empty lines included), and
    'blank_key' when the field trims to nothing.
    """
    return drop_reason_of_fields(csv_fields(line), pos)


def drop_reason_of_fields(fields: Column | str, pos: Column | int) -> Column:
    """drop_reason for a line already split by csv_fields."""
    p = pos if isinstance(pos, Column) else F.lit(pos)
    field = F.get(_col(fields), p)
    return (
        F.when(p.isNull(), F.lit("no_mapping"))
        .when(field.isNull(), F.lit("short_row"))
        .when(trim_key(field) == "", F.lit("blank_key"))
    )


def header_names(header_line: Column | str) -> Column:
    """Column names of a header line: split at commas, untrimmed, trailing empties dropped."""
    return csv_fields(header_line)


def utf8_length(line: Column | str) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(_col(line))
