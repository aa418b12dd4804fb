"""Keying raw lines by the trimmed field at a column position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowpair.functions.text import csv_fields, drop_reason_of_fields, key_at, trim_key


def _pos(pos: Column | str | int | None) -> Column:
    if pos is None:
        return F.lit(None).cast("int")
    if isinstance(pos, Column):
        return pos
    if isinstance(pos, str):
        return F.col(pos)
    return F.lit(int(pos))


def extract_key(lines: DataFrame, pos: Column | str | int | None, line_col: str = "line") -> DataFrame:
    """Add `key`: the trimmed field at `pos` of each line.

    `pos` is a 0-based position, a column holding one per row (for jobs over
    many feeds) or None when there is no mapping, in which case every key is
    null. The line itself is left unchanged and every input row stays.
    """
    return lines.withColumn("key", key_at(F.col(line_col), _pos(pos)))


def filter_valid_keys(keyed: DataFrame) -> DataFrame:
    """Keep rows whose key is neither null nor empty."""
    return keyed.where(F.col("key").isNotNull() & (F.col("key") != ""))


FIELDS = "__rp_fields"


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split each line into its fields once, as a hidden column.

    Do this before joining the per-feed key positions: Catalyst pushes the
    later key filter into the join condition, and a split that is already
    a column is not computed again there.
    """
    return lines.withColumn(FIELDS, csv_fields(F.col(line_col)))


def classify_lines(lines: DataFrame, pos: Column | str | int | None, line_col: str = "line") -> DataFrame:
    """Add `key` and `reason`; reason is null for lines the job keeps.

    Reasons: 'no_mapping', 'short_row', 'blank_key' (see drop_reason). Uses
    the fields added by with_fields when present.
    """
    p = _pos(pos)
    own = FIELDS not in lines.columns
    df = with_fields(lines, line_col) if own else lines
    fields = F.col(FIELDS)
    return (
        df.withColumn("reason", drop_reason_of_fields(fields, p))
        .withColumn("key", F.when(F.col("reason").isNull(), trim_key(F.get(fields, p))))
        .drop(FIELDS)
    )
