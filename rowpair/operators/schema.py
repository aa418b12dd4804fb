"""Header and join-key discovery.

A folder's header is line 1 of its first CSV file (in byte order of the
path) that has any line at all. Names are split at every comma and are not
trimmed, unquoted or case-folded; empty names at the end are dropped and a
leading U+FEFF stays on the first name. The join key is the first left name,
in left order, that also occurs on the right, matched exactly.

These are small jobs: they touch one line per file and one row per folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowpair.functions.text import header_names


class HeaderError(ValueError):
    """A folder has no CSV file with lines, or its header line is empty."""


def folder_headers(lines: DataFrame, folder_col: str = "folder") -> DataFrame:
    """The header line of every folder in `lines`.

    `lines` holds (folder, path, line_no, line) of CSV files directly inside
    each folder, with final CRs already removed. Returns one row per folder
    that has a file with lines: folder, header_path, header_line.
    """
    return (
        lines.where(F.col("line_no") == 1)
        .groupBy(folder_col)
        .agg(
            F.min("path").alias("header_path"),
            F.min_by("line", "path").alias("header_line"),
        )
    )


def header_name_rows(headers: DataFrame, folder_col: str = "folder") -> DataFrame:
    """Explode header lines into (folder, pos, name); empty headers give nothing."""
    return headers.where(F.col("header_line") != "").select(
        folder_col,
        F.posexplode(header_names("header_line")).alias("pos", "name"),
    ).select(folder_col, F.col("pos").cast("int").alias("pos"), "name")


def find_header_line(lines: DataFrame) -> tuple[str, str] | None:
    """(header file, header line) of one folder's lines, or None without a file.

    `lines` holds (path, line_no, line) of one folder's CSV files. The line
    may be empty. Only one small row comes back to the driver.
    """
    row = (
        lines.where(F.col("line_no") == 1)
        .agg(F.min("path").alias("p"), F.min_by("line", "path").alias("h"))
        .first()
    )
    if row is None or row["p"] is None:
        return None
    return row["p"], row["h"]


def header_line_of(lines: DataFrame, what: str = "folder") -> str:
    """The header line of one folder's lines; raises HeaderError if there is none or it is empty."""
    found = find_header_line(lines)
    if found is None:
        raise HeaderError(f"{what} has no CSV file with any line")
    if found[1] == "":
        raise HeaderError(f"{what} has an empty header line in {found[0]}")
    return found[1]


def discover_header(lines: DataFrame, what: str = "folder") -> DataFrame:
    """Column names of one folder as rows (pos, name).

    `lines` holds (path, line_no, line) of the folder's CSV files. Raises
    HeaderError when no file has a line or the header line is empty.
    """
    header = header_line_of(lines, what)
    spark = lines.sparkSession
    return spark.range(1).select(
        F.posexplode(header_names(F.lit(header))).alias("pos", "name")
    ).select(F.col("pos").cast("int").alias("pos"), "name")


def discover_join_key(left_names: DataFrame, right_names: DataFrame) -> DataFrame:
    """The join column of two headers given as (pos, name) rows.

    One row (name, left_pos, right_pos) for the first left name that also
    occurs on the right, each at its first position; zero rows if none.
    """
    left = left_names.groupBy("name").agg(F.min("pos").alias("left_pos"))
    right = right_names.groupBy("name").agg(F.min("pos").alias("right_pos"))
    return (
        left.join(right, "name")
        .orderBy("left_pos")
        .limit(1)
        .select("name", F.col("left_pos").cast("int"), F.col("right_pos").cast("int"))
    )


def join_key_of(left_names: Column, right_names: Column) -> Column:
    """The join key of two name arrays as struct(name, left_pos, right_pos), or null.

    The first left name (in left order) that the right array contains; its
    first left position and first right position, both 0-based.
    """
    indexed = F.transform(left_names, lambda n, i: F.struct(n.alias("name"), i.alias("left_pos")))
    shared = F.filter(indexed, lambda s: F.array_contains(right_names, s["name"]))
    first = F.get(shared, 0)
    return F.when(
        first.isNotNull(),
        F.struct(
            first["name"].alias("name"),
            first["left_pos"].cast("int").alias("left_pos"),
            (F.array_position(right_names, first["name"]) - 1).cast("int").alias("right_pos"),
        ),
    )
