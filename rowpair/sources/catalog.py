"""A landing zone described by tables instead of a file system.

Upstream systems drop CSV exports into landing folders, one pair of folders
per feed: ``<root>/feed-<feed_id>/type1`` (the left side) and ``.../type2``
(the right side). The catalogue keeps those folders line by line:

* ``landed_files(path, feed_id, landed_at)``: one row per file that landed,
  including zero-byte files, markers and non-CSV files;
* ``manifest_lines(path, line_no, line)``: every line of every type1 file;
* ``slot_lines(path, line_no, line)``: every line of every type2 file.

A stored line is the raw text without its LF; a CRLF line still ends in CR.
(path, line_no) identifies a stored line, which makes it the natural row
identity for seeded draws: no extra shuffle is needed to tell copies apart.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowpair.functions.text import folder_of, is_csv_name, strip_final_cr, utf8_length
from rowpair.operators.sizing import bounded_broadcast

TYPE1 = "type1"
TYPE2 = "type2"
SIDES = (TYPE1, TYPE2)

# Default layout of a feed's two folders, as the upstream system writes them.
FEED_FOLDER_TEMPLATE = "landing/feed-{feed_id}/{side}"


@dataclass(frozen=True)
class LandingCatalog:
    """The three tables that describe a landing zone."""

    files: DataFrame
    type1_lines: DataFrame
    type2_lines: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "LandingCatalog":
        """Open the catalogue stored as Parquet tables in `tables_dir`."""
        base = tables_dir.rstrip("/")
        return cls(
            files=spark.read.parquet(f"{base}/landed_files.parquet"),
            type1_lines=spark.read.parquet(f"{base}/manifest_lines.parquet"),
            type2_lines=spark.read.parquet(f"{base}/slot_lines.parquet"),
        )

    def until(self, moment: datetime) -> "LandingCatalog":
        """The catalogue as it was at `moment`, with the files that had landed by then."""
        files = self.files.where(F.col("landed_at") <= F.lit(moment))
        paths = bounded_broadcast(files.select("path"))
        return LandingCatalog(files, *(lines.join(paths, "path", "left_semi") for lines in (self.type1_lines, self.type2_lines)))

    def lines(self, side: str) -> DataFrame:
        """The raw line table of one side ('type1' or 'type2')."""
        if side == TYPE1:
            return self.type1_lines
        if side == TYPE2:
            return self.type2_lines
        raise ValueError(f"unknown side {side!r}; expected 'type1' or 'type2'")


def side_of_folder(folder: str) -> str:
    """The side a folder belongs to, from its last path component."""
    last = folder.rstrip("/").rsplit("/", 1)[-1]
    if last in SIDES:
        return last
    raise ValueError(f"folder {folder!r} is neither a type1 nor a type2 folder")


def in_folder(path: Column, folder: str) -> Column:
    """Paths directly inside `folder`.

    The prefix test is redundant with the exact folder test but is what
    Parquet can push down to skip row groups of other folders.
    """
    prefix = folder.rstrip("/") + "/"
    return path.startswith(prefix) & (folder_of(path) == F.lit(folder.rstrip("/")))


def csv_files(catalog: LandingCatalog, folder: str) -> DataFrame:
    """The CSV files directly inside `folder` with their size in bytes.

    A file's size is the UTF-8 length of its lines plus one LF per line; a
    listed file without lines has size 0. Deeper paths and names that do not
    end in '.csv' are excluded.
    """
    path = F.col("path")
    listed = catalog.files.where(in_folder(path, folder) & is_csv_name(path)).select("path")
    sizes = (
        catalog.type1_lines.select("path", "line")
        .unionByName(catalog.type2_lines.select("path", "line"))
        .where(in_folder(path, folder) & is_csv_name(path))
        .groupBy("path")
        .agg(F.sum(utf8_length("line") + 1).alias("length"))
    )
    return listed.join(sizes, "path", "left").select(
        "path", F.coalesce(F.col("length"), F.lit(0)).cast("bigint").alias("length")
    )


def folder_lines(catalog: LandingCatalog, folder: str, side: str | None = None) -> DataFrame:
    """Every stored line of the CSV files directly inside `folder`.

    Columns: path, line_no, line. One final CR is removed from each line;
    headers, empty lines and repeated lines all stay.
    """
    side = side or side_of_folder(folder)
    path = F.col("path")
    return (
        catalog.lines(side)
        .where(in_folder(path, folder) & is_csv_name(path))
        .select("path", "line_no", strip_final_cr("line").alias("line"))
    )


def side_lines(catalog: LandingCatalog, side: str) -> DataFrame:
    """Lines of the CSV files directly inside every folder of one side.

    Columns: folder, path, line_no, line (one final CR removed). Nested
    folders such as ``.../type1/archive`` are not part of any side.
    """
    path = F.col("path")
    return (
        catalog.lines(side)
        .where(is_csv_name(path))
        .withColumn("folder", folder_of(path))
        .where(F.col("folder").endswith(f"/{side}"))
        .select("folder", "path", "line_no", strip_final_cr("line").alias("line"))
    )


def feed_folders(
    catalog: LandingCatalog, template: str = FEED_FOLDER_TEMPLATE
) -> DataFrame:
    """One row per feed in landed_files with its two folders.

    Columns: feed_id, left_folder, right_folder.
    """
    def folder(side: str) -> Column:
        head, tail = template.split("{feed_id}")
        return F.concat(
            F.lit(head), F.col("feed_id").cast("string"), F.lit(tail.replace("{side}", side))
        )

    return (
        catalog.files.select("feed_id")
        .distinct()
        .select("feed_id", folder(TYPE1).alias("left_folder"), folder(TYPE2).alias("right_folder"))
    )
