"""Per-feed headers, join keys and keyed lines, for jobs that cover every feed at once.

Each feed has its own header and its own key positions. Instead of running one
job per feed, the per-feed mapping is computed once (one line per file is
read for it) and joined to every line, so positions become a column and all
feeds share one scan, one shuffle and one set of tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowpair.functions.text import folder_of, header_names, is_csv_name, strip_final_cr
from rowpair.operators.keys import classify_lines, with_fields
from rowpair.operators.schema import folder_headers, join_key_of
from rowpair.operators.sizing import bounded_broadcast, small_or_none
from rowpair.sources.catalog import (
    FEED_FOLDER_TEMPLATE,
    TYPE1,
    TYPE2,
    LandingCatalog,
    feed_folders,
    side_lines,
)

OK = "ok"
NO_HEADER = "no_header"

# Largest file table kept on the driver; one small row per file.
MAX_LOCAL_FILES = 100_000
NO_SHARED_NAME = "no_shared_name"


def side_headers(catalog: LandingCatalog, side: str) -> DataFrame:
    """Header line of every folder of one side: folder, header_path, header_line."""
    return folder_headers(side_lines(catalog, side))


def mapping_status(left_header, right_header, key) -> "F.Column":
    """'no_header', 'no_shared_name' or 'ok' for two header lines and their join key."""
    missing = (
        left_header.isNull() | (left_header == "") | right_header.isNull() | (right_header == "")
    )
    return (
        F.when(missing, F.lit(NO_HEADER))
        .when(key.isNull(), F.lit(NO_SHARED_NAME))
        .otherwise(F.lit(OK))
    )


def feed_mappings(catalog: LandingCatalog, template: str = FEED_FOLDER_TEMPLATE) -> DataFrame:
    """Every feed's join column and its positions on both sides.

    Columns: feed_id, left_folder, right_folder, left_header, right_header,
    status, name, left_pos, right_pos. status is 'no_header' when either
    header is missing or empty, 'no_shared_name' when no left name occurs on
    the right, else 'ok'; name and positions are null unless status is 'ok'.
    """
    feeds = feed_folders(catalog, template)
    left = side_headers(catalog, TYPE1).select(
        F.col("folder").alias("left_folder"), F.col("header_line").alias("left_header")
    )
    right = side_headers(catalog, TYPE2).select(
        F.col("folder").alias("right_folder"), F.col("header_line").alias("right_header")
    )
    h = feeds.join(left, "left_folder", "left").join(right, "right_folder", "left")
    key = join_key_of(header_names("left_header"), header_names("right_header"))
    status = mapping_status(F.col("left_header"), F.col("right_header"), key)
    ok = status == OK
    return h.select(
        "feed_id",
        "left_folder",
        "right_folder",
        "left_header",
        "right_header",
        status.alias("status"),
        F.when(ok, key["name"]).alias("name"),
        F.when(ok, key["left_pos"]).alias("left_pos"),
        F.when(ok, key["right_pos"]).alias("right_pos"),
    )


def resolved_mappings(catalog: LandingCatalog, template: str = FEED_FOLDER_TEMPLATE) -> DataFrame:
    """feed_mappings computed once and, when the number of feeds is bounded, broadcast.

    Jobs that join the mapping to both sides use this, so the header scan
    runs once and the lines are never shuffled to meet their feed's mapping.
    The broadcast hint survives the filters and projections applied later.
    Past the local bound the mapping stays on the executors, still broadcast
    after a size check; past that, AQE plans the join.
    """
    mappings = feed_mappings(catalog, template)
    local = small_or_none(mappings)
    return bounded_broadcast(mappings) if local is None else F.broadcast(local)


def feed_files(catalog: LandingCatalog, mappings: DataFrame, side: str) -> DataFrame:
    """The CSV files directly inside each feed's folder of one side, with its key position.

    Columns: path, feed_id, pos (null unless the feed's status is 'ok'),
    status. One row per file, resolved from landed_files, so the lines need
    no per-row path parsing: they join this table on path. Up to
    MAX_LOCAL_FILES files the table is rebuilt from its collected rows: that
    copy carries no filter constraints, so Catalyst cannot copy the file
    filters back onto every line through the join. Larger tables are
    broadcast after a size check.
    """
    folder_col, pos_col = ("left_folder", "left_pos") if side == TYPE1 else ("right_folder", "right_pos")
    path = F.col("path")
    m = mappings.select(F.col(folder_col).alias("folder"), "feed_id", F.col(pos_col).alias("pos"), "status")
    files = (
        catalog.files.select("path")
        .where(is_csv_name(path))
        .withColumn("folder", folder_of(path))
        .join(m, "folder")
        .select("path", "feed_id", "pos", "status")
    )
    local = small_or_none(files, MAX_LOCAL_FILES)
    return bounded_broadcast(files) if local is None else F.broadcast(local)


def feed_lines(catalog: LandingCatalog, files: DataFrame, side: str) -> DataFrame:
    """Lines of the files in a feed_files table, split into fields once.

    Columns: path, line_no, line (one final CR removed), the hidden fields
    column, feed_id, pos, status.
    """
    lines = catalog.lines(side).select("path", "line_no", strip_final_cr("line").alias("line"))
    return with_fields(lines).join(files, "path")


def feed_side_lines(catalog: LandingCatalog, mappings: DataFrame, side: str) -> DataFrame:
    """Every line of one side of every feed that has headers, classified.

    Columns: feed_id, path, line_no, line, key, reason. reason is null for
    lines the pairing job keeps; key is null for the others. Feeds whose
    status is 'no_header' are left out.
    """
    files = feed_files(catalog, mappings.where(F.col("status") != NO_HEADER), side)
    return classify_lines(feed_lines(catalog, files, side), F.col("pos")).select(
        "feed_id", "path", "line_no", "line", "key", "reason"
    )


def feed_keyed_lines(catalog: LandingCatalog, mappings: DataFrame, side: str) -> DataFrame:
    """Lines with a usable key, for feeds whose status is 'ok'.

    Columns: feed_id, path, line_no, line, key.
    """
    ok = mappings.where(F.col("status") == OK)
    return feed_side_lines(catalog, ok, side).where(F.col("reason").isNull()).drop("reason")
