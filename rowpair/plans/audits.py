"""Reports that explain a poor or surprising pairing: repeated files, misspelt keys, other keys, uneven draws.

Like the reports before a run, each covers all feeds in one job and
aggregates before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowpair.functions.text import header_names, trim_key
from rowpair.operators.keys import FIELDS
from rowpair.plans.associate import pair_keyed
from rowpair.plans.feeds import feed_files, feed_keyed_lines, feed_lines, resolved_mappings
from rowpair.plans.reports import key_group_sizes
from rowpair.sources.catalog import TYPE1, TYPE2, LandingCatalog, side_lines

# White space as Unicode defines it, and the control characters before it.
_OUTER_SPACE = r"^[\x00-\x20\p{IsWhite_Space}]+|[\x00-\x20\p{IsWhite_Space}]+\z"


def files_landed_twice(catalog: LandingCatalog) -> DataFrame:
    """CSV files that repeat an earlier file of their folder: path, first_path, lines.

    Each such file doubles result lines (type1) or skews the draw (type2).
    Files are the same when they hold the same lines in the same order; two
    64-bit checksums over all numbered lines tell. The first to land is the
    original; of files that landed together it is the first by path.
    """
    lines = side_lines(catalog, TYPE1).unionByName(side_lines(catalog, TYPE2))
    content = ["folder", "lines", "sum_a", "sum_b"]
    files = (
        lines.groupBy("folder", "path")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.bit_xor(F.xxhash64("line_no", "line")).alias("sum_a"),
            F.bit_xor(F.xxhash64("line", "line_no")).alias("sum_b"),
        )
        .join(catalog.files.select("path", "landed_at"), "path")
    )
    firsts = files.groupBy(*content).agg(F.min(F.struct("landed_at", "path")).alias("first"), F.count(F.lit(1)).alias("n"))
    return (
        files.join(firsts.where("n > 1"), content)
        .where(F.col("path") != F.col("first.path"))
        .select("path", F.col("first.path").alias("first_path"), "lines")
    )


def _spelling(key: str) -> Column:
    return F.lower(F.regexp_replace(key, _OUTER_SPACE, ""))


def keys_lost_to_spelling(catalog: LandingCatalog) -> DataFrame:
    """Type1 keys without a partner that some type2 key equals but for letter case or outer white space.

    Columns: feed_id, key, right_key, left_rows, right_rows. A key that is
    like several type2 keys gives a row for each.
    """
    sizes = key_group_sizes(catalog).withColumn("spelling", _spelling("key")).where("spelling != ''")
    lost = sizes.where("left_rows > 0 and right_rows = 0").select("feed_id", "spelling", "key", "left_rows")
    right = sizes.where("right_rows > 0").select("feed_id", "spelling", F.col("key").alias("right_key"), "right_rows")
    return lost.join(right, ["feed_id", "spelling"]).select("feed_id", "key", "right_key", "left_rows", "right_rows")


def compare_column_pairs(catalog: LandingCatalog) -> DataFrame:
    """How many type1 lines each pair of columns would match, to find a better key.

    Columns: feed_id, left_pos, right_pos, left_name, right_name,
    left_matched (type1 lines whose field occurs in that type2 column) and
    shared_values (distinct values in common). Pairs without a match are
    left out. Fields are counted for each column first, so however often a
    value occurs, it meets the other side as one row for each column.
    """
    named = lambda header: F.size(header_names(header)) > 0
    mappings = resolved_mappings(catalog).where(named("left_header") & named("right_header"))

    def names(header: str, side: str) -> DataFrame:
        return mappings.select("feed_id", F.posexplode(header_names(header)).alias(f"{side}_pos", f"{side}_name"))

    def values(side: str, header: str, prefix: str) -> DataFrame:
        widths = mappings.select("feed_id", F.size(header_names(header)).alias("width"))
        lines = feed_lines(catalog, feed_files(catalog, mappings, side), side).join(widths, "feed_id")
        return (
            lines.select("feed_id", F.posexplode(F.slice(FIELDS, F.lit(1), F.col("width"))).alias(f"{prefix}_pos", "field"))
            .withColumn("field", trim_key("field"))
            .where("field != ''")
            .groupBy("feed_id", "field", f"{prefix}_pos")
            .agg(F.count(F.lit(1)).alias(f"{prefix}_lines"))
        )

    return (
        values(TYPE1, "left_header", "left")
        .join(values(TYPE2, "right_header", "right"), ["feed_id", "field"])
        .groupBy("feed_id", "left_pos", "right_pos")
        .agg(F.sum("left_lines").alias("left_matched"), F.count(F.lit(1)).alias("shared_values"))
        .join(names("left_header", "left"), ["feed_id", "left_pos"])
        .join(names("right_header", "right"), ["feed_id", "right_pos"])
        .select("feed_id", "left_pos", "right_pos", "left_name", "right_name", "left_matched", "shared_values")
    )


def hot_key_partner_spread(catalog: LandingCatalog, seed: int) -> DataFrame:
    """How evenly a run of the pairing job with `seed` draws each key's type2 lines.

    Columns: feed_id, key, pairs, right_rows, right_lines (distinct texts),
    most_draws (of one text) and chi_square, the sum of (draws - expected)^2
    / expected over all texts of the key, rounded to six places. A text
    stored c times is expected pairs * c / right_rows times. Near right_lines
    - 1, chi_square says that the draw is uniform.
    """
    mappings = resolved_mappings(catalog)
    left, right = (feed_keyed_lines(catalog, mappings, side) for side in (TYPE1, TYPE2))
    text = ["feed_id", "key", "right_line"]
    drawn = pair_keyed(left, right, seed, group=["feed_id"]).groupBy(*text).agg(F.count(F.lit(1)).alias("draws"))
    stored = right.withColumnRenamed("line", "right_line").groupBy(*text).agg(F.count(F.lit(1)).alias("copies"))
    draws = F.coalesce("draws", F.lit(0))
    # With e = pairs * copies / right_rows, the sum of (draws - e)^2 / e is
    # right_rows / pairs * sum(draws^2 / copies) - pairs.
    squares = F.sum(draws.cast("double") * draws / F.col("copies"))
    chi_square = F.col("right_rows") / F.col("pairs") * F.col("squares") - F.col("pairs")
    return (
        stored.join(drawn, text, "left")
        .groupBy("feed_id", "key")
        .agg(
            F.sum(draws).alias("pairs"),
            F.sum("copies").alias("right_rows"),
            F.count(F.lit(1)).alias("right_lines"),
            F.max(draws).alias("most_draws"),
            squares.alias("squares"),
        )
        .where("pairs > 0")
        .withColumn("chi_square", F.when(F.col("right_lines") == 1, 0.0).otherwise(F.round(F.greatest(chi_square, F.lit(0.0)), 6)))
        .drop("squares")
    )
