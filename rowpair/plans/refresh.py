"""Published pairing results that are updated after late files instead of drawn again.

publish() pairs every feed, writes its result file and keeps the pairs in a state
folder. update() looks only at feeds with files that landed since. Say a key had n lines on
the right, and k more landed: an earlier pair then moves to one of the k with chance
k / (n + k) and stays otherwise. Every right line is thus equally likely again, as if
all pairs were drawn anew, but most stay as published.

Every version has its own state folder, written before any result file
changes, and result files are replaced one by one with a rename. A stopped update
leaves each file complete, old or new, and runs again with a new state folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowpair.functions.draws import draw_index
from rowpair.functions.text import folder_of, is_csv_name
from rowpair.operators.joins import RankedRight, attach_partners, join_unique, rank_right
from rowpair.operators.sizing import bounded_broadcast, stored, stored_compactly
from rowpair.plans.feeds import OK, feed_keyed_lines, feed_mappings
from rowpair.sinks.files import write_file_per_group
from rowpair.sources.catalog import TYPE1, TYPE2, LandingCatalog, feed_folders

_PAIR = ["feed_id", "key", "path", "line_no", "left_line", "right_line"]
_KEY = ["feed_id", "key"]


def _line() -> Column:
    return F.concat_ws(",", "left_line", "right_line")


def _mapped(catalog: LandingCatalog) -> DataFrame:
    return bounded_broadcast(feed_mappings(catalog))


def _ranked(right: DataFrame) -> RankedRight:
    lines = right.select(*_KEY, F.col("path").alias("right_path"), F.col("line_no").alias("right_line_no"), F.col("line").alias("right_line"))
    return rank_right(lines, _KEY, ["right_path", "right_line_no"])


def _drawn(left: DataFrame, right: DataFrame, seed: int, *others: str) -> DataFrame:
    """Each left line (feed_id, key, path, line_no, left_line and `others`) with a right line of its key."""
    return attach_partners(left, _ranked(right), _KEY, seed, left_id=["path", "line_no"]).select(*_PAIR, *others)


def _left_lines(catalog: LandingCatalog, mappings: DataFrame) -> DataFrame:
    return feed_keyed_lines(catalog, mappings, TYPE1).withColumnRenamed("line", "left_line")


def _write_results(pairs: DataFrame, feeds: DataFrame, results_folder: str) -> None:
    """Replace the result file of each of `feeds`; a feed without pairs gets an empty one."""
    folder = F.concat(F.lit("feed-"), F.col("feed_id").cast("string")).alias("folder")
    lines = pairs.select(folder, F.lit(0).alias("place"), _line().alias("line"))
    write_file_per_group(lines, results_folder, folders=[r.folder for r in feeds.select(folder).distinct().toLocalIterator()])


def _keep_state(pairs: DataFrame, mappings: DataFrame, state_folder: str) -> DataFrame:
    mappings.select("feed_id", "left_pos", "right_pos").write.parquet(f"{state_folder}/mappings")
    pairs.write.option("compression", "zstd").parquet(f"{state_folder}/pairs")
    return pairs.sparkSession.read.parquet(f"{state_folder}/pairs")


def publish(catalog: LandingCatalog, results_folder: str, state_folder: str, seed: int) -> DataFrame:
    """Pair all feeds and write <results_folder>/feed-<feed_id>/associatedResult.csv for each.

    `state_folder` must not exist yet; update() reads it. Returns the pairs: feed_id, key,
    path, line_no, left_line, right_line.
    """
    mappings = _mapped(catalog)
    pairs = _drawn(_left_lines(catalog, mappings), feed_keyed_lines(catalog, mappings, TYPE2), seed)
    pairs = _keep_state(pairs, mappings, state_folder)
    _write_results(pairs, mappings, results_folder)
    return pairs


def _feeds_with_late_files(catalog: LandingCatalog, since: datetime) -> DataFrame:
    late = catalog.files.where((F.col("landed_at") > F.lit(since)) & is_csv_name("path")).select(folder_of("path").alias("folder"))
    folders = feed_folders(catalog).select("feed_id", F.explode(F.array("left_folder", "right_folder")).alias("folder"))
    return folders.join(late.distinct(), "folder").select("feed_id").distinct()


def update(catalog: LandingCatalog, since: datetime, results_folder: str, old_state: str, new_state: str, seed: int) -> DataFrame:
    """Bring the published results up to date with the files that landed after `since`.

    `old_state` is the state folder of the last publish() or update(), whose files landed up to `since`; `new_state`
    must not exist yet. Each update needs another `seed`. A feed whose key columns moved
    with a new header is drawn anew; feeds without late CSV files keep their result files as they are.

    Returns what became of every left line in either result: feed_id, path,
    line_no, old_line, new_line, null where a result lacks the line.
    """
    spark: SparkSession = catalog.files.sparkSession
    before = spark.read.parquet(f"{old_state}/pairs").select(_PAIR)
    mappings = _mapped(catalog)
    feeds = bounded_broadcast(_feeds_with_late_files(catalog, since))
    touched = stored(mappings.join(feeds, "feed_id"))
    old_mappings = spark.read.parquet(f"{old_state}/mappings")
    same_columns = bounded_broadcast(touched.where(F.col("status") == OK).join(old_mappings, ["feed_id", "left_pos", "right_pos"]).select("feed_id"))
    redrawn = bounded_broadcast(feeds.join(same_columns, "feed_id", "left_anti"))

    is_late, is_old = F.col("landed_at") > F.lit(since), F.col("landed_at") <= F.lit(since)
    files = bounded_broadcast(catalog.files.groupBy("path").agg(F.max(is_late).alias("is_late"), F.max(is_old).alias("is_old")))
    right = stored_compactly(feed_keyed_lines(catalog, touched, TYPE2).join(files, "path"))
    sizes = stored(right.groupBy(*_KEY).agg(F.count("*").alias("all"), F.count_if("is_late").alias("late"), F.count_if("is_old").alias("old")))

    published = before.join(same_columns, "feed_id")
    weighed = join_unique(published, sizes.where("late > 0").drop("old"), _KEY, "left")
    # The draw of the new partner uses `seed` itself, so this one must be another.
    moves = F.coalesce(draw_index(seed + 1, ["path", "line_no"], F.col("all")) < F.col("late"), F.lit(False))
    weighed = stored_compactly(weighed.withColumn("moves", moves).drop("late", "all"))
    leaving = weighed.where("moves").select(*_PAIR[:-1], _line().alias("old_line"))
    moved = _drawn(leaving, right.where("is_late"), seed, "old_line")

    # Old lines have pairs already, unless their key had no right lines before, so no line need be looked up among the pairs.
    lines = _left_lines(catalog, touched).join(files, "path").join(same_columns.withColumn("same", F.lit(True)), "feed_id", "left")
    lines = join_unique(lines, sizes.where("old = 0").select(*_KEY, F.lit(True).alias("is_new_key")), _KEY, "left")
    is_paired = F.coalesce(F.col("is_old") & F.col("same") & F.col("is_new_key").isNull(), F.lit(False))
    new = _drawn(lines.where(~is_paired).select(_PAIR[:-1]), right, seed)

    # old_line is kept only where it differs from the present one.
    stays, differs = F.lit(True).alias("stays"), F.lit(False).alias("stays")
    no_line = F.lit(None).cast("string").alias("old_line")
    kept = weighed.where("not moves").unionByName(before.join(feeds, "feed_id", "left_anti"), allowMissingColumns=True)
    current = kept.select(*_PAIR, no_line, stays).unionByName(moved.select("*", differs)).unionByName(new.select(*_PAIR, no_line, differs))
    pairs = _keep_state(current, mappings, new_state)
    _write_results(pairs.join(feeds, "feed_id", "left_semi"), touched, results_folder)

    identity = ["feed_id", "path", "line_no"]
    new_line = _line().alias("new_line")
    updated = pairs.join(redrawn, "feed_id", "left_anti").select(*identity, F.when(F.col("stays"), _line()).otherwise(F.col("old_line")).alias("old_line"), new_line)
    old = before.join(redrawn, "feed_id", "left_semi").select(*identity, _line().alias("old_line"))
    return updated.unionByName(old.join(pairs.join(redrawn, "feed_id", "left_semi").select(*identity, new_line), identity, "full"))
