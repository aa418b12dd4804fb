"""Streaming form of the pairing job for feeds whose two folders both keep growing.

Landing events, one for each CSV file of either side, arrive in landing order. A type1 line
waits until a type2 line with its key has landed and is then paired once, with one of all
type2 lines of that key landed by then. What happened when is read from the order in
which files landed, not from the batches that brought them, so any batching gives the same pairs.

The state is a log of Parquet tables that each batch only adds to:

* files: every file, since files that land before both headers are read once these are known;
* headers: the first line that is not empty of each feed and side, for good;
* steps: how many type2 lines of each key a file brought, which tells how many had landed at any time;
* right: type2 lines, numbered in landing order for each key;
* waiting: type1 lines whose key had no type2 line yet. They are paired in the batch that brings
  their key's first one, so nothing is ever removed;
* output: the pairs.

Tables are committed by a rename for each batch. A batch that is replayed after a
stop reads the log up to the batch before and skips what it had written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowpair.functions.draws import draw_index
from rowpair.functions.text import folder_of, header_names, is_csv_name, strip_final_cr
from rowpair.operators.joins import join_unique, rank_right
from rowpair.operators.keys import classify_lines
from rowpair.operators.schema import join_key_of
from rowpair.operators.sizing import bounded_broadcast, stored
from rowpair.sources.catalog import SIDES, TYPE1, TYPE2, LandingCatalog, feed_folders
from rowpair.streaming.landed import Commits

SCHEMAS = {
    "files": "feed_id long, side string, path string, landed_at timestamp",
    "headers": "feed_id long, side string, path string, landed_at timestamp, line string",
    "steps": "feed_id long, key string, path string, landed_at timestamp, n long",
    "right": "feed_id long, key string, number long, right_line string",
    "waiting": "feed_id long, key string, path string, line_no int, line string, ready struct<landed_at: timestamp, path: string>",
    "output": "feed_id long, path string, line_no int, line string",
}
_KEY = ["feed_id", "key"]


def landing_events(catalog: LandingCatalog) -> DataFrame:
    """One event for each CSV file directly inside a feed's folders, in landing order: feed_id, side, path, landed_at."""
    folders = feed_folders(catalog).select("feed_id", F.inline(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(folder).alias("folder")) for side, folder in zip(SIDES, ("left_folder", "right_folder"))
    ])))
    files = catalog.files.where(is_csv_name("path")).select("path", "landed_at", folder_of("path").alias("folder"))
    return files.join(folders, "folder").select("feed_id", "side", "path", "landed_at").orderBy("landed_at", "path")


def _landing() -> Column:
    """A file's place in the order of landing."""
    return F.struct("landed_at", "path")


@dataclass
class TwoSidedJob:
    """The work of each batch. Every table has one folder in `state_folder`."""

    catalog: LandingCatalog
    state_folder: str
    seed: int

    def _mapped_feeds(self, headers: DataFrame) -> DataFrame:
        """Feeds with both headers and a shared name: feed_id, left_pos, right_pos, ready, since_batch."""
        line = lambda side: F.max(F.when(F.col("side") == side, F.col("line")))
        both = headers.groupBy("feed_id").agg(
            line(TYPE1).alias("left"), line(TYPE2).alias("right"), F.max(_landing()).alias("ready"), F.max("batch_id").alias("since_batch")
        )
        key = join_key_of(header_names("left"), header_names("right"))
        found = both.where("left is not null and right is not null").withColumn("key", key).where("key is not null")
        return found.select("feed_id", "key.left_pos", "key.right_pos", "ready", "since_batch")

    def _keyed(self, files: DataFrame, side: str, position: str) -> DataFrame:
        """The keyed lines of some files: feed_id, key, path, line_no, line, landed_at, ready."""
        own = stored(files.where(F.col("side") == side).drop("side"))
        # As a list, the few paths of a batch let the scan skip the row groups of other files.
        paths = [r.path for r in own.select("path").toLocalIterator()]
        lines = self.catalog.lines(side).where(F.col("path").isin(paths)).select("path", "line_no", strip_final_cr("line").alias("line"))
        keyed = classify_lines(lines.join(bounded_broadcast(own), "path"), F.col(position)).where("reason is null")
        return keyed.select(*_KEY, "path", "line_no", "line", "landed_at", "ready")

    def _new_headers(self, batch: DataFrame, known: DataFrame) -> DataFrame:
        paths = [r.path for r in batch.select("path").toLocalIterator()]
        firsts = [self.catalog.lines(side).where(F.col("path").isin(paths) & (F.col("line_no") == 1)).select("path", strip_final_cr("line").alias("line")) for side in SIDES]
        found = firsts[0].union(firsts[1]).where("line != ''").join(batch, "path")
        first = found.groupBy("feed_id", "side").agg(F.min(F.struct("landed_at", "path", "line")).alias("first"))
        return first.join(known, ["feed_id", "side"], "left_anti").select("feed_id", "side", "first.path", "first.landed_at", "first.line")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        log = Commits(batch.sparkSession, self.state_folder)
        until = lambda table, last=batch_id: log.read_until(table, SCHEMAS[table], last)
        log.write(batch.select("feed_id", "side", "path", "landed_at"), "files", batch_id)
        log.write(self._new_headers(until("files").where(F.col("batch_id") == batch_id), until("headers", batch_id - 1)), "headers", batch_id)

        feeds = bounded_broadcast(self._mapped_feeds(until("headers")))
        is_new = (F.col("batch_id") == batch_id) | (F.col("since_batch") == batch_id)
        files = stored(until("files").join(feeds, "feed_id").where(is_new))
        touched = bounded_broadcast(files.select("feed_id").distinct())
        of_these = lambda table, last=batch_id: until(table, last).join(touched, "feed_id", "left_semi")

        brought = self._keyed(files, TYPE2, "right_pos").select(*_KEY, "path", "line_no", F.col("line").alias("right_line"))
        ranked = rank_right(brought, [*_KEY, "path"], ["line_no"])
        log.write(ranked.totals.join(files.select("path", "landed_at"), "path").select(*_KEY, "path", "landed_at", F.col("__rp_n").alias("n")), "steps", batch_id)
        in_order = Window.partitionBy(*_KEY).orderBy("landed_at", "path")
        steps = stored(of_these("steps").withColumn("landed", F.sum("n").over(in_order)))
        before = steps.where(F.col("batch_id") == batch_id).select(*_KEY, "path", (F.col("landed") - F.col("n")).alias("before"))
        numbered = ranked.ranked.join(before, [*_KEY, "path"]).select(*_KEY, (F.col("before") + F.col("__rp_idx")).alias("number"), "right_line")
        log.write(numbered, "right", batch_id, by_feed=True)

        first_seen = steps.groupBy(*_KEY).agg(F.min("batch_id").alias("first_batch")).where(F.col("first_batch") == batch_id)
        lines = self._keyed(files, TYPE1, "left_pos").withColumn("ready", F.greatest(_landing(), "ready")).drop("landed_at")
        lines = lines.withColumn("waited", F.lit(False)).unionByName(
            join_unique(of_these("waiting", batch_id - 1).drop("batch_id"), first_seen.select(*_KEY), _KEY, "left_semi").withColumn("waited", F.lit(True))
        )
        lines = stored(self._with_choice(lines, steps))
        log.write(lines.where("choice is null and not waited").drop("choice", "waited"), "waiting", batch_id, by_feed=True)
        drawn = lines.where("choice is not null").withColumn("number", draw_index(self.seed, ["path", "line_no"], F.col("choice")))
        pairs = drawn.join(of_these("right").drop("batch_id"), [*_KEY, "number"])
        log.write(pairs.select("feed_id", "path", "line_no", F.concat_ws(",", "line", "right_line").alias("line")), "output", batch_id)

    def _with_choice(self, lines: DataFrame, steps: DataFrame) -> DataFrame:
        """Add choice: how many type2 lines a line may draw from, null if its key has none.

        These are the ones landed when the line was ready, or else the first file's. Only keys with type2
        lines are looked up: where the key is a column that rarely matches, there is one for almost every line.
        """
        asked = lines.select(*_KEY, "ready").distinct().withColumn("asks", F.lit(True))
        known = steps.select(*_KEY, _landing().alias("ready"), F.lit(False).alias("asks"), "landed")
        so_far = Window.partitionBy(*_KEY).orderBy("ready", "asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        choice = F.coalesce(F.max("landed").over(so_far), F.min("landed").over(Window.partitionBy(*_KEY)))
        answers = asked.unionByName(known, allowMissingColumns=True).withColumn("choice", choice).where("asks and choice is not null")
        return join_unique(lines, answers.select(*_KEY, "ready", "choice"), [*_KEY, "ready"], "left")


def start_two_sided_stream(events: DataFrame, job: TwoSidedJob, checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
    """Start the job over a stream of landing events (feed_id, side, path, landed_at) that arrive in landing order.

    With available_now it handles the events there are and stops. Started again with the
    same checkpoint location and state folder, it goes on where it stopped.
    """
    writer = events.writeStream.foreachBatch(job.process_batch).option("checkpointLocation", checkpoint_location)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def paired_so_far(spark: SparkSession, state_folder: str) -> DataFrame:
    """All pairs made: feed_id, path, line_no, line."""
    return Commits(spark, state_folder).read("output", SCHEMAS["output"])
