"""Streaming form of the pairing job: pair type1 files as they land.

Landing events (feed_id, path, landed_at), one per type1 CSV file, arrive on
a stream in landing order, for example as notification files dropped by the
storage system. Each micro-batch:

1. fixes the mapping of every feed seen for the first time: the header of
   its first non-empty type1 file to land and the header of its type2
   folder; a mapping never changes afterwards;
2. for a newly mapped feed, keys and ranks all lines of its type2 folder
   once, as a fixed table (the right side of the random-match join);
3. keys the lines of the batch's files, drops short and blank-key lines,
   draws one partner per line from the stored right side and writes
   "left,right" lines with the feed id.

Everything a batch produces is written to an attempt folder and committed by
renaming it to ``<kind>/batch_id=<n>``; a batch replayed after a restart
finds its committed folders and does not write them twice, and readers only
see committed folders. The stream's checkpoint makes sure each landing event
is processed exactly once, so a restart neither repeats nor skips a file.
Draws depend on the seed and each line's (path, line_no), never on timing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowpair.functions.text import folder_of, is_csv_name, strip_final_cr
from rowpair.operators.joins import RankedRight, attach_partners, rank_right
from rowpair.operators.keys import classify_lines
from rowpair.functions.text import header_names
from rowpair.operators.schema import folder_headers, join_key_of
from rowpair.plans.feeds import OK, mapping_status
from rowpair.sinks.files import HadoopFiles
from rowpair.sources.catalog import FEED_FOLDER_TEMPLATE, TYPE1, TYPE2, LandingCatalog

EVENT_SCHEMA = "feed_id bigint, path string, landed_at timestamp"
MAPPING_SCHEMA = "feed_id bigint, left_pos int, right_pos int, status string"
RANKED_SCHEMA = "feed_id bigint, key string, __rp_idx bigint, right_line string"
TOTALS_SCHEMA = "feed_id bigint, key string, __rp_n bigint"
OUTPUT_SCHEMA = "feed_id bigint, line string"


def landing_events(catalog: LandingCatalog) -> DataFrame:
    """The landing events of a catalogue: one per type1 CSV file, in landing order.

    Columns: feed_id, path, landed_at; ordered by landed_at, then path.
    """
    path = F.col("path")
    return (
        catalog.files.where(is_csv_name(path) & folder_of(path).endswith(f"/{TYPE1}"))
        .select("feed_id", "path", "landed_at")
        .orderBy("landed_at", "path")
    )


def files_per_batch(backlog: int, at_least: int, batches: int = 4) -> int:
    """How many landing events a batch takes when `backlog` of them wait.

    A batch runs the same few jobs and looks through the same tables however few files it brings. So a long
    backlog is worked off in about `batches` larger batches, not in ever more small ones.
    """
    return max(at_least, -(-backlog // batches))


class Commits:
    """Per-batch outputs committed by renaming an attempt folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = HadoopFiles(spark, self.root)

    def _final(self, kind: str, batch_id: int) -> str:
        return f"{self.root}/{kind}/batch_id={batch_id}"

    def done(self, kind: str, batch_id: int) -> bool:
        return self.fs.fs.exists(self.fs.path(self._final(kind, batch_id)))

    def write(self, df: DataFrame, kind: str, batch_id: int, by_feed: bool = False) -> None:
        """Commit a batch's rows once.

        by_feed keeps a feed's rows together, so that readers skip those of others. The number of
        files follows the amount of data, not the number of feeds.
        """
        final = self._final(kind, batch_id)
        if self.done(kind, batch_id):
            return
        attempt = f"{self.root}/{kind}/_attempt-{batch_id}-{uuid.uuid4().hex}"
        if by_feed:
            df = df.hint("rebalance", "feed_id").sortWithinPartitions("feed_id")
        df.write.parquet(attempt)
        if self.done(kind, batch_id) or not self.fs.fs.rename(self.fs.path(attempt), self.fs.path(final)):
            self.fs.delete_tree(attempt)

    def read_until(self, kind: str, schema: str, batch_id: int) -> DataFrame:
        """The rows committed up to a batch, with their batch_id."""
        folder = f"{self.root}/{kind}"
        if not self.fs.fs.exists(self.fs.path(folder)):
            return self.spark.createDataFrame([], f"{schema}, batch_id bigint")
        names = [*self.spark.createDataFrame([], schema).columns, "batch_id"]
        rows = self.spark.read.schema(f"{schema}, batch_id bigint").parquet(folder)
        return rows.where(F.col("batch_id") <= batch_id).select(*names)

    def read(self, kind: str, schema: str) -> DataFrame:
        return self.read_until(kind, schema, (1 << 63) - 1).drop("batch_id")


@dataclass
class LandedStreamJob:
    """The per-batch logic of the streaming pairing job."""

    catalog: LandingCatalog
    state_folder: str
    seed: int
    template: str = FEED_FOLDER_TEMPLATE

    def _folder(self, feed_id: int, side: str) -> str:
        return self.template.format(feed_id=feed_id, side=side)

    def _right_headers(self, feed_ids: list[int]) -> dict[int, str]:
        """Header line of each feed's type2 folder, for the feeds that have one (one job)."""
        folders = {self._folder(f, TYPE2): f for f in feed_ids}
        path = F.col("path")
        firsts = (
            self.catalog.type2_lines.where((F.col("line_no") == 1) & is_csv_name(path))
            .withColumn("folder", folder_of(path))
            .where(F.col("folder").isin(list(folders)))
            .withColumn("line", strip_final_cr("line"))
        )
        return {folders[r["folder"]]: r["header_line"] for r in folder_headers(firsts).collect()}

    def _new_mappings(self, spark: SparkSession, events: list, known: set) -> list[tuple]:
        new_feeds = sorted({e["feed_id"] for e in events} - known)
        if not new_feeds:
            return []
        paths = [e["path"] for e in events if e["feed_id"] in new_feeds]
        firsts = dict(
            self.catalog.type1_lines.where(F.col("path").isin(paths) & (F.col("line_no") == 1))
            .select("path", strip_final_cr("line"))
            .collect()
        )
        headers = []
        for fid in new_feeds:
            landed = sorted((e for e in events if e["feed_id"] == fid), key=lambda e: (e["landed_at"], e["path"]))
            first = next((e for e in landed if e["path"] in firsts), None)
            if first is not None:
                headers.append((fid, firsts[first["path"]]))
        if not headers:
            return []
        right = self._right_headers([fid for fid, _ in headers])
        pairs = spark.createDataFrame(
            [(fid, lh, right.get(fid)) for fid, lh in headers], "feed_id bigint, lh string, rh string"
        )
        key = join_key_of(header_names("lh"), header_names("rh"))
        status = mapping_status(F.col("lh"), F.col("rh"), key)
        rows = pairs.select(
            "feed_id",
            F.when(status == OK, key["left_pos"]).alias("left_pos"),
            F.when(status == OK, key["right_pos"]).alias("right_pos"),
            status.alias("status"),
        ).collect()
        return [tuple(r) for r in rows]

    def _right_tables(self, spark: SparkSession, mappings: list[tuple]) -> tuple[DataFrame, DataFrame] | None:
        folders = [(self._folder(fid, TYPE2), fid, pos) for fid, _, pos, status in mappings if status == OK]
        if not folders:
            return None
        # One scan for all new feeds; `folders` has one row for each of them.
        path = F.col("path")
        lines = (
            self.catalog.type2_lines.where(is_csv_name(path))
            .select(folder_of(path).alias("folder"), "path", "line_no", strip_final_cr("line").alias("line"))
            .join(F.broadcast(spark.createDataFrame(folders, "folder string, feed_id bigint, pos int")), "folder")
        )
        right = (
            classify_lines(lines, F.col("pos"))
            .where(F.col("reason").isNull())
            .select(
                "feed_id",
                "key",
                F.col("path").alias("r_path"),
                F.col("line_no").alias("r_line_no"),
                F.col("line").alias("right_line"),
            )
        )
        ranked = rank_right(right, ["feed_id", "key"], ["r_path", "r_line_no"])
        return ranked.ranked.select("feed_id", "key", "__rp_idx", "right_line"), ranked.totals

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        commits = Commits(spark, self.state_folder)
        events = batch.select("feed_id", "path", "landed_at").collect()
        if not events:
            return
        # Longer lists of paths would reach the Parquet scan only as their
        # minimum and maximum; as a list they skip the row groups of other files.
        spark.conf.set("spark.sql.parquet.pushdown.inFilterThreshold", max(10, len(events)))
        if not commits.done("mappings", batch_id):
            known = {r["feed_id"] for r in commits.read("mappings", MAPPING_SCHEMA).select("feed_id").collect()}
            rows = self._new_mappings(spark, events, known)
            tables = self._right_tables(spark, rows)
            if tables is not None:
                commits.write(tables[0], "right_ranked", batch_id, by_feed=True)
                commits.write(tables[1], "right_totals", batch_id, by_feed=True)
            commits.write(spark.createDataFrame(rows, MAPPING_SCHEMA), "mappings", batch_id)

        mappings = commits.read("mappings", MAPPING_SCHEMA).where(F.col("status") == OK)
        feeds = sorted({e["feed_id"] for e in events})
        files = spark.createDataFrame([(e["feed_id"], e["path"]) for e in events], "feed_id bigint, path string")
        lines = (
            self.catalog.type1_lines.where(F.col("path").isin([e["path"] for e in events]))
            .join(F.broadcast(files), "path")
            .join(F.broadcast(mappings.where(F.col("feed_id").isin(feeds))), "feed_id")
            .withColumn("line", strip_final_cr("line"))
        )
        keyed = classify_lines(lines, F.col("left_pos")).where(F.col("reason").isNull())
        ranked = commits.read("right_ranked", RANKED_SCHEMA).where(F.col("feed_id").isin(feeds))
        totals = commits.read("right_totals", TOTALS_SCHEMA).where(F.col("feed_id").isin(feeds))
        pairs = attach_partners(
            keyed.select("feed_id", "key", "path", "line_no", F.col("line").alias("left_line")),
            RankedRight(ranked, totals),
            ["feed_id", "key"],
            self.seed,
            left_id=["path", "line_no"],
        )
        out = pairs.select("feed_id", F.concat(F.col("left_line"), F.lit(","), F.col("right_line")).alias("line"))
        commits.write(out, "output", batch_id, by_feed=True)


def start_landed_stream(
    events: DataFrame,
    job: LandedStreamJob,
    checkpoint_location: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming job over a stream of landing events.

    With available_now the query processes every event available at start
    in micro-batches and stops; otherwise it keeps running. Restarting with
    the same checkpoint location and state folder resumes where it stopped.
    """
    writer = events.writeStream.foreachBatch(job.process_batch).option(
        "checkpointLocation", checkpoint_location
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def landed_stream_results(spark: SparkSession, state_folder: str) -> DataFrame:
    """Everything the streaming job has committed so far: feed_id, line."""
    return Commits(spark, state_folder).read("output", OUTPUT_SCHEMA)
