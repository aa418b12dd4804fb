"""Jobs over a landing catalogue stored as Parquet tables in one directory.

Each function takes a SparkSession and the directory that holds
``landed_files``, ``manifest_lines``, ``slot_lines`` and ``feed_runs`` (and, for
the typed pairing, ``orders`` and ``lineitem``), and returns a lazy DataFrame.
Single-folder jobs take the folders as arguments; when they are omitted the
folders of the feed with the lowest id are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowpair.functions.draws import fresh_seed
from rowpair.operators import joins, keys, sampling, schema
from rowpair.plans import audits, quoted, reports, typed
from rowpair.plans.associate import pair_all_feeds, pair_typed
from rowpair.sources.catalog import (
    FEED_FOLDER_TEMPLATE,
    TYPE1,
    TYPE2,
    LandingCatalog,
    csv_files,
    folder_lines,
    side_of_folder,
)

DEFAULT_SEED = 42


def _catalog(spark: SparkSession, tables_dir: str) -> LandingCatalog:
    return LandingCatalog.load(spark, tables_dir)


def first_feed_folders(catalog: LandingCatalog) -> tuple[str, str]:
    """The type1 and type2 folders of the feed with the lowest id."""
    feed_id = catalog.files.agg(F.min("feed_id")).first()[0]
    if feed_id is None:
        raise ValueError("the catalogue lists no files")
    return (
        FEED_FOLDER_TEMPLATE.format(feed_id=feed_id, side=TYPE1),
        FEED_FOLDER_TEMPLATE.format(feed_id=feed_id, side=TYPE2),
    )


def _left(catalog: LandingCatalog, folder: str | None) -> str:
    return folder or first_feed_folders(catalog)[0]


def _pair(catalog: LandingCatalog, left: str | None, right: str | None) -> tuple[str, str]:
    if left and right:
        return left, right
    l0, r0 = first_feed_folders(catalog)
    return left or l0, right or r0


def match_files(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The CSV files directly inside a folder with their byte lengths: path, length."""
    catalog = _catalog(spark, tables_dir)
    return csv_files(catalog, _left(catalog, folder))


def scan_lines(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every line of a folder's CSV files as untyped text: line."""
    catalog = _catalog(spark, tables_dir)
    return folder_lines(catalog, _left(catalog, folder)).select("line")


def sample_any(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """Any n landed files, the same ones on every run: path, feed_id, landed_at."""
    files = _catalog(spark, tables_dir).files.select("path", "feed_id", "landed_at")
    return sampling.sample_any(files, n, order_by=["path"])


def discover_header(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """A folder's column names: pos, name. Fails when the folder has no header."""
    catalog = _catalog(spark, tables_dir)
    folder = _left(catalog, folder)
    return schema.discover_header(folder_lines(catalog, folder), what=folder)


def _mapping(catalog: LandingCatalog, left: str, right: str) -> tuple[int, int] | None:
    names_l = schema.discover_header(folder_lines(catalog, left), what=left)
    names_r = schema.discover_header(folder_lines(catalog, right), what=right)
    row = schema.discover_join_key(names_l, names_r).first()
    return None if row is None else (row["left_pos"], row["right_pos"])


def discover_join_key(
    spark: SparkSession, tables_dir: str, left: str | None = None, right: str | None = None
) -> DataFrame:
    """The join column of two folders: name, left_pos, right_pos (zero or one row)."""
    catalog = _catalog(spark, tables_dir)
    left, right = _pair(catalog, left, right)
    names_l = schema.discover_header(folder_lines(catalog, left), what=left)
    names_r = schema.discover_header(folder_lines(catalog, right), what=right)
    return schema.discover_join_key(names_l, names_r)


def _default_pos(catalog: LandingCatalog, folder: str) -> int | None:
    side = side_of_folder(folder)
    sibling = folder.rsplit("/", 1)[0] + "/" + (TYPE2 if side == TYPE1 else TYPE1)
    left, right = (folder, sibling) if side == TYPE1 else (sibling, folder)
    mapping = _mapping(catalog, left, right)
    if mapping is None:
        return None
    return mapping[0] if side == TYPE1 else mapping[1]


def extract_key(
    spark: SparkSession, tables_dir: str, folder: str | None = None, pos: int | None = -1
) -> DataFrame:
    """Each line of a folder keyed by the trimmed field at pos: key, line.

    pos=-1 (the default) uses the folder's position in its feed's join key;
    None means no mapping.
    """
    catalog = _catalog(spark, tables_dir)
    folder = _left(catalog, folder)
    if pos == -1:
        pos = _default_pos(catalog, folder)
    return keys.extract_key(folder_lines(catalog, folder), pos).select("key", "line")


def filter_valid_keys(
    spark: SparkSession, tables_dir: str, folder: str | None = None, pos: int | None = -1
) -> DataFrame:
    """The keyed lines of a folder that have a usable key: key, line."""
    return keys.filter_valid_keys(extract_key(spark, tables_dir, folder, pos))


def _keyed_pair(
    catalog: LandingCatalog, left: str | None, right: str | None, with_identity: bool = False
) -> tuple[DataFrame, DataFrame] | None:
    left, right = _pair(catalog, left, right)
    mapping = _mapping(catalog, left, right)
    if mapping is None:
        return None
    cols = ["key", "line", "path", "line_no"] if with_identity else ["key", "line"]
    lk = keys.filter_valid_keys(keys.extract_key(folder_lines(catalog, left), mapping[0])).select(*cols)
    rk = keys.filter_valid_keys(keys.extract_key(folder_lines(catalog, right), mapping[1])).select(*cols)
    return lk, rk


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def cogroup_by_key(
    spark: SparkSession, tables_dir: str, left: str | None = None, right: str | None = None
) -> DataFrame:
    """Per key on either side: key, left_rows, right_rows, left_lines, right_lines."""
    pair = _keyed_pair(_catalog(spark, tables_dir), left, right)
    if pair is None:
        return _empty(
            spark,
            "key string, left_rows bigint, right_rows bigint, "
            "left_lines array<string>, right_lines array<string>",
        )
    return joins.cogroup_by_key(*pair)


def keep_matched(
    spark: SparkSession, tables_dir: str, left: str | None = None, right: str | None = None
) -> DataFrame:
    """Left keyed lines whose key has a right keyed line: key, line."""
    pair = _keyed_pair(_catalog(spark, tables_dir), left, right)
    if pair is None:
        return _empty(spark, "key string, line string")
    return joins.keep_matched(*pair).select("key", "line")


def random_match_join(
    spark: SparkSession,
    tables_dir: str,
    left: str | None = None,
    right: str | None = None,
    seed: int | None = DEFAULT_SEED,
) -> DataFrame:
    """Each matched left keyed line with one drawn right line: key, left_line, right_line."""
    seed = fresh_seed() if seed is None else seed
    pair = _keyed_pair(_catalog(spark, tables_dir), left, right, with_identity=True)
    if pair is None:
        return _empty(spark, "key string, left_line string, right_line string")
    lk, rk = pair
    l_ = lk.select("key", F.col("line").alias("left_line"), "path", "line_no")
    r_ = rk.select(
        "key",
        F.col("line").alias("right_line"),
        F.col("path").alias("right_path"),
        F.col("line_no").alias("right_line_no"),
    )
    out = joins.random_match_join(
        l_, r_, "key", seed, left_id=["path", "line_no"], right_order=["right_path", "right_line_no"]
    )
    return out.select("key", "left_line", "right_line")


def concat_rows(
    spark: SparkSession,
    tables_dir: str,
    left: str | None = None,
    right: str | None = None,
    seed: int | None = DEFAULT_SEED,
) -> DataFrame:
    """Each drawn pair as one text line: line."""
    return joins.concat_rows(random_match_join(spark, tables_dir, left, right, seed))


def discover_headers_all_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names of every type1 and type2 folder: folder, pos, name."""
    return reports.discover_headers_all_folders(_catalog(spark, tables_dir))


def discover_join_keys_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed's join column: feed_id, name, left_pos, right_pos, status."""
    return reports.discover_join_keys_all_feeds(_catalog(spark, tables_dir))


def files_with_foreign_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV files whose first line differs from their folder's header: folder, path, first_line."""
    return reports.files_with_foreign_header(_catalog(spark, tables_dir))


def dropped_rows_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped before joining: feed_id, side, reason, rows."""
    return reports.dropped_rows_by_reason(_catalog(spark, tables_dir))


def dropped_lines_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line the job of every feed drops: feed_id, side, path, line, reason."""
    return reports.dropped_lines_all_feeds(_catalog(spark, tables_dir))


def unmatched_left_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left keyed lines without a partner in their feed: feed_id, key, line."""
    return reports.unmatched_left_rows(_catalog(spark, tables_dir))


def key_group_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed line counts per feed and key: feed_id, key, left_rows, right_rows."""
    return reports.key_group_sizes(_catalog(spark, tables_dir))


def largest_key_groups(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top k keys per feed by left keyed lines: feed_id, rank, key, left_rows, right_rows."""
    return reports.largest_key_groups(_catalog(spark, tables_dir), k)


def match_rate_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-feed line, key and match counts with the matched share."""
    return reports.match_rate_by_feed(_catalog(spark, tables_dir))


def estimate_key_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys per feed: feed_id, left_keys, right_keys, shared_keys."""
    return reports.estimate_key_overlap(_catalog(spark, tables_dir))


def files_landed_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV files that repeat an earlier file of their folder: path, first_path, lines."""
    return audits.files_landed_twice(_catalog(spark, tables_dir))


def keys_lost_to_spelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type1 keys that miss a type2 key only by case or outer space, with both row counts."""
    return audits.keys_lost_to_spelling(_catalog(spark, tables_dir))


def compare_column_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type1 lines that each pair of columns would match, per feed."""
    return audits.compare_column_pairs(_catalog(spark, tables_dir))


def hot_key_partner_spread(
    spark: SparkSession, tables_dir: str, seed: int | None = DEFAULT_SEED
) -> DataFrame:
    """How evenly the partners drawn for each key spread over its type2 lines."""
    return audits.hot_key_partner_spread(_catalog(spark, tables_dir), fresh_seed() if seed is None else seed)


def parse_quoted_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quoted record under its file's own header: path, line_no, names, values."""
    return quoted.parse_quoted_records(_catalog(spark, tables_dir))


def next_shift_per_parcel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each parcel can leave: feed_id, parcel_id, starts_at, slot_id."""
    catalog = _catalog(spark, tables_dir)
    parcels = typed.current(catalog, TYPE1, typed.PARCELS, "zone", "created_at")
    return typed.next_shifts(parcels, typed.current(catalog, TYPE2, typed.SLOTS, "zone", "created_at", "shift_start"))


def plan_courier_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slot that carries each parcel, within its capacity: feed_id, parcel_id, slot_id."""
    catalog = _catalog(spark, tables_dir)
    parcels = typed.current(catalog, TYPE1, typed.PARCELS, "zone", "weight_g")
    return typed.courier_loads(parcels, typed.current(catalog, TYPE2, typed.SLOTS, "zone", "capacity_kg"))


def check_run_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged run request checked before running: run_id, feed_id, outcome."""
    catalog = _catalog(spark, tables_dir)
    runs = spark.read.parquet(f"{tables_dir.rstrip('/')}/feed_runs.parquet")
    return reports.check_run_inputs(catalog, runs)


def associate_all_feeds(
    spark: SparkSession, tables_dir: str, seed: int | None = DEFAULT_SEED
) -> DataFrame:
    """The pairing job for every feed at once: feed_id, line."""
    seed = fresh_seed() if seed is None else seed
    return pair_all_feeds(_catalog(spark, tables_dir), seed)


def random_match_typed(
    spark: SparkSession, tables_dir: str, seed: int | None = DEFAULT_SEED
) -> DataFrame:
    """One uniformly drawn line item attached to each order that has any."""
    seed = fresh_seed() if seed is None else seed
    base = tables_dir.rstrip("/")
    return pair_typed(
        spark.read.parquet(f"{base}/orders.parquet"),
        spark.read.parquet(f"{base}/lineitem.parquet"),
        seed,
    )
