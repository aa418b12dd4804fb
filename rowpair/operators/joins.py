"""Joins of keyed rows: co-group, semi and anti joins, and the random-match join.

The random-match join gives every left row whose key has right rows exactly
one right partner, drawn uniformly with replacement and independently per left
row. It never builds left x right pairs and never gathers a key's rows into one
value:

1. Each key's right rows are counted (a small, pre-aggregated table of
   totals n), salted into about n / 2**20 buckets by a hash, and ranked
   within (key, bucket), so a hot key's right rows are ranked by many tasks.
2. Per-(key, bucket) counts give each bucket's offset in its key; rank +
   offset is a dense index in [0, n).
3. Each left row joins the per-key totals (broadcast after a size check,
   otherwise a shuffle join) and draws idx = hash(seed, row identity) mod n.
4. An equi-join on (key, idx) attaches the partner. A hot key's left rows
   spread over n index values; AQE's skew-join handling splits what remains.

Row identity decides which left rows draw independently. Sources that know a
unique identity (such as path and line number) pass it and pay no extra
shuffle. Otherwise identical left rows are counted (partial aggregation
collapses copies before the shuffle) and re-expanded with an occurrence
number; groups of copies larger than a chunk are expanded across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rowpair.functions.draws import draw_index
from rowpair.operators.sizing import DEFAULT_MAX_BROADCAST_ROWS, checkpoint_dir

_P = "__rp_"
DEFAULT_ROWS_PER_BUCKET = 1 << 20
DEFAULT_COPY_CHUNK = 1 << 16


def _names(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def cogroup_by_key(
    left: DataFrame, right: DataFrame, on: str | Sequence[str] = "key", line_col: str = "line"
) -> DataFrame:
    """For every key on either side: both sides' row counts and sorted line arrays.

    Columns: the key columns, left_rows, right_rows, left_lines, right_lines.
    Lines are sorted by code point and repeated as often as they occur; an
    absent side gives 0 and an empty array.

    Each key's lines are gathered into one value, so this is a diagnostic for
    keys of bounded size, not a step of the pairing job.
    """
    on = _names(on)
    side = f"{_P}side"
    tagged = left.select(*on, F.col(line_col).alias("line"), F.lit(1).alias(side)).unionByName(
        right.select(*on, F.col(line_col).alias("line"), F.lit(2).alias(side))
    )
    # Pre-aggregate copies so repeated lines travel once through the shuffle.
    counted = tagged.groupBy(*on, side, "line").agg(F.count(F.lit(1)).alias("n"))
    rep = F.array_repeat(F.col("line"), F.col("n").cast("int"))
    return counted.groupBy(*on).agg(
        F.sum(F.when(F.col(side) == 1, F.col("n")).otherwise(0)).cast("bigint").alias("left_rows"),
        F.sum(F.when(F.col(side) == 2, F.col("n")).otherwise(0)).cast("bigint").alias("right_rows"),
        F.array_sort(F.flatten(F.collect_list(F.when(F.col(side) == 1, rep)))).alias("left_lines"),
        F.array_sort(F.flatten(F.collect_list(F.when(F.col(side) == 2, rep)))).alias("right_lines"),
    )


def distinct_keys(df: DataFrame, on: str | Sequence[str] = "key") -> DataFrame:
    """The distinct key tuples of a keyed DataFrame (partially aggregated before the shuffle)."""
    return df.select(*_names(on)).distinct()


def keep_matched(left: DataFrame, right: DataFrame, on: str | Sequence[str] = "key", **limits: int) -> DataFrame:
    """Left rows whose key occurs on the right; right copies never multiply them.

    Hot left keys are spread over all tasks; `limits` go to join_unique.
    """
    return join_unique(left, distinct_keys(right, on), on, "left_semi", **limits)


def drop_matched(left: DataFrame, right: DataFrame, on: str | Sequence[str] = "key", **limits: int) -> DataFrame:
    """Left rows whose key occurs nowhere on the right, null keys included.

    Hot left keys are spread over all tasks; `limits` go to join_unique.
    """
    return join_unique(left, distinct_keys(right, on), on, "left_anti", **limits)


def hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """The keys, null included, with more rows than a shuffle partition's fair share; None if there are none.

    At most `spark.sql.shuffle.partitions` keys can be that hot, so they fit
    the driver. Their columns are renamed to `__rp_hot_<name>`.
    """
    most = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n, seen = f"{_P}n", Observation()
    counts = df.groupBy(*on).agg(F.count(F.lit(1)).alias(n)).observe(seen, F.sum(n).alias("rows"))
    largest = counts.orderBy(F.col(n).desc()).limit(most).collect()
    hot = [row[:-1] for row in largest if row[n] * most > seen.get["rows"]]
    if not hot:
        return None
    fields = [StructField(f"{_P}hot_{k}", df.schema[k].dataType) for k in on]
    return df.sparkSession.createDataFrame(hot, StructType(fields))


def join_unique(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str] = "key",
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join with a right side that has each key once, however many left rows share a key.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'. A right side of at
    most `max_broadcast_rows` rows is broadcast, so the left rows stay where
    they are. Beyond that both sides are shuffled, except for the left rows
    of hot keys: these look up their few keys in a broadcast table, since a
    shuffle would send all rows of such a key to one task.
    """
    on = _names(on)
    if checkpoint_dir(right):
        right = right.checkpoint(eager=True)
    if right.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return left.join(F.broadcast(right), on, how)
    hot = hot_keys(left, on)
    if hot is None:
        return left.join(right, on, how)
    is_hot = reduce(and_, [F.col(k).eqNullSafe(F.col(f"{_P}hot_{k}")) for k in on])
    spread = left.join(F.broadcast(hot), is_hot, "left_semi")
    few = right.join(F.broadcast(hot), is_hot, "left_semi")
    rest = left.join(F.broadcast(hot), is_hot, "left_anti")
    return rest.join(right, on, how).unionByName(spread.join(F.broadcast(few), on, how))


def expand_counts(df: DataFrame, count_col: str, chunk: int = DEFAULT_COPY_CHUNK) -> tuple[DataFrame, str]:
    """Turn each row with a count c into c rows numbered 0 .. c-1 by an occurrence column.

    Rows with counts above `chunk` are cut into chunks that are redistributed
    before expansion, so no task rebuilds a huge group alone. The count
    column is dropped. Returns the DataFrame and the occurrence column's name.
    """
    cols = [c for c in df.columns if c != count_col]
    part, occ = f"{_P}chunk", f"{_P}occ"
    zero = F.lit(0).cast("bigint")
    small = df.where(F.col(count_col) <= chunk).withColumn(
        occ, F.explode(F.sequence(zero, F.col(count_col) - 1))
    )
    big = (
        df.where(F.col(count_col) > chunk)
        .withColumn(part, F.explode(F.sequence(zero, F.floor((F.col(count_col) - 1) / chunk))))
        .repartition(*[F.col(c) for c in cols], F.col(part))
        .withColumn(
            occ,
            F.explode(
                F.sequence(
                    F.col(part) * chunk,
                    F.least(F.col(count_col), (F.col(part) + 1) * chunk) - 1,
                )
            ),
        )
        .drop(part)
    )
    return small.unionByName(big).drop(count_col), occ


def expand_copies(df: DataFrame, chunk: int = DEFAULT_COPY_CHUNK) -> tuple[DataFrame, str]:
    """Give identical rows an occurrence number 0, 1, ... within their group of copies.

    Copies are counted first, so a group of copies costs one row in the
    shuffle, then re-expanded by expand_counts. Returns the DataFrame (input
    columns plus the occurrence column) and the name of that column.
    """
    copies = f"{_P}copies"
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))
    return expand_counts(grouped, copies, chunk)


@dataclass(frozen=True)
class RankedRight:
    """The right side of a random-match join, ranked once.

    ranked has the right columns plus a dense per-key index `__rp_idx`;
    totals has one row per key with its row count `__rp_n`; rows is the
    number of right rows when known.
    """

    ranked: DataFrame
    totals: DataFrame
    rows: int | None = None


def rank_right(
    right: DataFrame,
    on: Sequence[str],
    order: Sequence[str],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> RankedRight:
    """Number the right rows of each key densely from 0 and count them.

    The per-key totals come first, in a small pre-aggregated job (written to
    the checkpoint folder when the session names one), and are broadcast to
    the left side when they have at most `max_broadcast_rows` rows. A key with
    more than rows_per_bucket rows is salted into ceil(n / rows_per_bucket)
    buckets by a hash of its rows, so no ranking task sorts more than about
    rows_per_bucket rows of a key, however hot it is and however many keys there are. Rows are ranked within (key, bucket); a small
    table of per-bucket counts gives each bucket's offset in its key, and it
    meets the ranked rows where they already are, partitioned by (key,
    bucket).
    """
    b, c, off, rk, idx, n = (f"{_P}{s}" for s in ("b", "c", "off", "rk", "idx", "n"))
    on = list(on)
    payload = [x for x in right.columns if x not in on]
    totals = right.groupBy(*on).agg(F.count(F.lit(1)).alias(n))
    if checkpoint_dir(totals):
        # Written once to the shared checkpoint folder: later stages read it
        # instead of scanning the right side again, and its lineage is cut.
        totals = totals.checkpoint(eager=True)
    keys, rows = totals.agg(F.count(F.lit(1)), F.sum(n)).first()
    rows = rows or 0
    # Only keys that overflow a bucket are salted. There is at most one of them
    # for every rows_per_bucket right rows, so they can always be broadcast.
    hot = totals.where(F.col(n) > int(rows_per_bucket))
    buckets = F.ceil(F.col(n) / F.lit(int(rows_per_bucket)))
    bucket = F.pmod(F.xxhash64(*[F.col(x) for x in order]), buckets)
    salted = (
        right.dropna(subset=on)
        .join(F.broadcast(hot), on, "left")
        .withColumn(b, F.coalesce(bucket, F.lit(0)))
        .drop(n)
    )
    counts = salted.groupBy(*on, b).agg(F.count(F.lit(1)).alias(c))
    offsets = counts.select(
        *on, b, (F.sum(c).over(Window.partitionBy(*on).orderBy(b)) - F.col(c)).alias(off)
    )
    ranked = (
        salted.withColumn(rk, F.row_number().over(Window.partitionBy(*on, b).orderBy(*order)) - 1)
        .join(offsets, on + [b])
        .select(*on, (F.col(off) + F.col(rk)).alias(idx), *payload)
    )
    if keys <= max_broadcast_rows:
        totals = F.broadcast(totals)
    return RankedRight(ranked, totals, rows)


def random_match_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    seed: int | Column,
    *,
    left_id: Sequence[str] | None = None,
    right_order: Sequence[str] | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    copy_chunk: int = DEFAULT_COPY_CHUNK,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Attach to each left row one uniformly drawn right row with the same key.

    Both sides carry the key columns `on` under the same names; their other
    column names must differ. Left rows without a right partner give nothing,
    and no left row is ever multiplied. Duplicate right rows add weight.

    `left_id` names left columns that are unique per row; without it,
    identical left rows are told apart by an occurrence number. `right_order`
    orders a key's right rows (default: all right columns); rows that tie on
    it must be identical. The result depends only on the input and `seed`.
    """
    on = _names(on)
    payload = [x for x in right.columns if x not in on]
    order = list(right_order) if right_order else (payload or on)
    ranked = rank_right(right, on, order, rows_per_bucket, max_broadcast_rows)
    return attach_partners(left, ranked, on, seed, left_id=left_id, copy_chunk=copy_chunk)


def attach_partners(
    left: DataFrame,
    right: RankedRight,
    on: str | Sequence[str],
    seed: int | Column,
    *,
    left_id: Sequence[str] | None = None,
    copy_chunk: int = DEFAULT_COPY_CHUNK,
) -> DataFrame:
    """The second half of random_match_join, for a right side ranked once.

    `right` comes from rank_right (its tables may have been stored and read
    back); each left row draws an index below its key's total and joins the
    right row with that index.
    """
    on = _names(on)
    idx, n = f"{_P}idx", f"{_P}n"
    if left_id is None:
        left_x, occ = expand_copies(left, copy_chunk)
        identity = [*left.columns, occ]
        drop = [occ]
    else:
        left_x, identity, drop = left, list(left_id), []

    drawn = left_x.join(right.totals, on).withColumn(idx, draw_index(seed, identity, F.col(n)))
    # Each (key, index) names one right row and the indexes hash evenly, so
    # a large ranked side is a safe hash-build side and the left side is
    # streamed through without being sorted. A small one is left to AQE,
    # which broadcasts it.
    large = right.rows is not None and right.rows > DEFAULT_MAX_BROADCAST_ROWS
    build = right.ranked.hint("shuffle_hash") if large else right.ranked
    return drawn.join(build, on + [idx]).drop(idx, n, *drop)


def concat_rows(pairs: DataFrame, left_col: str = "left_line", right_col: str = "right_line") -> DataFrame:
    """Render each pair as one line: the left line, a comma, the right line."""
    return pairs.select(F.concat(F.col(left_col), F.lit(","), F.col(right_col)).alias("line"))


def concat_columns(left_col: Column, right_col: Column) -> Column:
    """The column form of concat_rows, for jobs that keep other columns."""
    return F.concat(left_col, F.lit(","), right_col)
