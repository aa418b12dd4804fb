"""As-of joins: for each row, the first moment of another table that is not earlier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowpair.operators.joins import join_unique


def join_next(left: DataFrame, right: DataFrame, on: Sequence[str], at: str, value: str, block: int, **limits: int) -> DataFrame:
    """`left` with `next_at` and `value`: the row of `right` with the same `on` and the earliest `at` that is not before the left one.

    `at` holds whole numbers, such as seconds. Of several right rows at that moment, the one with the
    smallest `value` counts. Both new columns are null if there is none, or if `at` or a key is null.

    Equal moments are searched once, in blocks of `block` units of `at`, and each
    block learns the first moment of later ones. No task therefore holds more
    than `block` moments of a key, however many rows it has; `limits` go to join_unique,
    which brings the answers back to the rows.
    """
    on, place = list(on), F.floor(F.col(at) / block).alias("block")
    asked = left.select(*on, at).dropna().distinct().select(*on, at, place, F.lit(None).cast(right.schema[value].dataType).alias("found"), F.lit(True).alias("asks"))
    known = right.dropna(subset=[*on, at, value]).groupBy(*on, at).agg(F.min(value).alias("found"))
    known = known.select(*on, at, place, "found", F.lit(False).alias("asks"))

    first = known.groupBy(*on, "block").agg(F.min(F.struct(F.col(at).alias("next_at"), F.col("found").alias(value))).alias("first"))
    blocks = first.unionByName(asked.select(*on, "block").distinct(), allowMissingColumns=True)
    blocks = blocks.groupBy(*on, "block").agg(F.first("first", ignorenulls=True).alias("first"))
    after = Window.partitionBy(*on).orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    blocks = blocks.withColumn("later", F.first("first", ignorenulls=True).over(after)).select(*on, "block", "later")

    own = F.when(~F.col("asks"), F.struct(F.col(at).alias("next_at"), F.col("found").alias(value)))
    from_here = Window.partitionBy(*on, "block").orderBy(at, F.desc("asks")).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    found = (
        asked.unionByName(known)
        .withColumn("next", F.first(own, ignorenulls=True).over(from_here))
        .where("asks")
        .join(blocks, [*on, "block"])
        .withColumn("next", F.coalesce("next", "later"))
        .where("next is not null")
        .select(*on, at, "next.*")
    )
    return join_unique(left, found, [*on, at], "left", **limits)
