"""Joins with unique keys: right for any kind of join, and no task gets all rows of a hot key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowpair.operators.joins import drop_matched, join_unique, keep_matched

ROWS = 200_000


@pytest.fixture(scope="module")
def left(spark):
    """Half of all rows under key 7, a tenth under null, the others under 2,000 keys."""
    key = "case when id % 2 = 0 then 7 when id % 10 = 1 then null else id % 2000 end"
    return spark.range(ROWS).selectExpr(f"{key} as key", "id as row")


@pytest.fixture(scope="module")
def right(spark):
    return spark.range(6000).selectExpr("if(id < 3000, 7, id div 4) as key", "'x' as note")


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_semi_and_anti_joins_split_the_left_side(spark, left, right, broadcast_rows):
    rows, keys = left.collect(), {r.key for r in right.collect()}
    kept = keep_matched(left, right, max_broadcast_rows=broadcast_rows)
    dropped = drop_matched(left, right, max_broadcast_rows=broadcast_rows)
    assert {r.row for r in kept.collect()} == {r.row for r in rows if r.key in keys}
    assert {r.row for r in dropped.collect()} == {r.row for r in rows if r.key not in keys}
    assert kept.count() + dropped.count() == ROWS


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookups_attach_the_one_right_row(spark, left, how):
    right = spark.range(1000).selectExpr("id as key", "id * 10 as value")
    found = join_unique(left, right, "key", how, max_broadcast_rows=0).collect()
    expected = {(r.key, r.row, r.key * 10 if r.key is not None and r.key < 1000 else None) for r in left.collect()}
    assert {tuple(r) for r in found} == {r for r in expected if how == "left" or r[2] is not None}
    assert len({r.row for r in found}) == len(found)


@pytest.mark.parametrize("join", [keep_matched, drop_matched])
def test_no_task_gets_a_whole_hot_key(spark, left, right, join):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = join(left, right, max_broadcast_rows=0)
        sizes = joined.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sizes.max() <= 2 * ROWS / int(spark.conf.get("spark.sql.shuffle.partitions"))
