"""Operator-level tests: keying, sampling, co-grouping and the random-match join."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowpair.operators import joins, keys, sampling, schema

LINE = "column_field_0,column_field_1,column_field_2,column_field_3,column_field_4,column_field_5"


def _lines(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "line string")


@pytest.mark.parametrize(
    "pos,expected",
    [
        (2, [("column_field_2", LINE)]),   # left side of a 2 -> 4 mapping
        (4, [("column_field_4", LINE)]),   # right side of the same mapping
        (None, []),                        # no mapping
        (12, []),                          # position beyond the line
    ],
)
def test_extract_and_filter_key(spark, pos, expected):
    keyed = keys.filter_valid_keys(keys.extract_key(_lines(spark, [LINE]), pos))
    assert [tuple(r) for r in keyed.select("key", "line").collect()] == expected


def test_key_trimming_and_reasons(spark):
    rows = [
        "\t1 ,a",       # trimmed to '1'
        "1\u00a0,a",    # U+00A0 stays
        " ,a",          # blank key
        "",             # empty line: short
        ",,,",          # only commas: short
        "x",            # one field, pos 1 missing: short
        "x,",           # trailing empty field dropped: short
        "x,  ,y",       # blank inner field
        "x,NULL",       # 'NULL' is an ordinary key
    ]
    df = keys.classify_lines(_lines(spark, rows), 0).select("line", "key", "reason").collect()
    got = {r["line"]: (r["key"], r["reason"]) for r in df}
    assert got["\t1 ,a"] == ("1", None)
    assert got["1\u00a0,a"] == ("1\u00a0", None)
    assert got[" ,a"] == (None, "blank_key")
    assert got[""] == (None, "short_row")
    assert got[",,,"] == (None, "short_row")
    at1 = keys.classify_lines(_lines(spark, rows), 1).select("line", "key", "reason").collect()
    got1 = {r["line"]: (r["key"], r["reason"]) for r in at1}
    assert got1["x"] == (None, "short_row")
    assert got1["x,"] == (None, "short_row")
    assert got1["x,  ,y"] == (None, "blank_key")
    assert got1["x,NULL"] == ("NULL", None)
    none = keys.classify_lines(_lines(spark, rows), None).select("reason").distinct().collect()
    assert [r[0] for r in none] == ["no_mapping"]


def test_join_key_rules(spark):
    def key(lh, rh):
        row = spark.range(1).select(
            schema.join_key_of(F.split(F.lit(lh), ","), F.split(F.lit(rh), ",")).alias("k")
        ).first()["k"]
        return None if row is None else tuple(row)

    assert key("a,b", "b,a") == ("a", 0, 1)
    assert key("id,id", "w,id,id") == ("id", 0, 1)
    assert key("ID,x", "id,y") is None
    assert key("\ufeffid,v", "id,v") == ("v", 1, 1)


def test_sample_any_is_repeatable_under_any_partitioning(spark):
    df = spark.range(1000).select((F.col("id") % 37).alias("a"), F.col("id").alias("b"))
    one = sampling.sample_any(df.repartition(1), 5).collect()
    seven = sampling.sample_any(df.repartition(7), 5).collect()
    assert one == seven and len(one) == 5
    assert sampling.sample_any(df, 0).count() == 0
    assert sampling.sample_any(df, 5000).count() == 1000


def test_cogroup_counts_and_sorted_lines(spark):
    left = spark.createDataFrame([("k", "b"), ("k", "a"), ("k", "a"), ("j", "z")], "key string, line string")
    right = spark.createDataFrame([("k", "r"), ("m", "q")], "key string, line string")
    got = {r["key"]: tuple(r)[1:] for r in joins.cogroup_by_key(left, right).collect()}
    assert got == {
        "k": (3, 1, ["a", "a", "b"], ["r"]),
        "j": (1, 0, ["z"], []),
        "m": (0, 1, [], ["q"]),
    }


def _draws(spark, left_lines, right_lines, seed, partitions=4, rows_per_bucket=2):
    # Two right rows per salt bucket, so a key's rows span several buckets.
    left = spark.createDataFrame([("k", x) for x in left_lines], "key string, left_line string").repartition(partitions)
    right = spark.createDataFrame([("k", x) for x in right_lines], "key string, right_line string").repartition(partitions)
    out = joins.random_match_join(left, right, "key", seed, rows_per_bucket=rows_per_bucket)
    return Counter((r["left_line"], r["right_line"]) for r in out.collect())


def _within_5_sigma(count, m, p):
    sd = math.sqrt(m * p * (1 - p))
    return abs(count - m * p) <= 5 * sd


def test_random_match_is_uniform(spark):
    m = 30000
    got = _draws(spark, [f"l{i}" for i in range(m)], ["a", "b", "c"], seed=42)
    assert sum(got.values()) == m
    per = Counter(r for (_, r) in got.elements())
    for r in "abc":
        assert _within_5_sigma(per[r], m, 1 / 3), per


def test_duplicate_right_rows_add_weight(spark):
    m = 30000
    got = _draws(spark, [f"l{i}" for i in range(m)], ["a", "a", "b"], seed=42)
    per = Counter(r for (_, r) in got.elements())
    assert _within_5_sigma(per["a"], m, 2 / 3), per


def test_identical_left_rows_draw_independently(spark):
    m = 30000
    got = _draws(spark, ["same"] * m, ["a", "b", "c"], seed=42)
    assert sum(got.values()) == m
    for r in "abc":
        assert _within_5_sigma(got[("same", r)], m, 1 / 3), got


def test_draw_depends_on_seed_not_partitioning(spark):
    lines = [f"l{i}" for i in range(2000)]
    a = _draws(spark, lines, ["a", "b", "c"], seed=1, partitions=1)
    b = _draws(spark, lines, ["a", "b", "c"], seed=1, partitions=7)
    c = _draws(spark, lines, ["a", "b", "c"], seed=2, partitions=7)
    assert a == b
    assert a != c


def test_random_match_never_multiplies_and_drops_unmatched(spark):
    left = spark.createDataFrame(
        [("k", "l1"), ("k", "l1"), ("j", "l2"), ("z", "l3"), (None, "l4")], "key string, left_line string"
    )
    right = spark.createDataFrame(
        [("k", "r1"), ("k", "r2"), ("k", "r2"), ("j", "r3"), (None, "r4")], "key string, right_line string"
    )
    out = joins.random_match_join(left, right, "key", 5).collect()
    assert Counter((r["key"], r["left_line"]) for r in out) == Counter({("k", "l1"): 2, ("j", "l2"): 1})
    for r in out:
        assert (r["key"], r["right_line"]) in {("k", "r1"), ("k", "r2"), ("j", "r3")}
    semi = joins.keep_matched(left.withColumnRenamed("left_line", "line"), right, "key")
    assert semi.count() == 3


def test_right_ranks_are_dense_across_buckets(spark):
    right = spark.createDataFrame(
        [("k", f"r{i}") for i in range(50)] + [("j", "x"), ("j", "x")], "key string, right_line string"
    )
    for per_bucket in (1, 3, 1 << 20):
        result = joins.rank_right(right, ["key"], ["right_line"], rows_per_bucket=per_bucket)
        assert result.rows == 52
        idx = {}
        for r in result.ranked.collect():
            idx.setdefault(r["key"], []).append(r["__rp_idx"])
        assert sorted(idx["k"]) == list(range(50))
        assert sorted(idx["j"]) == [0, 1]
        assert {r["key"]: r["__rp_n"] for r in result.totals.collect()} == {"k": 50, "j": 2}


def test_hot_copies_expand_across_chunks(spark):
    df = spark.createDataFrame([("x",)] * 50 + [("y",)] * 3, "v string")
    out, occ = joins.expand_copies(df, chunk=8)
    rows = Counter((r["v"], r[occ]) for r in out.collect())
    assert rows == Counter({**{("x", i): 1 for i in range(50)}, **{("y", i): 1 for i in range(3)}})


def test_hot_key_spread_over_buckets_keeps_the_laws(spark):
    # One key holds a third of the rows on both sides; 100 right rows per bucket
    # spread its 3,000 right rows over 30 ranking buckets.
    left_rows = [("hot", f"h{i}") for i in range(20000)] + [(f"k{i % 400}", f"c{i}") for i in range(40000)]
    right_rows = [("hot", f"r{i % 1000}") for i in range(3000)] + [(f"k{i % 400}", f"s{i}") for i in range(6000)]
    left = spark.createDataFrame(left_rows, "key string, left_line string").repartition(8)
    right = spark.createDataFrame(right_rows, "key string, right_line string").repartition(8)
    out = joins.random_match_join(left, right, "key", 11, left_id=["left_line"], rows_per_bucket=100).collect()
    assert Counter((r["key"], r["left_line"]) for r in out) == Counter(left_rows)
    right_count = Counter(right_rows)
    per_key = Counter(k for k, _ in right_rows)
    m = Counter(r["key"] for r in out)
    drawn = Counter((r["key"], r["right_line"]) for r in out)
    for (k, x), c in right_count.items():
        assert _within_5_sigma(drawn[(k, x)], m[k], c / per_key[k]), (k, x)
