"""The physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from rowpair.operators.joins import rank_right
from rowpair.plans import catalog_jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize(
    "name",
    [
        "associate_all_feeds",
        "random_match_join",
        "keep_matched",
        "unmatched_left_rows",
        "key_group_sizes",
        "largest_key_groups",
        "match_rate_by_feed",
        "dropped_rows_by_reason",
        "estimate_key_overlap",
        "random_match_typed",
    ],
)
def test_no_pairs_and_no_python_per_row(spark, sf001, name):
    plan = _plan(spark, getattr(catalog_jobs, name)(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"


def test_all_feeds_prunes_columns_and_joins_files_by_path(spark, sf001):
    plan = _plan(spark, catalog_jobs.associate_all_feeds(spark, sf001))
    assert "ReadSchema: struct<path:string,line_no:int,line:string>" in plan
    # Lines meet their file's feed and key position in a broadcast join on path,
    # with no per-line path parsing; the per-key totals are broadcast too.
    assert "substring_index" not in plan
    assert plan.count("BroadcastExchange") >= 3


def test_counts_are_partial_before_the_shuffle(spark, sf001):
    plan = _plan(spark, catalog_jobs.key_group_sizes(spark, sf001))
    assert "partial_count(1)" in plan


def test_top_k_is_limited_per_task_before_the_shuffle(spark, sf001):
    plan = _plan(spark, catalog_jobs.largest_key_groups(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_headers_read_only_first_lines(spark, sf001):
    plan = _plan(spark, catalog_jobs.discover_join_keys_all_feeds(spark, sf001))
    assert "EqualTo(line_no,1)" in plan


def test_hot_keys_are_split_however_many_keys_there_are(spark):
    right = spark.range(3000).selectExpr("if(id < 2000, 0, id) as k", "id as v")
    ranked = rank_right(right, ["k"], ["v"], rows_per_bucket=100, max_broadcast_rows=0).ranked
    plan = _plan(spark, ranked)
    assert "hashpartitioning(k" in plan and "__rp_b" in plan.split("hashpartitioning(k")[1].split(")")[0]
    found = ranked.groupBy("k").agg({"__rp_idx": "max", "*": "count"}).collect()
    assert all(r["max(__rp_idx)"] + 1 == r["count(1)"] for r in found) and len(found) == 1001
