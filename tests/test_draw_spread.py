"""The spread report agrees with the pairs of the run that it describes."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import functions as F

from rowpair.plans import catalog_jobs


def test_spread_report(spark, sf001):
    rows = {(r["feed_id"], r["key"]): r for r in catalog_jobs.hot_key_partner_spread(spark, sf001, seed=3).collect()}
    sizes = catalog_jobs.key_group_sizes(spark, sf001).where((F.col("left_rows") > 0) & (F.col("right_rows") > 0)).collect()
    assert {(r["feed_id"], r["key"]): (r["left_rows"], r["right_rows"]) for r in sizes} == {
        key: (r["pairs"], r["right_rows"]) for key, r in rows.items()
    }
    for r in rows.values():
        free = r["right_lines"] - 1
        if not free:
            assert r["most_draws"] == r["pairs"] and r["chi_square"] == 0
        elif r["pairs"] >= r["right_rows"]:
            assert abs(r["chi_square"] - free) <= 10 * sqrt(free) + 50
