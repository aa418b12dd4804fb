"""Cross-checks between reports and the all-feeds pairing job."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from rowpair.plans import catalog_jobs
from rowpair.sources.catalog import LandingCatalog, side_lines


def test_every_left_line_is_paired_or_dropped(spark, odd):
    ok = {
        r["feed_id"]
        for r in catalog_jobs.discover_join_keys_all_feeds(spark, odd).collect()
        if r["status"] == "ok"
    }
    paired = Counter(r["feed_id"] for r in catalog_jobs.associate_all_feeds(spark, odd).collect())
    dropped = Counter(
        r["feed_id"] for r in catalog_jobs.dropped_lines_all_feeds(spark, odd).where(F.col("side") == "type1").collect()
    )
    lines = {r["feed_id"]: r["left_lines"] for r in catalog_jobs.match_rate_by_feed(spark, odd).collect()}
    for feed in ok:
        assert paired[feed] + dropped[feed] == lines[feed]


def test_dropped_counts_agree_with_dropped_lines(spark, sf001):
    counts = {
        (r["feed_id"], r["side"], r["reason"]): r["rows"]
        for r in catalog_jobs.dropped_rows_by_reason(spark, sf001).collect()
    }
    lines = Counter(
        (r["feed_id"], r["side"], r["reason"])
        for r in catalog_jobs.dropped_lines_all_feeds(spark, sf001).where(F.col("reason") != "no_partner").collect()
    )
    assert counts == dict(lines)


def test_left_lines_count_every_stored_line(spark, sf001):
    cat = LandingCatalog.load(spark, sf001)
    per_folder = Counter(r["folder"] for r in side_lines(cat, "type1").select("folder").collect())
    rates = {r["feed_id"]: r["left_lines"] for r in catalog_jobs.match_rate_by_feed(spark, sf001).collect()}
    for feed, n in rates.items():
        assert n == per_folder.get(f"landing/feed-{feed}/type1", 0)
