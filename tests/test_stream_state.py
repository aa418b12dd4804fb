"""Sizes of stream batches and of what they store."""

from __future__ import annotations

from rowpair.streaming.landed import Commits, files_per_batch


def test_files_follow_the_data_not_the_feeds(spark, tmp_path):
    commits = Commits(spark, str(tmp_path))
    rows = spark.range(2000).selectExpr("id % 100 as feed_id", "cast(id as string) as line").repartition(8)
    commits.write(rows, "output", 0, by_feed=True)
    assert len(list(tmp_path.rglob("*.parquet"))) <= 8  # one for each feed and task before
    assert commits.read("output", "feed_id long, line string").count() == 2000


def test_a_long_backlog_takes_few_batches():
    assert files_per_batch(10, at_least=16) == 16
    assert -(-24_000 // files_per_batch(24_000, at_least=16)) == 4
