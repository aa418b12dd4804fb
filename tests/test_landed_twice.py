"""Files that repeat an earlier file of their folder, in a small landing zone made up for the test."""

from __future__ import annotations

from rowpair.plans.audits import files_landed_twice
from rowpair.sources.catalog import LandingCatalog

FOLDER = "landing/feed-1/type1"
LINES = ["id,v", "1,a", "", "1,a"]
# name, time of landing, lines
FILES = [
    ("b.csv", 1, LINES),
    ("a.csv", 2, [line + "\r" for line in LINES]),  # a final CR makes no difference
    ("a (1).csv", 3, LINES),
    ("other order.csv", 4, ["id,v", "", "1,a", "1,a"]),
    ("part.csv", 5, LINES[:3]),
    ("copy.txt", 6, LINES),
    ("archive/a.csv", 7, LINES),
    ("empty.csv", 8, []),
    ("empty too.csv", 9, []),
]


def test_repeated_files_name_the_first_to_land(spark):
    lines = [(f"{FOLDER}/{name}", i, line) for name, _, own in FILES for i, line in enumerate(own, 1)]
    other_side = [(path.replace("type1", "type2"), i, line) for path, i, line in lines if path.endswith("/b.csv")]
    landed = [(f"{FOLDER}/{name}", 1, at) for name, at, _ in FILES] + [(f"{FOLDER.replace('type1', 'type2')}/b.csv", 1, 1)]
    schema = "path string, line_no int, line string"
    catalog = LandingCatalog(
        spark.createDataFrame(landed, "path string, feed_id long, landed_at long"),
        spark.createDataFrame(lines, schema),
        spark.createDataFrame(other_side, schema),
    )
    assert {tuple(r) for r in files_landed_twice(catalog).collect()} == {
        (f"{FOLDER}/{name}", f"{FOLDER}/b.csv", 4) for name in ("a.csv", "a (1).csv")
    }
