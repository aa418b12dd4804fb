"""Typed parcels, their next shifts and their loads, in landing zones made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowpair.functions.values import capitals, text, time_of_day, utc_moment, whole_number, zone_code
from rowpair.operators.asof import join_next
from rowpair.operators.filling import fill, filling_steps, plan_groups
from rowpair.plans import typed
from tests.helpers import multiset

UTC = dt.timezone.utc
NEXT_SHIFTS_SQL = Path(typed.__file__).with_name("next_shifts.sql").read_text()


@pytest.mark.parametrize("read,field,value", [
    (text, "\xa0 a  b\t\x00\u3000", "a  b"), (text, " \u2028", None), (text, None, None), (text, "\u200b", "\u200b"),
    (capitals, " exprß é", "EXPRß é"), (zone_code, " n/a", None), (zone_code, "Null ", None), (zone_code, "nulls", "NULLS"),
    (whole_number, " 007", 7), (whole_number, "123456789012", 123456789012), (whole_number, "1234567890123", None),
    (whole_number, "-1", None), (whole_number, "1.0", None), (whole_number, "\u0661", None),
    (time_of_day, "23:59", 86340), (time_of_day, "24:00", None), (time_of_day, "7:30", None), (time_of_day, "07:30:00", None),
    (utc_moment, "2026-03-21T07:41:29Z", dt.datetime(2026, 3, 21, 7, 41, 29)), (utc_moment, " 2024-02-29 00:00:00", dt.datetime(2024, 2, 29)),
    (utc_moment, "1774078889649", dt.datetime(2026, 3, 21, 7, 41, 29, 649000)), (utc_moment, "2026-02-29 00:00:00", None),
    (utc_moment, "2026-03-21T07:41:29", None), (utc_moment, "2026-03-21 07:41:29Z", None), (utc_moment, "2026-03-21 24:00:00", None),
    (utc_moment, "2026-03-21 23:59:60", None), (utc_moment, "177407888964", None),
])
def test_fields_become_values(spark, read, field, value):
    found = spark.createDataFrame([(field,)], "f string").select(read(F.col("f"))).first()[0]
    assert found == value


HEAD = "parcel_id,zone,weight_g,service,created_at,recipient,address,notes\n"
FILES = {
    "landing/feed-1/type1/a.csv": HEAD + 'p1, z1 ,10,std,2026-03-01 10:00:00,"Lu, Bo",x,\np2,null,,,,,,\np1,Z9,1,,,,,\nshort,Z1\n ,Z1,1,,,,,\n',
    "landing/feed-1/type1/b.csv": "\ufeffNotes,ZONE , Parcel ID,PARCEL_ID,zone\nfirst,z2,x,p1,z3\nlate,z2,x,p3,\n",
    "landing/feed-1/type1/c.csv": HEAD + "p3,Z4,5,,,,,\n",
    "landing/feed-2/type1/a.csv": "zone\nZ1\n",
    "landing/feed-2/type1/b.csv": 'parcelid\r\n"p1"\r\n',
}
LANDED = {"b.csv": 3, "c.csv": 3}


def _made_up(spark, seed: int, parcels: int, slots: int):
    """Parcels and slots of three feeds, half of them in one zone, with nulls in every column."""
    rng = random.Random(seed)
    zone = lambda: rng.choice(["hot", "hot", "hot", "a", "b", None])
    moment = lambda: rng.choice([None, *[dt.datetime(2026, 3, 1) + dt.timedelta(minutes=rng.randrange(4000), seconds=rng.choice([0, 0, 30]))] * 9])
    weight = lambda: rng.choice([None, 0, 700, 700, rng.randrange(5000), rng.randrange(60_000)])
    p = [(rng.randrange(3), f"p{i}", zone(), weight(), moment()) for i in range(parcels)]
    s = [(rng.randrange(3), f"s{i}", zone(), rng.choice([None, 0, 5, 20, 20, 41]), moment(), rng.choice([None, *[rng.randrange(1440) * 60] * 9])) for i in range(slots)]
    return (
        spark.createDataFrame(p, "feed_id long, parcel_id string, zone string, weight_g long, created_at timestamp"),
        spark.createDataFrame(s, "feed_id long, slot_id string, zone string, capacity_kg long, created_at timestamp, shift_start long"),
    )


@pytest.mark.parametrize("parcels,slots", [(2000, 60), (300, 300), (50, 0), (0, 50)])
def test_next_shifts_equal_their_sql(spark, parcels, slots):
    frames = dict(zip(("parcels", "slots"), _made_up(spark, parcels, parcels, slots)))
    con = duckdb.connect()
    for name, frame in frames.items():
        con.register(name, frame.toArrow())
    expected = con.sql("SET TimeZone = 'UTC'; " + NEXT_SHIFTS_SQL).fetchall()
    assert multiset(typed.next_shifts(**frames).collect()) == multiset(expected)


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_next_moments_are_found_across_blocks(spark, block):
    rng = random.Random(block)
    left = [(rng.choice(["k", "k", "l", None]), rng.choice([None, rng.randrange(-50, 300)]), i) for i in range(400)]
    right = [(rng.choice(["k", "m"]), rng.randrange(-40, 250), f"{rng.randrange(9)}") for _ in range(30)]
    frames = spark.createDataFrame(left, "key string, at long, i int"), spark.createDataFrame(right, "key string, at long, name string")
    found = {r.i: (r.next_at, r.name) for r in join_next(*frames, ["key"], "at", "name", block, max_broadcast_rows=block).collect()}
    later = lambda key, at: min(((t, n) for k, t, n in right if k == key and at is not None and t >= at), default=(None, None))
    assert found == {i: later(key, at) for key, at, i in left}


def _check_loads(loads: dict, parcels: list, slots: list):
    """No slot is too full, no parcel stays although a slot has room, and no two slots' loads fit into one."""
    room = {(g, s): c for g, s, c in slots}
    used = defaultdict(int)
    for g, p, w in parcels:
        if loads.get((g, p)) is not None:
            room[g, loads[g, p]] -= w
            used[g, loads[g, p]] += w
    assert min(room.values(), default=0) >= 0
    most = defaultdict(lambda: -1)
    for (g, s), free in room.items():
        most[g] = max(most[g], free)
    assert all(w > most[g] for g, p, w in parcels if loads.get((g, p)) is None)
    assert not [1 for (g, s), load in used.items() for (h, t) in used if g == h and s != t and load <= room[h, t]]


@pytest.mark.parametrize("parcels,slots", [(3000, 40), (300, 300), (50, 0), (0, 50)])
def test_loads_are_full_and_few(spark, parcels, slots):
    p, s = _made_up(spark, parcels + 1, parcels, slots)
    found = typed.courier_loads(p, s).collect()
    assert sorted((r.feed_id, r.parcel_id) for r in found) == sorted((r.feed_id, r.parcel_id) for r in p.collect())
    zones = {(r.feed_id, r.parcel_id): r.zone for r in p.collect()}
    loads = {((r.feed_id, zones[r.feed_id, r.parcel_id]), r.parcel_id): r.slot_id for r in found}
    usable = [((r.feed_id, r.zone), r.parcel_id, r.weight_g) for r in p.collect() if None not in (r.zone, r.weight_g)]
    assert all(slot is None for key, slot in loads.items() if key not in {(g, i) for g, i, _ in usable})
    _check_loads(loads, usable, [((r.feed_id, r.zone), r.slot_id, 1000 * r.capacity_kg) for r in s.collect() if None not in (r.zone, r.capacity_kg)])


def test_filling_takes_few_steps_for_many_rows():
    steps = list(filling_steps({w: 10**9 for w in range(1, 2000)}, {10_000: 10**8, 7_001: 10**9}))
    assert len(steps) < 20_000
    for weight in (1, 1999):  # items are taken in order, none twice
        taken = sorted((first, boxes * each) for _, _, boxes, w, first, each in steps if w == weight)
        assert all(a + n == b for (a, n), (b, _) in zip(taken, taken[1:]))


def test_one_call_plans_many_groups():
    groups = pa.RecordBatch.from_pylist(
        [{"key": f"k{i}", "weights": [(3, 2), (5, 1)], "capacities": [(6, 2)] if i % 2 else []} for i in range(20_000)],
        pa.schema({"key": pa.string(), **dict.fromkeys(("weights", "capacities"), pa.map_(pa.int64(), pa.int64()))}),
    )
    steps = [tuple(step.values()) for batch in plan_groups(iter([groups])) for step in batch.to_pylist()]
    assert steps == [(f"k{i}", *step) for i in range(1, 20_000, 2) for step in filling_steps({3: 2, 5: 1}, {6: 2})]


def test_a_group_with_one_weight_is_shared_by_all_tasks(spark):
    items = spark.range(40_000).selectExpr("'k' as key", "id as item", "3 as weight")
    boxes = spark.range(200).selectExpr("'k' as key", "id as box", "300 as capacity")
    loads = fill(items, boxes, ["key"], "item", "weight", "box", "capacity").groupBy("box").count()
    assert {r["count"] for r in loads.collect()} == {100} and loads.count() == 200
