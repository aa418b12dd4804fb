"""Filling containers with weights: first fit by falling capacity, for groups of any size.

A group's result depends only on how many weights and containers of each size it has. So
sizes are counted first, each group's containers are filled one after another from
these counts, and runs of equally filled containers are written as one step. The steps
are then expanded and joined to the single rows on all machines.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowpair.operators.joins import expand_counts, rank_right
from rowpair.operators.sizing import stored

_STEP = ("capacity", "first_box", "boxes", "weight", "first_item", "each")
STEPS_PER_BATCH = 1 << 14


def filling_steps(weights: dict[int, int], capacities: dict[int, int]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """How to fill containers of some capacities, given how many there are of each weight and capacity.

    The largest container comes first, and takes the heaviest weight that still fits until none does.
    Yields (capacity, its first container, containers, weight, its first item, items for each container).
    """
    sizes = sorted(weights)
    left, used = dict(weights), Counter()
    heaviest = list(range(len(sizes) + 1))  # for each place, the next one at or below it with items left, from 1

    def with_items(place: int) -> int:
        end = place
        while heaviest[end] != end:
            end = heaviest[end]
        while heaviest[place] != end:
            heaviest[place], place = end, heaviest[place]
        return end

    for capacity in sorted(capacities, reverse=True):
        done = 0
        while done < capacities[capacity]:
            room, content, place = capacity, [], len(sizes)
            while place := with_items(min(place, bisect_right(sizes, room))):
                weight = sizes[place - 1]
                each = min(left[weight], room // weight) if weight else left[weight]
                content.append((weight, each, place))
                room -= each * weight
                place -= 1
            if not content:
                break
            # The next containers are filled alike while enough items of each of these weights are left.
            alike = min(capacities[capacity] - done, *(left[weight] // each for weight, each, _ in content))
            for weight, each, place in content:
                yield capacity, done, alike, weight, used[weight], each
                used[weight] += alike * each
                left[weight] -= alike * each
                if not left[weight]:
                    heaviest[place] = place - 1
            done += alike


def plan_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filling steps of many groups; each row is a group with its `weights` and `capacities`, both maps from size to count."""
    for batch in batches:
        on = [name for name in batch.schema.names if name not in ("weights", "capacities")]
        steps = (
            (row, *step) for row, (weights, capacities) in enumerate(zip(batch["weights"], batch["capacities"]))
            for step in filling_steps(dict(weights.as_py()), dict(capacities.as_py()))
        )
        while some := list(islice(steps, STEPS_PER_BATCH)):
            rows, *columns = (pa.array(c, pa.int64()) for c in zip(*some))
            yield pa.RecordBatch.from_arrays([*(batch[k].take(rows) for k in on), *columns], names=[*on, *_STEP])


def fill(items: DataFrame, boxes: DataFrame, on: Sequence[str], item: str, weight: str, box: str, capacity: str) -> DataFrame:
    """Give each item at most one box of its group: the columns `on`, `item` and `box`.

    A box never gets more than its capacity. No item stays without a box that has room for it, and no two boxes of a
    group could be emptied into one. Weights and capacities are whole numbers from 0; items and boxes with nulls in any column
    take no part, and items that fit nowhere give no row. `item` and `box` must be unique within a group.

    One task holds a group's distinct weights and capacities, never its rows.
    """
    on = list(on)
    items = items.select(*on, F.col(weight).cast("long").alias("weight"), item).dropna()
    boxes = boxes.select(*on, F.col(capacity).cast("long").alias("capacity"), box).dropna()
    counts = items.groupBy(*on, "weight").count().unionByName(boxes.groupBy(*on, "capacity").count(), allowMissingColumns=True)
    sizes = lambda of: F.map_from_entries(F.collect_list(F.when(F.col(of).isNotNull(), F.struct(of, "count"))))
    groups = counts.groupBy(*on).agg(sizes("weight").alias("weights"), sizes("capacity").alias("capacities"))

    schema = ", ".join(f"`{k}` {items.schema[k].dataType.simpleString()}" for k in on)
    # There may be millions of small groups, so one call plans many of them.
    planned = groups.where("size(weights) > 0 and size(capacities) > 0").mapInArrow(plan_groups, ", ".join([schema, *(f"{c} long" for c in _STEP)]))
    filled, nth = expand_counts(stored(planned), "boxes")
    filled = filled.select(
        *on, "capacity", (F.col("first_box") + F.col(nth)).alias("__rp_idx"), "weight", (F.col("first_item") + F.col(nth) * F.col("each")).alias("first"), "each"
    )
    named = filled.join(rank_right(boxes, [*on, "capacity"], [box]).ranked, [*on, "capacity", "__rp_idx"])
    single, nth = expand_counts(stored(named.select(*on, "weight", "first", "each", box)), "each")
    single = single.select(*on, "weight", (F.col("first") + F.col(nth)).alias("__rp_idx"), box)
    return rank_right(items, [*on, "weight"], [item]).ranked.join(single, [*on, "weight", "__rp_idx"]).select(*on, item, box)
