"""Typed tables of parcels and courier slots, and plans that need their times, weights and capacities.

Files are read as quoted records. Columns are found by name, so a feed may
order and spell them as it likes, and of each parcel or slot only the version that landed last counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowpair.functions.values import capitals, text, time_of_day, trimmed, utc_moment, whole_number, zone_code
from rowpair.operators.asof import join_next
from rowpair.operators.filling import fill
from rowpair.operators.sizing import stored
from rowpair.plans.quoted import side_records
from rowpair.sinks.files import write_sharded
from rowpair.sources.catalog import TYPE1, TYPE2, LandingCatalog

# Each table's columns and how their texts are read; the first one identifies a row within its feed.
PARCELS = {
    "parcel_id": text, "zone": zone_code, "weight_g": whole_number, "service": capitals,
    "created_at": utc_moment, "recipient": text, "address": text, "notes": text,
}
SLOTS = {"slot_id": text, "zone": zone_code, "capacity_kg": whole_number, "created_at": utc_moment, "shift_start": time_of_day}

WRONG_WIDTH, NO_ID = "wrong_width", "no_id"
DAY = 86_400


def _plain_name(name):
    return F.lower(F.replace(trimmed(name), F.lit("_"), F.lit("")))


def typed_records(catalog: LandingCatalog, side: str, columns: dict) -> DataFrame:
    """Every record of one side with typed columns, its origin and, if it is unusable, a reason.

    Columns: feed_id, landed_at, path, line_no, values, those of `columns` and reason: 'wrong_width' for more or
    fewer values than names, 'no_id' without a value in the first column. Names match whatever their outer white space,
    letter case and underscores; the first of repeated ones counts, and a missing one gives nulls.
    """
    names = F.transform("names", _plain_name)
    place = lambda name: F.nullif(F.array_position(names, name.replace("_", "")), F.lit(0)).cast("int") - 1
    records = side_records(catalog, side, F.struct(*(place(name).alias(name) for name in columns)).alias("places"))
    typed = records.select(
        "feed_id", "landed_at", "path", "line_no", "values", (F.size("names") != F.size("values")).alias("odd"),
        *(read(F.get("values", F.col(f"places.{name}"))).alias(name) for name, read in columns.items()),
    )
    key = next(iter(columns))
    return typed.withColumn("reason", F.when(F.col("odd"), WRONG_WIDTH).when(F.col(key).isNull(), NO_ID)).drop("odd")


def current_versions(records: DataFrame, columns: dict) -> DataFrame:
    """The usable record of each id and feed that landed last; of one moment, the last by path and line."""
    key, *others = columns
    last = F.max_by(F.struct(*others), F.struct("landed_at", "path", "line_no")).alias("version")
    return records.where("reason is null").groupBy("feed_id", key).agg(last).select("feed_id", key, "version.*")


def current(catalog: LandingCatalog, side: str, columns: dict, *wanted: str) -> DataFrame:
    """The current rows of one side, written to the checkpoint folder if the session names one.

    Of `columns`, only the first, which identifies a row, and the `wanted` ones are read.
    """
    key = next(iter(columns))
    columns = {name: columns[name] for name in (key, *wanted)}
    return stored(current_versions(typed_records(catalog, side, columns), columns))


def load_typed_parcels(catalog: LandingCatalog, table_folder: str, errors_folder: str, reject_shards: int = 8) -> DataFrame:
    """Write the current version of every parcel as a Parquet table and return that table.

    `table_folder` must not exist yet. Unusable records go to `errors_folder` as
    `reject_shards` files of JSON lines: feed_id, path, line_no, reason, values.
    """
    # Only rejected records need their texts again.
    records = stored(typed_records(catalog, TYPE1, PARCELS).withColumn("values", F.when(F.col("reason").isNotNull(), F.col("values"))))
    current_versions(records, PARCELS).write.parquet(table_folder)
    rejected = records.where("reason is not null").select("feed_id", "path", "line_no", "reason", "values")
    write_sharded(rejected.select(F.to_json(F.struct("*")).alias("line")), errors_folder, reject_shards, prefix="rejects", extension=".jsonl")
    return catalog.files.sparkSession.read.parquet(table_folder)


def next_shifts(parcels: DataFrame, slots: DataFrame) -> DataFrame:
    """For each parcel the first shift of its feed and zone that starts once it exists: feed_id, parcel_id, starts_at, slot_id.

    A slot's shift starts at its time of day, for the first time after the slot was created. Of several
    slots with that start, the smallest id is given. Both columns are null if there is none.
    """
    created = F.unix_micros("created_at") / 1_000_000
    midnight = F.floor(created / DAY) * DAY
    today = midnight + F.col("shift_start")
    starts = slots.select("feed_id", "zone", F.when(today >= created, today).otherwise(today + DAY).alias("second"), "slot_id")
    # Shifts start at full minutes, so parcels of one minute wait for the same one.
    asked = parcels.select("feed_id", "zone", (F.ceil(created / 60) * 60).alias("second"), "parcel_id")
    found = join_next(asked, starts, ["feed_id", "zone"], "second", "slot_id", block=30 * DAY)
    return found.select("feed_id", "parcel_id", F.timestamp_seconds("next_at").alias("starts_at"), "slot_id")


def courier_loads(parcels: DataFrame, slots: DataFrame) -> DataFrame:
    """A slot of its feed and zone for each parcel that fits one: feed_id, parcel_id, slot_id.

    Few slots are used, and none carries more than its capacity. slot_id is
    null where no slot has room, and for parcels without zone or weight.
    """
    slots = slots.withColumn("capacity_g", 1000 * F.col("capacity_kg"))
    carried = fill(parcels, slots, ["feed_id", "zone"], "parcel_id", "weight_g", "slot_id", "capacity_g")
    return parcels.select("feed_id", "parcel_id").join(carried.drop("zone"), ["feed_id", "parcel_id"], "left")
