"""Size-checked broadcasting of lookup tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is materialised on the driver (one row
# per feed or per folder, for example).
DEFAULT_MAX_LOCAL_ROWS = 10_000

# Largest lookup table, in rows, that is broadcast to the executors (one row
# per key, for example); beyond it joins shuffle.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def small_or_none(df: DataFrame, max_rows: int = DEFAULT_MAX_LOCAL_ROWS) -> DataFrame | None:
    """Materialise a tiny lookup table as a local relation if it has at most `max_rows` rows.

    At most max_rows + 1 rows are fetched to decide; None means the table is
    larger and stays distributed. Use it for tables that are cheap to hold
    on the driver and costly to recompute.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return df.sparkSession.createDataFrame(rows, schema=df.schema)


def checkpoint_dir(df: DataFrame) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    return df.sparkSession.sparkContext.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """`df` computed once for several uses: written to the checkpoint folder, if the session names one."""
    return df.checkpoint(eager=True) if checkpoint_dir(df) else df


def stored_compactly(df: DataFrame) -> DataFrame:
    """Like stored(), but as compressed Parquet files, which take a fraction of the space where rows hold texts."""
    if not checkpoint_dir(df):
        return df
    folder = f"{checkpoint_dir(df)}/rows-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a lookup table for broadcast only after checking that it has at most `max_rows` rows.

    When the session names a checkpoint folder, the table is first written
    there (a reliable checkpoint), so the size check and every later use
    read it instead of recomputing it, and its lineage is cut. The rows stay
    on the executors either way. A table within the bound is returned with a
    broadcast hint, so the big side of a join with it is not shuffled for
    that join. A larger table is returned without the hint and the join
    falls back to a shuffle join planned by AQE, which also splits skewed
    partitions.
    """
    if checkpoint_dir(df):
        df = df.checkpoint(eager=True)
    if df.limit(max_rows + 1).count() > max_rows:
        return df
    return F.broadcast(df)
