"""Many short runs of numbers as few rows, so that a shuffle carries numbers and not row overhead."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql.types import BinaryType, IntegerType, StructType


def packed_schema(*columns: str) -> StructType:
    schema = StructType().add("part", IntegerType())
    for name in columns:
        schema = schema.add(name, BinaryType())
    return schema


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where a new run of equal keys begins."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    new = np.ones(len(keys[0]), bool)
    new[1:] = False
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def pack(part: np.ndarray, columns: dict[str, np.ndarray], runs: np.ndarray | None = None, items: np.ndarray | None = None) -> pa.Table:
    """One row for each value of `part`, with the values of each column there as bytes.

    All columns have one value for each element of `part`. `items` has as many
    values as `runs` says, one run after another.
    """
    order = np.argsort(part, kind="stable")
    present, cuts = np.unique(part[order], return_index=True)
    cuts = np.append(cuts, len(part))
    cut = lambda values, at: pa.array([values[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())
    out = {"part": pa.array(present.astype(np.int32))} | {name: cut(values[order], cuts) for name, values in columns.items()}
    if items is not None:
        out["runs"] = cut(runs[order].astype(np.uint32), cuts)
        ends = np.append(0, np.cumsum(runs[order]))
        begins = (np.cumsum(runs) - runs)[order]
        moved = np.arange(len(items)) + np.repeat(begins - ends[:-1], runs[order])
        out["items"] = cut(items[moved], ends[cuts])
    return pa.table(out)


def unpack(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    """All values of one column of packed rows."""
    return np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)
