"""Words of text columns as 64-bit hashes, computed for whole Arrow batches with numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_BLOCK = 1 << 20  # bytes hashed at once
_SLICE = 4 << 20  # bytes of text handed to an operator at once; a longer text comes alone
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

SPACED = np.ones(256, dtype=bool)  # words are what white space separates
SPACED[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)  # words are runs of letters, digits and all beyond ASCII
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[65:91] = ALPHANUMERIC[128:] = True

_random = np.random.default_rng(20240517)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACES = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each text; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    joined = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return joined[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(texts: pa.Array, letters: np.ndarray = SPACED, stem: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every lower-cased word, index of each text's first word and, last, their number).

    `letters` marks the bytes that words consist of. A-Z are lower-cased. With
    `stem`, only that many first bytes of each word count.
    """
    data, bounds = text_bytes(texts)
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + _BLOCK, len(data))
        if end < len(data):  # cut where no word runs on
            gaps = np.flatnonzero(~letters[data[at:end]])
            while not len(gaps) and end < len(data):
                end = min(end + _BLOCK, len(data))
                gaps = np.flatnonzero(~letters[data[at:end]])
            if end < len(data):
                end = at + int(gaps[-1]) + 1
        found, begun = _hash_block(data[at:end], bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end)] - at, letters, stem)
        hashes.append(found)
        starts.append(begun + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def _hash_block(data: np.ndarray, text_starts: np.ndarray, letters: np.ndarray, stem: int | None) -> tuple[np.ndarray, np.ndarray]:
    inside = letters[data]
    before = np.concatenate(([False], inside[:-1]))
    before[text_starts] = False
    first = inside & ~before
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    place = np.arange(len(data)) - starts[np.maximum(np.cumsum(first) - 1, 0)]
    place[~inside] = 0
    powers = np.full(int(place.max()) + 1, _BASE)
    powers[0] = 1
    values = _BYTE_VALUES[_LOWER[data]] * np.cumprod(powers, dtype=np.uint64)[place]
    values[~inside if stem is None else ~inside | (place >= stem)] = 0
    return mix(np.add.reduceat(values, starts)), starts


def gram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` consecutive words, by its first word; runs may cross texts."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total += words[k : k + count] * _PLACES[k]
    return mix(total + np.uint64(length))


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds a few megabytes of text, or one text; empty ones are left out."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _SLICE, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def with_text_columns(docs: DataFrame, text: str, schema: str, compute: Callable[[pa.Array], list]) -> DataFrame:
    """Append columns computed from the column `text`; columns of `docs` with the same names are replaced.

    `compute` gets an Arrow array of texts, nulls included, and returns one
    array for each field of `schema`. All other columns pass through.
    """
    added = StructType.fromDDL(schema)
    docs = docs.drop(*[c for c in docs.columns if c != text and c.lower() in {f.name.lower() for f in added}])

    def append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in compute(batch.column(text))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *added.names])

    return docs.mapInArrow(append, StructType([*docs.schema.fields, *added.fields]))
