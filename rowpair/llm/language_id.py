"""Language identification with hyperdimensional letter profiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowpair.llm.words import slices, with_text_columns

DIMENSIONS = 512
_KINDS = 16_384  # letter runs bound at once
_BOUNDARY = 0  # stands between words


@lru_cache(maxsize=200_000)
def _letter(code: int) -> int:
    """The lower-cased letter, or the word boundary for anything else."""
    char = chr(code)
    return ord(char.lower()[0]) if char.isalpha() else _BOUNDARY


@lru_cache(maxsize=20_000)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS).astype(np.float32) * 2 - 1


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """np.unique with inverse, without a sort where the values are small."""
    if not len(values) or values.max() > 1 << 22:
        return np.unique(values, return_inverse=True)
    present = np.zeros(int(values.max()) + 1, bool)
    present[values] = True
    return np.flatnonzero(present), (np.cumsum(present) - 1)[values]


def profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(a vector for each text, whether the text has a letter).

    Every letter has a random vector of +1 and -1. A run of three letters binds
    them, each rotated by its place, into one vector by multiplication. A text
    bundles the vectors of all its runs by addition.
    """
    strings = [t or "" for t in texts.to_pylist()]
    # Boundaries around each text keep its runs apart from its neighbours'.
    codes = np.frombuffer("".join(f" {s} " for s in strings).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(strings)), [len(s) + 2 for s in strings])
    seen, codes = _numbered(codes)
    letters, lowered = np.unique([_letter(int(c)) for c in seen], return_inverse=True)
    codes = lowered[codes]
    gap = codes == 0  # the boundary sorts first and is always there
    kept = np.concatenate(([True], ~(gap[1:] & gap[:-1] & (owner[1:] == owner[:-1]))))
    codes, owner = codes[kept], owner[kept]
    has_letter = np.bincount(owner, codes != 0, len(strings)) > 0
    size = len(letters)
    grams = (codes[:-2] * size + codes[1:-1]) * size + codes[2:]
    inside = (owner[:-2] == owner[2:]) & (codes[1:-1] != 0)
    kinds, grams = _numbered(grams[inside])
    owner = owner[:-2][inside]
    base = np.stack([_letter_vector(int(c)) for c in letters])
    total = np.zeros((len(strings), DIMENSIONS), np.float32)
    docs = max(1, (1 << 22) // _KINDS)
    for start in range(0, len(kinds), _KINDS):
        part = kinds[start : start + _KINDS]
        bound = np.roll(base, 2, 1)[part // size**2] * np.roll(base, 1, 1)[part // size % size] * base[part % size]
        mine = slice(None) if len(part) == len(kinds) else (grams >= start) & (grams < start + len(part))
        kind, text = grams[mine] - start, owner[mine]
        for first in range(0, len(strings), docs):
            rows = min(docs, len(strings) - first)
            low, high = np.searchsorted(text, [first, first + rows])
            counts = np.bincount((text[low:high] - first) * len(part) + kind[low:high], minlength=rows * len(part))
            total[first : first + rows] += counts.reshape(rows, -1).astype(np.float32) @ bound
    return total, has_letter


def train_prototypes(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """A unit vector for each language: the bundled profiles of all its texts, each of length one.

    Rows without language are left out. Each task sums its own texts first, so
    the driver gets one vector for each language.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text is not null")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            vectors, _ = profiles(batch.column("text"))
            vectors /= np.maximum(1e-9, np.linalg.norm(vectors, axis=1, keepdims=True))
            langs, which = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
            for i, name in enumerate(langs):
                totals[name] = totals.get(name, 0) + vectors[which == i].sum(0, dtype=np.float64)
        for name, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(total)], names=["lang", "place", "value"])

    found = rows.mapInArrow(sums, "lang string, place int, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    prototypes: dict[str, np.ndarray] = {}
    for row in found.collect():
        prototypes.setdefault(row.lang, np.zeros(DIMENSIONS))[row.place] = row.value
    # What all languages have in common tells none of them apart.
    common = np.mean([p / max(1e-9, np.linalg.norm(p)) for p in prototypes.values()], axis=0) if len(prototypes) > 1 else 0
    centred = {name: p / max(1e-9, np.linalg.norm(p)) - common for name, p in sorted(prototypes.items())}
    return {name: p / max(1e-9, np.linalg.norm(p)) for name, p in centred.items()}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """`docs` with lang_pred, the language whose prototype has the largest cosine, and score.

    score is that cosine, from 0 to 1. Texts that are null or have no letter, and
    all texts if there are no prototypes, get `und` and 0. Whole texts are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast((list(prototypes), np.array(list(prototypes.values()))))

    def compute(texts: pa.Array) -> list:
        names, matrix = shared.value
        vectors, has_letter = profiles(texts)
        if not names:
            return [pa.array(["und"] * len(texts)), np.zeros(len(texts))]
        cosines = vectors @ matrix.T / np.maximum(1e-9, np.linalg.norm(vectors, axis=1, keepdims=True))
        best = cosines.argmax(1)
        score = np.where(has_letter, np.clip(cosines[np.arange(len(texts)), best], 0, 1), 0)
        return [pa.array([names[b] if ok else "und" for b, ok in zip(best, has_letter)]), score]

    return with_text_columns(docs, text, "lang_pred string, score double", compute)
