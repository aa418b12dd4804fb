"""Finding benchmark items in documents by pigeonhole edit matching on words."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowpair.llm.words import ALPHANUMERIC, gram_hashes, with_text_columns, word_hashes

ITEMS_PER_BLOCK = 20_000  # items searched for in one pass over the documents
_LEAKS = "array<struct<item_id:long,distance:int,first_word:long,n_words:int>>"


def infix_distance(pattern: list[int], words: list[int]) -> tuple[int, int]:
    """(fewest word edits that turn the pattern into a run of `words`, index after that run's last word).

    Myers' bit-parallel algorithm: a column of the edit table is two bit
    vectors of vertical differences, updated once for each word.
    """
    masks = defaultdict(int)
    for i, word in enumerate(pattern):
        masks[word] |= 1 << i
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, distance = full, 0, size
    best = (size, 0)
    for end, word in enumerate(words, 1):
        equal = masks.get(word, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | ~(horizontal | plus) & full
        down = plus & horizontal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus = down | ~(vertical | up) & full
        minus = up & vertical
        if distance < best[0]:
            best = (distance, end)
    return best


@dataclass(frozen=True)
class Pieces:
    """Benchmark items cut into pieces, of which at least one survives any allowed edits."""

    items: list[tuple[int, list[int], int]]  # id, word hashes, allowed edits
    pieces: dict[int, tuple[np.ndarray, np.ndarray]]  # by length: sorted hashes; (item, offset) of each

    @staticmethod
    def of(ids: list[int], texts: list[str | None], error_percent: int) -> Pieces:
        hashes, bounds = word_hashes(pa.array(texts, pa.string()), ALPHANUMERIC)
        items, found = [], defaultdict(list)
        for item_id, start, end in zip(ids, bounds[:-1], bounds[1:]):
            if end == start:
                continue
            allowed = int(end - start) * error_percent // 100
            length = int(end - start) // (allowed + 1)
            grams = gram_hashes(hashes[start:end], length)
            found[length] += [(int(grams[i * length]), len(items), i * length) for i in range(allowed + 1)]
            items.append((item_id, hashes[start:end].tolist(), allowed))
        pieces = {}
        for length, rows in found.items():
            rows.sort()
            pieces[length] = np.array([r[0] for r in rows], np.uint64), np.array([r[1:] for r in rows])
        return Pieces(items, pieces)

    def search(self, texts: pa.Array) -> list[list[tuple[int, int, int, int]]]:
        """The leaks of each text: (item_id, distance, first word, number of words)."""
        words, bounds = word_hashes(texts, ALPHANUMERIC)
        places = defaultdict(set)
        for length, (hashes, where) in self.pieces.items():
            likely = np.zeros(1 << 16, bool)  # most runs are no piece by their low bits already
            likely[(hashes & np.uint64(0xFFFF)).astype(np.int64)] = True
            grams = gram_hashes(words, length)
            at = np.flatnonzero(likely[(grams & np.uint64(0xFFFF)).astype(np.int64)])
            low, high = (np.searchsorted(hashes, grams[at], side) for side in ("left", "right"))
            hit = np.flatnonzero(high > low)
            text = np.searchsorted(bounds, at[hit], "right") - 1
            for doc, position, first, last in zip(text.tolist(), at[hit].tolist(), low[hit].tolist(), high[hit].tolist()):
                if position + length <= bounds[doc + 1]:
                    for item, offset in where[first:last].tolist():
                        places[doc, item].add(position - offset)
        out = [[] for _ in range(len(texts))]
        for (doc, item), starts in places.items():
            item_id, pattern, allowed = self.items[item]
            best, done = None, -1
            for start in sorted(starts):
                if start <= done:  # the last window held this place, too
                    continue
                done = start + allowed
                low = max(int(bounds[doc]), start - allowed)
                high = min(int(bounds[doc + 1]), done + len(pattern) + allowed)
                distance, end = infix_distance(pattern, words[low:high].tolist())
                if distance <= allowed and (best is None or distance < best[0]):
                    first = max(0, end - len(pattern))
                    best = distance, low + first - int(bounds[doc]), end - first
            if best:
                out[doc].append((item_id, *best))
        return [sorted(leaks) for leaks in out]


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", error_percent: int = 20) -> DataFrame:
    """`docs` with leaks: the benchmark items that each text holds, whole, with few edits.

    An item leaks when up to `error_percent` percent of its words, inserted, deleted or
    replaced, turn it into a run of the text's words. Words are runs of letters
    and digits, with A-Z lower-cased. Each element of leaks has item_id,
    distance (edits), first_word and n_words (about where the run lies). It is
    empty for null and empty texts. Items without words are not searched for.

    The benchmark is read in blocks of about ITEMS_PER_BLOCK items, with one pass
    over the documents for each, so no block outgrows a task.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    blocks = 1 + items.count() // ITEMS_PER_BLOCK
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        shared = docs.sparkSession.sparkContext.broadcast(Pieces.of([r.item_id for r in part], [r.text for r in part], error_percent))
        name = f"leaks_{block}" if block else "leaks"
        docs = with_text_columns(docs, text, f"{name} {_LEAKS}", lambda texts, shared=shared: [_leak_array(shared.value.search(texts))])
        if block:
            docs = docs.withColumn("leaks", F.concat("leaks", name)).drop(name)
    return docs


def _leak_array(leaks: list[list[tuple[int, int, int, int]]]) -> pa.Array:
    kind = pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("first_word", pa.int64()), ("n_words", pa.int32())])
    return pa.array([[dict(zip(("item_id", "distance", "first_word", "n_words"), leak)) for leak in own] for own in leaks], pa.list_(kind))
