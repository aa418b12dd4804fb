"""Near-duplicate documents: an exact Jaccard join on word shingles by vertical partitioning.

Every text becomes the set of its distinct word n-grams (shingles), each a
64-bit hash. The join never compares all pairs:

1. The order of all shingles is cut into fragments, and each fragment learns
   in how many distinct sets its shingles occur. A set with too many shingles
   of its own cannot reach the threshold and drops out. For the others the
   global order becomes: rare shingles first, in six frequency parts. Texts with
   very many copies take part once, and shingles so common that they would
   swell their fragment belong to the last part at once and are spread by set.
2. Two similar sets share one of their first shingles in that order. The
   sizes of what remains of both sets in each part bound their overlap.
3. Within the sets that share such a shingle, each is first compared with the
   most typical one. Only pairs that are still in different components after
   that are compared with each other, so a group of near copies costs about
   as many comparisons as it has members.
4. A comparison counts the overlap of each part separately and sums the parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowpair.llm.components import connected_components
from rowpair.llm.packed import pack, packed_schema, run_starts, unpack
from rowpair.llm.storage import checkpointed
from rowpair.llm.words import gram_hashes, mix, slices, with_text_columns, word_hashes
from rowpair.operators.joins import join_unique

FRAGMENT_BYTES = 16 << 20  # bytes of text for each fragment of the shingle order
# Frequency parts: 2-3 sets, 4-7, 8-31, 32-127, 128-1023, more.
_PART_STARTS = [4, 8, 32, 128, 1024]
_PARTS = [f"part{i}" for i in range(1, len(_PART_STARTS) + 2)]
_HASH_BITS = 58
MANY_COPIES = 1 << 12  # a text with more copies is thinned to one before its shingles are shuffled
_MAX_CELLS = 1 << 18
_PACKED = packed_schema("sets", "sizes", "runs", "items")


def shingle_sets(texts: pa.Array, words: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Each text's sorted distinct shingles, an id of each set, and the set sizes."""
    hashes, bounds = word_hashes(texts)
    grams = gram_hashes(hashes, words)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= words:
            found = np.sort(grams[start : end - words + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        else:  # a short text is one shingle, a text without words none
            sets.append(gram_hashes(hashes[start:end], end - start) if end > start else np.zeros(0, np.uint64))
    sizes = np.array([len(s) for s in sets], np.int64)
    ids = np.array([mix(s + np.uint64(1)).sum(dtype=np.uint64) for s in sets], np.uint64)
    return sets, ids, sizes


def with_shingle_sets(docs: DataFrame, text: str, words: int) -> DataFrame:
    """`docs` with set_id (equal for equal shingle sets; null if empty) and n_shingles."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        _, ids, sizes = shingle_sets(texts, words)
        return [pa.array(ids.view(np.int64), mask=sizes == 0), pa.array(sizes)]

    return with_text_columns(docs, text, "set_id long, n_shingles long", compute)


def _thinned(texts: DataFrame, text: str) -> DataFrame:
    """`texts`, with each text that has more than MANY_COPIES copies once.

    There is at most one such text for every MANY_COPIES rows, so their hashes can be broadcast.
    """
    copied = texts.groupBy(F.xxhash64(text).alias("copied")).agg(F.count("*").alias("n")).where(F.col("n") > MANY_COPIES).select("copied")
    marked = texts.join(F.broadcast(copied), F.xxhash64(text) == F.col("copied"), "left")
    return marked.where("copied is null").select(text).union(marked.where("copied is not null").select(text).distinct())


def _common_cells(texts: DataFrame, text: str, words: int, fragments: int) -> np.ndarray:
    """Which cells of a hash table of shingles are crowded: they hold all very common shingles.

    The table has at most _MAX_CELLS cells, whatever the number of texts.
    """
    cells = min(64 * fragments, _MAX_CELLS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for batch in slices(batches, text):
            sets, _, _ = shingle_sets(batch.column(text), words)
            total += np.bincount((np.concatenate(sets) % np.uint64(cells)).astype(np.int64), minlength=cells)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], names=["cell", "n"])

    counts = texts.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    crowded = np.zeros(cells, bool)
    crowded[counts["cell"][counts["n"] > 4 * counts["n"].sum() / cells]] = True
    return crowded


def _to_fragments(texts: DataFrame, text: str, words: int, fragments: int, common: np.ndarray) -> DataFrame:
    """The shingles of all texts, packed by the fragment of the order they lie in.

    Those in cells that `common` marks go to further fragments, chosen by their set.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            sets, ids, sizes = shingle_sets(batch.column(text), words)
            hashes = np.concatenate(sets)
            fragment = (hashes >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)
            owner = np.repeat(np.arange(len(sets)), sizes)
            spread = common[hashes % np.uint64(len(common))]
            fragment[spread] = np.uint64(fragments) + ids[owner[spread]] % np.uint64(fragments)
            order = np.argsort(owner * 2 + spread, kind="stable")
            hashes, fragment = hashes[order], fragment[order]
            starts = run_starts(owner, fragment)
            columns = {"sets": ids[owner[starts]], "sizes": sizes[owner[starts]].astype(np.uint32)}
            yield from pack(fragment[starts], columns, np.diff(np.append(starts, len(hashes))), hashes).to_batches()

    return texts.mapInArrow(split, _PACKED)


def _shared_in_fragment(fragments: int) -> Callable[[pa.Table], pa.Table]:
    """Of one fragment's shingles, those in several distinct sets, as keys of the global order.

    Common shingles are all kept, since their other sets lie in other fragments.
    The keys are packed by bucket of their set.
    """

    def share(rows: pa.Table) -> pa.Table:
        hashes, sets, sizes = unpack(rows, "items", np.uint64), unpack(rows, "sets", np.uint64), unpack(rows, "sizes", np.uint32)
        run = np.repeat(np.arange(len(sets), dtype=np.int32), unpack(rows, "runs", np.uint32))
        common = rows.column("part")[0].as_py() >= fragments
        order = np.argsort(hashes)
        if not common:
            same = hashes[order][1:] == hashes[order][:-1]
            order = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
        order = order[np.lexsort((sets[run[order]], hashes[order]))]
        once = run_starts(hashes[order], sets[run[order]])  # equal texts have equal sets, which count once
        hashes, run = hashes[order][once], run[order][once]
        starts = run_starts(hashes)
        count = np.diff(np.append(starts, len(hashes)))
        count = np.full(len(hashes), _PART_STARTS[-1]) if common else np.repeat(count, count)
        hashes, run, count = hashes[count > 1], run[count > 1], count[count > 1]
        part = np.searchsorted(_PART_STARTS, count, "right") + 1
        keys = (part.astype(np.int64) << _HASH_BITS) | (hashes >> np.uint64(64 - _HASH_BITS)).astype(np.int64)
        order = np.argsort(sets[run], kind="stable")
        keys, run = keys[order], run[order]
        starts = run_starts(sets[run])
        owner = run[starts]
        columns = {"sets": sets[owner], "sizes": sizes[owner]}
        return pack(sets[owner] % np.uint64(fragments), columns, np.diff(np.append(starts, len(keys))), keys)

    return share


def _whole_sets(percent: int) -> Callable[[pa.Table], pa.Table]:
    """The sets of one bucket with all their shared keys in order, if these are enough for a link."""

    def gather(rows: pa.Table) -> pa.Table:
        keys, sets, sizes = unpack(rows, "items", np.int64), unpack(rows, "sets", np.uint64), unpack(rows, "sizes", np.uint32)
        run = np.repeat(np.arange(len(sets)), unpack(rows, "runs", np.uint32))
        order = np.lexsort((keys, sets[run]))
        keys, run = keys[order], run[order]
        starts = run_starts(sets[run])
        count = np.diff(np.append(starts, len(keys)))
        size = sizes[run[starts]].astype(np.int64)
        enough = 100 * count >= percent * size
        return pa.table({
            "set_id": sets[run[starts]][enough].view(np.int64),
            "size": size[enough].astype(np.int32),
            "keys": pa.ListArray.from_arrays(np.append(0, np.cumsum(count[enough])).astype(np.int32), pa.array(keys[np.repeat(enough, count)])),
        })

    return gather


def _needed(size: np.ndarray | Column, percent: int) -> np.ndarray | Column:
    """The smallest overlap that a set of this size needs with any similar set."""
    return -(-percent * size // 100)


def _prefixes(percent: int):
    """Rows for each set's first shingles in the global order, one of which any similar set shares."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[] for _ in range(4)]
            for set_id, size, keys in zip(batch.column("set_id").to_pylist(), batch.column("size").to_pylist(), batch.column("keys")):
                keys = keys.values.to_numpy()
                first = len(keys) - _needed(size, percent) + 1  # the set's own shingles come before these
                part = (keys[:, None] >> _HASH_BITS) == np.arange(1, len(_PARTS) + 1)
                left = part.sum(0) - np.cumsum(part[:first], 0) + part[:first]
                out[0].append(keys[:first])
                out[1].append(np.full(first, set_id))
                out[2].append(np.tile([size, int((keys >> _HASH_BITS).sum()) * 1000 // size], (first, 1)))
                out[3].append(left)
            if out[0]:
                key, set_id, numbers, left = map(np.concatenate, out)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (key, set_id, *numbers.T.astype(np.int32), *left.T.astype(np.int32))], names=["key", "set_id", "size", "typical", *_PARTS])

    return explode


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set cut into its frequency parts."""
    for batch in batches:
        for set_id, size, keys in zip(batch.column("set_id").to_pylist(), batch.column("size").to_pylist(), batch.column("keys")):
            keys = keys.values.to_numpy()
            present, starts = np.unique(keys >> _HASH_BITS, return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(present), set_id)), pa.array(np.full(len(present), size, np.int32)), pa.array(present.astype(np.int32)), pa.ListArray.from_arrays(np.append(starts, len(keys)).astype(np.int32), pa.array(keys))], names=["set_id", "size", "part", "keys"])


def _may_link(percent: int) -> Column:
    """Whether what two sets have left in each part allows the threshold."""
    overlap = sum((F.least(f"x.{p}", f"y.{p}") for p in _PARTS), F.lit(0))
    return 100 * overlap >= percent * (F.col("x.size") + F.col("y.size") - overlap)


def _links(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that reach the threshold: overlaps counted part by part and summed."""
    left = parts.select(F.col("set_id").alias("a"), F.col("size").alias("size_a"), "part", F.col("keys").alias("keys_a"))
    right = parts.select(F.col("set_id").alias("b"), F.col("size").alias("size_b"), "part", F.col("keys").alias("keys_b"))
    return (
        pairs.join(left, "a").join(right, ["b", "part"])
        .groupBy("a", "b", "size_a", "size_b").agg(F.sum(F.size(F.array_intersect("keys_a", "keys_b"))).alias("overlap"))
        .where(100 * F.col("overlap") >= percent * (F.col("size_a") + F.col("size_b") - F.col("overlap")))
        .select("a", "b")
    )


def similar_sets(docs: DataFrame, text: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """(node, component) of the distinct shingle sets that have a similar one."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    fragments = 1 + size // FRAGMENT_BYTES
    texts = _thinned(docs.select(text), text)
    sets = (
        _to_fragments(texts, text, words, fragments, _common_cells(texts, text, words, fragments))
        .groupBy("part").applyInArrow(_shared_in_fragment(fragments), _PACKED)
        .groupBy("part").applyInArrow(_whole_sets(percent), "set_id long, size int, keys array<long>")
    )
    sets = checkpointed(sets)
    entries = sets.mapInArrow(_prefixes(percent), "key long, set_id long, size int, typical int, " + ", ".join(f"{p} int" for p in _PARTS))
    parts = sets.mapInArrow(_by_part, "set_id long, size int, part int, keys array<long>")
    row = F.struct("typical", "set_id", "size", *_PARTS)
    leaders = entries.groupBy("key").agg(F.max(row).alias("leader"), F.count("*").alias("n")).where("n > 1").select("key", "leader.*")
    ordered = [F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")]
    near = entries.alias("x").join(leaders.alias("y"), "key").where((F.col("x.set_id") != F.col("y.set_id")) & _may_link(percent)).select(*ordered).distinct()
    links = checkpointed(_links(near, parts, percent))

    known = connected_components(links)
    grouped = lambda rows: rows.join(known, rows.set_id == known.node, "left").withColumn("component", F.coalesce("component", "set_id")).drop("node")
    entries = checkpointed(grouped(entries))
    leading = entries.groupBy("key").agg(F.max(F.struct("typical", "set_id", "component")).alias("leader"), F.count("*").alias("n")).where("n > 1")
    apart = entries.join(leading, "key").where("component != leader.component").drop("leader", "n")
    rest = apart.alias("x").join(entries.alias("y"), "key").where((F.col("x.component") != F.col("y.component")) & _may_link(percent)).select(*ordered).distinct()
    more = checkpointed(_links(rest, parts, percent))
    if more.isEmpty():
        return known
    return connected_components(links.union(more))


def link_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75, keep: list[str] | None = None,
) -> DataFrame:
    """One row for each document with its group of near duplicates.

    Two documents link when the Jaccard similarity of their sets of distinct
    `words`-word shingles is at least `percent` percent. Words are what white
    space separates, with A-Z lower-cased. A text of fewer words is one
    shingle. A text without words, or null, links with nothing.

    Returns doc_id, n_shingles, component_id (the smallest id that links
    reach, the document's own included), group_id (equal for documents of one
    group, null for texts without words) and the columns named in `keep`. A
    repeated row gives a row each time. Rows without an id take part and get
    the smallest id of their group, null if it has none.
    """
    keep = keep or []
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *keep)
    groups = similar_sets(docs, "text", words, percent)
    sets = with_shingle_sets(docs, "text", words).drop("text")
    sets = checkpointed(
        sets.join(groups, sets.set_id == groups.node, "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("group_id"), *keep)
    )
    smallest = sets.where("group_id is not null").groupBy("group_id").agg(F.min("doc_id").alias("smallest"))
    component = F.when(F.col("group_id").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return join_unique(sets, smallest, "group_id", "left").select("doc_id", "n_shingles", component.alias("component_id"), "group_id", *keep)
