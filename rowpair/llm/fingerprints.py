"""Near-duplicate documents by SimHash fingerprints: close pairs share a block of bits.

1. Every text becomes 64 bits: each bit is the majority of that bit over the
   hashes of all its word shingles. Equal fingerprints are one from here on.
2. Pigeonhole: cut 64 bits into more blocks than bits may differ, and any close
   pair agrees on all blocks but that many. Fingerprints therefore meet only
   where they share such a choice of blocks. Many or crowded fingerprints are cut into more
   blocks, so that each meets few others; every cut finds the same links.
3. Where fingerprints meet, each is first compared with the one that most
   documents have. Only those that this leaves in other groups are compared
   with the rest, so a large group of near copies costs one comparison each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rowpair.llm.components import connected_components
from rowpair.llm.storage import checkpointed
from rowpair.llm.words import with_text_columns
from rowpair.operators.joins import join_unique

SEED = 42  # of the shingle hashes
_BLOCK = 1 << 20  # bytes of text split into words at once
_GAP = re.compile(rb"[\x20\x09-\x0D]")
_LEAST_SHARED, _MOST_BLOCKS = 2, 8  # one shared block has too few bits to tell fingerprints apart
_MEETINGS = 64  # comparisons for each fingerprint that are worth avoiding with more blocks


def _word_runs(text: bytes, words: int) -> Iterator[list[bytes]]:
    """The words of a text in runs that overlap by `words` - 1, so that each shingle lies in exactly one run."""
    carried, at = [], 0
    while at < len(text):
        gap = _GAP.search(text, at + _BLOCK)
        end = gap.start() if gap else len(text)
        run = carried + text[at:end].split()
        yield run
        carried, at = run[len(run) - words + 1 :] if len(run) >= words else run, end


def fingerprint(text: str | None, words: int = 4) -> int:
    """The SimHash of a text, 0 if it has no words.

    A-Z are lower-cased, and words are what white space separates. A bit is 1 if it
    is set in over half of the XXH64 hashes of all shingles, repeats included.
    A text of fewer words is one shingle.
    """
    votes, total, run = np.zeros(64, np.int64), 0, []
    for run in _word_runs((text or "").encode().lower(), words):
        hashes = [xxh64_intdigest(b" ".join(run[i : i + words]), SEED) for i in range(len(run) - words + 1)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(0, dtype=np.int64)
        total += len(hashes)
    if not total:
        return xxh64_intdigest(b" ".join(run), SEED) if run else 0
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", words: int = 4) -> DataFrame:
    """`docs` with the long column `print`, the signed form of each text's fingerprint."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t, words) for t in texts.to_pylist()], np.uint64).view(np.int64))]

    return with_text_columns(docs, text, "print long", compute)


def block_masks(blocks: int, differ: int) -> list[int]:
    """The bits that each choice of all but `differ` of `blocks` blocks covers, as signed 64-bit numbers."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(kept) for kept in combinations(parts, blocks - differ)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _close(a: str, b: str, differ: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= differ


def similar_prints(prints: DataFrame, differ: int = 4) -> DataFrame:
    """(node, component) of the distinct fingerprints that have another within `differ` bits.

    `prints` has the columns print, each once, and copies, the number of its documents.
    """
    count = prints.count()
    for blocks in range(differ + _LEAST_SHARED, max(differ + _LEAST_SHARED, _MOST_BLOCKS) + 1):
        places = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(block_masks(blocks, differ))])
        entries = prints.select("print", "copies", F.inline(places))
        crowds = entries.groupBy("choice", "bits").agg(F.max(F.struct("copies", "print"))["print"].alias("leader"), F.count("*").alias("n")).where("n > 1")
        crowds = checkpointed(crowds)
        if (crowds.agg(F.sum(F.col("n").cast("double") ** 2)).first()[0] or 0) <= 2 * _MEETINGS * count:
            break

    place = ["choice", "bits"]
    entries = entries.drop("copies")
    near = entries.join(crowds, place).where((F.col("print") != F.col("leader")) & _close("print", "leader", differ))
    links = checkpointed(near.select(F.col("print").alias("a"), F.col("leader").alias("b")).distinct())
    known = connected_components(links)

    # The second comparison knows each fingerprint's group so far, and needs only pairs of different groups.
    grouped = prints.join(known, prints["print"] == known["node"], "left").select("print", F.coalesce("component", "print").alias("component"))
    entries = checkpointed(grouped.select("print", "component", F.inline(places)))
    led = crowds.join(grouped.select(F.col("print").alias("leader"), F.col("component").alias("led")), "leader")
    apart = entries.join(led, place).where("component != led").select(*place, F.col("print").alias("other"), F.col("component").alias("group"))
    more = (
        apart.join(entries, place).where((F.col("group") != F.col("component")) & _close("other", "print", differ))
        .select(F.greatest("group", "component").alias("a"), F.least("group", "component").alias("b")).distinct()
    )
    more = checkpointed(more)
    return known if more.isEmpty() else connected_components(links.union(more))


def link_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4, differ: int = 4) -> DataFrame:
    """One row for each document with its fingerprint and its group of near duplicates.

    Two documents link when their fingerprints differ in at most `differ` of 64 bits. Texts
    without words, and null ones, have fingerprint 0 and link like any other.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id (the
    smallest id that links reach, the document's own included). A repeated row gives a
    row each time. Rows without an id take part and get the smallest id of
    their group, null if it has none.
    """
    found = with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", words)
    found = checkpointed(found.select("doc_id", "print"))
    prints = checkpointed(found.groupBy("print").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first")))
    groups = similar_prints(prints.select("print", "copies"), differ)
    members = prints.join(groups, prints["print"] == groups["node"], "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(smallest, "component").select("print", "component_id")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return join_unique(found, named, "print").select("doc_id", digits.alias("fingerprint"), "component_id")
