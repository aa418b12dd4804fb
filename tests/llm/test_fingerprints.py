"""Fingerprints and their groups against a plain version that compares all pairs."""

from __future__ import annotations

import random
import re

import pytest
from xxhash import xxh64_intdigest

from rowpair.llm import fingerprints
from rowpair.llm.fingerprints import fingerprint, link_fingerprints, similar_prints
from rowpair.llm.queries import documents_by_fingerprint
from tests.llm.conftest import sentence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_linked(prints: dict[int, int], differ: int = 4) -> dict[int, int]:
    group = {i: i for i in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if group[a] != group[b] and (prints[a] ^ prints[b]).bit_count() <= differ:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_documents_are_grouped_like_all_pairs(docs, texts, no_docs):
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    expected = {(i, f"{prints[i]:016x}", smallest) for i, smallest in smallest_linked(prints).items()}
    found = link_fingerprints(docs).collect()
    assert len(found) == len(texts) + 2
    assert {tuple(r) for r in found if r.doc_id is not None} == expected
    assert link_fingerprints(no_docs).count() == 0


def test_shingles_of_long_texts_are_counted_once(monkeypatch):
    rng = random.Random(3)
    text = "\n ".join([sentence(rng, 400), "x" * 300, "two  words\t", sentence(rng, 3)])
    for block in (1, 7, 100, 10_000):
        monkeypatch.setattr(fingerprints, "_BLOCK", block)
        assert fingerprint(text) == plain_fingerprint(text)
        assert fingerprint("one\ntwo three ") == plain_fingerprint("one two three")


@pytest.mark.parametrize("meetings", [0, 1, 64])  # 0 cuts into the most blocks
def test_crowded_fingerprints_are_linked_exactly(spark, monkeypatch, meetings):
    monkeypatch.setattr(fingerprints, "_MEETINGS", meetings)
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(20)]
    prints = {p: p for p in centres}
    for _ in range(600):  # up to 10 bits from a centre, which others may bridge
        p = rng.choice(centres)
        for bit in rng.sample(range(64), rng.randint(1, 10)):
            p ^= 1 << bit
        prints[p] = p
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    rows = spark.createDataFrame([(signed(p), rng.randint(1, 9)) for p in prints], "print long, copies long")
    found = {r.node: r.component for r in similar_prints(rows).collect()}
    groups = {}
    for p, g in smallest_linked(prints).items():
        groups.setdefault(g, []).append(signed(p))
    assert found == {p: min(members) for members in groups.values() if len(members) > 1 for p in members}


def test_the_query_reads_the_documents_table(spark, docs, tmp_path):
    docs.where("doc_id is not null").dropDuplicates(["doc_id"]).write.parquet(str(tmp_path / "documents.parquet"))
    found = documents_by_fingerprint(spark, str(tmp_path))
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    assert found.count() == docs.where("doc_id is not null").select("doc_id").distinct().count()
