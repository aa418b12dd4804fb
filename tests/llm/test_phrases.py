"""Phrases and their counts against plain Python counters."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rowpair.llm import phrases
from rowpair.llm.phrases import mine_phrases
from rowpair.llm.queries import collocations
from rowpair.llm.quotient_filter import Filter, permute, restore

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(rows, least=30, percent=80, best=2000):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inner = defaultdict(int)
        for p, a in found.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inner[p[i : i + n]] = max(inner[p[i : i + n]], a)
        scored = []
        for p, a in found.items():
            if not 100 * inner[p] >= percent * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:best], 1):
            yield lang, rank, phrase.decode(), -a, l, r, totals[lang], -score


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    vocabulary = ["the", "of", "New", "york", "é", "\x00", " ", "x'y", "big", "APPLE", *(f"w{i}" for i in range(40))]
    made = []
    for i in range(400):
        words = [rng.choice(vocabulary[: rng.choice([5, 12, 50])]) + rng.choice(["", "", "", "", ".", ",\n", "\t", "! "]) for _ in range(rng.randint(0, 90))]
        made.append((" ".join(words), rng.choice(["en", "fr", None])))
    return [*made, *made[:50], (None, "en"), ("", None), (" .,; \r\n", "fr"), ("alone", "xx"), ("a a a a " * 300, "aa")]


@pytest.mark.parametrize("small", [False, True])
def test_phrases_match_plain_counts(spark, monkeypatch, rows, small):
    if small:  # many blocks, passes, filters and pieces
        for name, size in {"_BLOCK": 50, "_COUNTED_WORDS": 20, "_SENT_WORDS": 30, "_STEP": 100, "_HELD_PHRASES": 300, "_PIECE_PHRASES": 500}.items():
            monkeypatch.setattr(phrases, name, size)
    docs = spark.createDataFrame([(t, lang, i, "kept") for i, (t, lang) in enumerate(rows)], "text string, lang string, n int, phrase string")
    found = [tuple(r) for r in mine_phrases(docs, best=40).collect()]
    assert sorted(found) == sorted(plain_phrases(rows, best=40)) and len(found) > 60


def test_tables_without_phrases_give_no_rows(spark, no_docs, docs):
    assert mine_phrases(no_docs).count() == 0
    assert mine_phrases(docs, least=10**6).count() == 0


@pytest.mark.parametrize("bits", [10, 17, 32])
def test_filters_keep_every_run_and_count(bits):
    rng = np.random.default_rng(bits)
    runs = rng.integers(0, 2**bits, (3000, 4)).astype(np.uint64)
    runs[::2] %= np.uint64(4)
    assert (restore(*permute(runs, bits), bits) == runs).all()
    expected = Counter(map(tuple, runs.tolist()))
    for split_bits in (0, 3, 20):
        shards = [Filter.of(bits, part) for part in np.array_split(runs, 3)]
        pieces = [Filter.from_piece(bits, split_bits, *p) for s in shards for p in s.pieces(split_bits)]
        merged = Filter.merged(pieces)
        assert dict(zip(map(tuple, merged.runs().tolist()), merged.counts.tolist())) == expected
        assert len(merged.counts) == len(expected)


def test_the_query_reads_the_documents_table(spark, rows, tmp_path):
    spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    found = collocations(spark, str(tmp_path))
    assert dict(found.dtypes) == {"lang": "string", "phrase": "string"} | dict.fromkeys(["rank", "a", "l", "r", "n", "score"], "bigint")
    assert sorted(map(tuple, found.collect())) == sorted(plain_phrases(rows))
