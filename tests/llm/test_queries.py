"""The registered jobs on small tables made up for the test: their folds, rules, limits and columns."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from rowpair.llm import queries
from tests.llm.conftest import sentence

URLS = [
    "https://shop.com/", "http://www.EXAMPLE.com/en/a", "http://example.com/en/a", "http://a.example.com/en/", "http://example.com/enx", "http://x.net/es/1?q",
    "ftp://NET/fr/#a", "http://net/fr", "http://other.org/a", "example.com/en/", "http://dotcom/", "http://x.com?a/b", "http://a.net/es", None, "",
]
RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]
fold = lambda i, folds: crc32(str(i).encode()) % folds


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, rng = tmp_path_factory.mktemp("tables"), random.Random(21)
    docs = []
    for i in range(900):
        kind = "gggg" if fold(i, 5) == 0 else ("ba ke li" if i % 2 else "mo nu ra")  # the held-out fifth has letters of its own
        words = sentence(rng, rng.choice([1, 20, 300]), kind).split()
        words += ["dolt"] * (3 if fold(i, 3) == 1 else 0)  # a word that only the held-out third has
        docs.append((i, " ".join(words), "zz" if fold(i, 5) == 0 else ("aa", "bb")[i % 2], "src1"))
    docs += [(1000, None, None, None), (1001, "", "aa", None), (1002, "a <|endoftext|> b", "aa", None)]
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    write(docs, "doc_id long, text string, lang string, source string", "documents")
    write([(i, int(fold(i, 3) == 1), 1) for i in range(900)], "doc_id long, toxic int, quality int", "labels")
    vectors = np.random.default_rng(3).normal(size=(1500, 16))
    write([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>", "embeddings")
    write([(i, u, "") for i, u in enumerate(URLS)], "page_id long, url string, html string", "pages")
    return str(folder), docs, vectors


def test_languages_are_learned_without_the_held_out_fifth(spark, tables):
    found = {r.doc_id: r for r in queries.document_languages(spark, tables[0]).collect()}
    assert found.keys() == {d[0] for d in tables[1]}
    assert all(r.held_out == (fold(i, 5) == 0) and 0 <= r.score <= 1 and r.lang_pred in ("aa", "bb", "und") for i, r in found.items())
    assert all(found[i].lang_pred == lang for i, text, lang, _ in tables[1][:900] if fold(i, 5) and len(text.split()) > 10)
    assert found[1000].lang_pred == found[1001].lang_pred == "und"


def test_toxicity_is_learned_without_the_held_out_third(spark, tables):
    found = queries.toxic_documents(spark, tables[0]).collect()
    assert len(found) == len(tables[1])
    # All toxic labels lie in the held-out third, so nothing can be learned from them.
    assert all(r.held_out == (fold(r.doc_id, 3) == 1) and r.predicted == 0 and r.score < 0.7 for r in found)


def test_every_twentieth_vector_gets_its_twenty_nearest(spark, tables):
    found = defaultdict(list)
    for r in sorted(queries.nearest_embeddings(spark, tables[0]).collect(), key=lambda r: (r.query_id, r.rank)):
        found[r.query_id].append(r)
    scores, hits = tables[2] @ tables[2].T, 0
    np.fill_diagonal(scores, -np.inf)
    assert found.keys() == {*range(0, 1500, 20)}
    for i, rows in found.items():
        assert [r["rank"] for r in rows] == [*range(1, 21)] and np.allclose([r.score for r in rows], scores[i, [r.vec_id for r in rows]], atol=1e-12)
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
        hits += len({r.vec_id for r in rows} & {*np.argsort(-scores[i])[:20].tolist()})
    assert hits >= 0.9 * 20 * len(found)


def test_the_longest_site_rule_decides(spark, tables):
    for r in queries.url_verdicts(spark, tables[0]).collect():
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", URLS[r.page_id] or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fits = [(len(h + p), h + p, verdict) for verdict, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, r.verdict))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict) and r.verdict in ("allow", "block")


def test_packed_sequences_hold_every_token_once(spark, tables):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, tables[0]).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text, *_ in tables[1]:
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) and r.ids_crc32 == crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(n for _, n in parts) <= 1024
