"""Vectors, URLs, chats and the pipeline, with odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from rowpair.llm import url_filter
from rowpair.llm.chat import render_conversations
from rowpair.llm.components import connected_components
from rowpair.llm.neighbours import hilbert_keys, nearest
from rowpair.llm.url_filter import judge_urls
from tests.llm.conftest import sentence


def test_components_match_a_plain_search(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1100)]
    label = {n: n for e in edges for n in e}
    for _ in range(200):
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: c for n, c in label.items() if any(n in e and e[0] != e[1] for e in edges)}


def test_hilbert_curve_visits_neighbours_in_turn():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_neighbours_have_high_recall_and_exact_scores(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 32)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[500:600] = vectors[7]  # equal vectors: ties go to smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 32), (2040, [float("nan")] * 32), (2060, [None] * 32), (None, [1.0] * 32), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "vec_id % 20 = 0 as asks", "1 as score")
    found = nearest(table, "asks", k=10).toPandas()
    assert sorted(found.query_id.unique()) == list(range(0, 1500, 20))
    hits = 0
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and query not in own.vec_id.tolist()
        scores = vectors @ vectors[query]
        assert np.allclose(scores[own.vec_id], own.score) and (np.diff(own.score) <= 0).all()
        scores[query] = -np.inf
        hits += len({*np.lexsort((np.arange(1500), -scores.round(9)))[:10]} & {*own.vec_id})
    assert hits >= 0.9 * len(found)
    assert nearest(table.limit(0), "asks").count() == 0
    assert nearest(table.where("vec_id < 3"), "asks").select("vec_id").distinct().count() == 2


def test_one_long_vector_leaves_recall_high(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[1] *= 10
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest(table.selectExpr("*", "vec_id % 20 = 0 as asks"), "asks", k=10).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len({*np.argsort(-scores)[:10]} & {*own.vec_id})
    assert len(found) == 2000 and hits >= 0.9 * len(found)


def test_ties_between_different_vectors_go_to_smaller_ids(spark):
    rng = np.random.default_rng(4)
    vectors = rng.permuted(np.repeat([[1.0] * 6 + [0.0] * 6], 600, 0), axis=1)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest(table.selectExpr("*", "vec_id % 20 = 0 as asks"), "asks", k=10).toPandas()
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert own.sort_values("rank").vec_id.tolist() == np.lexsort((np.arange(600), -scores))[:10].tolist()


def test_url_rules_and_learned_verdicts(spark):
    rules = [("allow", "com/"), ("block", "a.com/en/"), ("allow", "www.a.com/en/"), ("block", "net/")]
    urls = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"), "HTTPS://B.A.COM/en/1?q#f": ("b.a.com", "/en/1", "a.com/en/", "block"),
        "http://www.a.com/en/": ("www.a.com", "/en/", "www.a.com/en/", "allow"), "http://xa.com/en/": ("xa.com", "/en/", "com/", "allow"),
        "http://a.com?x=/": ("a.com", "", None, None), "http://a.net/": ("a.net", "/", "net/", "block"),
        "a.com/x": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None), "x://y://z/": ("y:", "//z/", None, None),
    }
    many = [f"http://s{i}.{'net' if i % 2 else 'com'}/{'7' * 30 if i % 2 else 'page'}" for i in range(200)]
    pages = spark.createDataFrame([(u, "v") for u in [*urls, *many, "http://q.org/" + "7" * 30, "http://q.org/page"]], "url string, verdict string")
    found = {r.url: r for r in judge_urls(pages, rules).collect()}
    assert len(found) == pages.count()
    for url, (host, path, rule, verdict) in urls.items():
        r = found[url]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")
    assert found["http://q.org/" + "7" * 30].verdict == "block" and found["http://q.org/page"].verdict == "allow"
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}


@pytest.mark.parametrize("broadcast", [0, 100])
def test_sites_outside_the_training_urls_keep_their_block_rate(spark, monkeypatch, broadcast):
    monkeypatch.setattr(url_filter, "TRAINING_ROWS", 60)
    monkeypatch.setattr(url_filter, "BROADCAST_SUFFIXES", broadcast)
    rules = [("block" if i % 2 else "allow", f"s{i}.com/en/") for i in range(100, 200)]
    urls = [(f"http://s{i}.com/{part}/{n}",) for i in range(100, 200) for part in ("en", "fr") for n in range(100, 120)]
    found = judge_urls(spark.createDataFrame(urls, "url string"), rules).where("rule is null").collect()
    assert len(found) == 2000
    assert all(r.verdict == ("block" if int(r.host[1:4]) % 2 else "allow") for r in found)


def test_only_maximal_chats_are_rendered(spark):
    turns = [("user", "hi"), ("assistant", "a <|end|> \\ b"), ("user", None), ("assistant", "bye")]  # made up for the test
    rows = [(c, t, *turns[t]) for c, n in ((1, 4), (2, 2), (3, 4), (4, 1)) for t in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "other"), (5, 1, "assistant", "other"), (None, 0, "user", "x"), (6, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.n_turns, r.text) for r in render_conversations(table).collect()}
    assert set(found) == {1, 5, 6} and found[1][0] == 4 and found[5][0] == 2
    restored = [part.split("|>\n", 1) for part in found[1][1].removeprefix("<|").removesuffix("<|end|>").split("<|end|>\n<|")]
    assert [(role, text.replace("<\\|", "<|").replace("\\\\", "\\")) for role, text in restored] == [(r, t or "") for r, t in turns]
    assert render_conversations(table.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents_and_their_columns(spark, tmp_path):
    rng = random.Random(9)
    leak = sentence(rng, 30)
    clean = [sentence(rng, 60) for _ in range(300)]
    rows = [(i, t, "xx", 5) for i, t in enumerate(clean)]
    rows += [(900, clean[0] + " more", "xx", 5), (901, f"{clean[1][:50]} {leak}", None, 5), (902, "?!", "xx", 5), (903, None, None, None), (None, sentence(rng, 20), None, None), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.schema == docs.schema, name
        dropped = {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()}
        assert dropped == {"language": {902, 903}, "near duplicates": {900}, "benchmark leaks": {901}}.get(name, set()), name
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {*range(300), None}


def test_documents_in_no_learned_language_are_dropped(spark):
    rng = random.Random(11)
    rows = [(i, sentence(rng, 60), "xx") for i in range(50)] + [(90, "привет мир как дела " * 20, None), (91, "ba", None), (92, "?!", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = lambda table: {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, table, "").collect()}
    assert kept(docs) == {*range(50), 91}
    assert kept(docs.selectExpr("doc_id", "text", "cast(null as string) as lang")) == {*range(50), 90, 91}


def test_one_row_of_each_repeated_document_stays(spark):
    rng = random.Random(12)
    first, second = sentence(rng, 60), sentence(rng, 60)
    rows = [(1, first), (1, first), (2, first), (None, second), (None, second), (None, second), (3, None), (3, None), (1, sentence(rng, 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 4 and {*kept} == {rows[0], rows[3], rows[6], rows[8]}
