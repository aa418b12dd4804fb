"""Document operators against plain Python versions, on whole texts and odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rowpair.llm import near_duplicates
from rowpair.llm.decontamination import infix_distance, with_leaks
from rowpair.llm.language_id import identify_language, train_prototypes
from rowpair.llm.language_model_scores import UNSEEN_WORDS, score_against_target
from rowpair.llm.licences import PHRASES, scan_licences
from rowpair.llm.near_duplicates import link_near_duplicates
from rowpair.llm.packing import pack_documents
from rowpair.llm import toxicity
from rowpair.llm.toxicity import score_toxicity, train
from tests.llm.conftest import sentence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def smallest_linked(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    smallest = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and smallest[b] < smallest[a]:
                    smallest[a], changed = smallest[b], True
    return {d: (len(sets[d]), smallest[d]) for d in sets}


def test_near_duplicates_match_all_pairs(docs, texts, no_docs):
    found = link_near_duplicates(docs).collect()
    assert len(found) == len(texts) + 2
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == smallest_linked(list(enumerate(texts)))
    assert [r.component_id for r in found if r.doc_id is None] == [1]
    assert link_near_duplicates(no_docs).count() == 0


def test_near_copies_in_a_chain_are_one_group(spark):
    rng = random.Random(1)
    words = sentence(rng, 100).split()
    rows = []
    for i in range(30):  # each differs a little from the last, the ends share nothing
        rows.append((i, " ".join(words)))
        words[i * 3 : i * 3 + 3] = ["new%d" % i] * 3
    found = link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == smallest_linked(rows)


def test_common_passages_and_many_copies(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MANY_COPIES", 20)
    monkeypatch.setattr(near_duplicates, "FRAGMENT_BYTES", 10_000)
    rng = random.Random(2)
    passage = sentence(rng, 30)
    rows = [(i, f"{passage} {sentence(rng, 5 + i % 40)}") for i in range(200)]
    rows += [(200 + i, f"{passage} {sentence(rng, 2)}") for i in range(50)]
    rows += [(250 + i, rows[i % 2][1]) for i in range(100)]
    found = near_duplicates.link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == smallest_linked(rows)


def test_packed_pieces_restore_every_token(docs, texts, no_docs):
    rows = pack_documents(docs, sequence_tokens=64).where("doc_id is not null").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        assert r.length == len(r.ids) // 4
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        copies = 2 if doc_id == 0 else 1  # the first row is repeated
        assert sorted(t for _, own in pieces[doc_id] for t in own) == sorted(ids * copies)
        assert all(ids[start : start + len(own)] == own for start, own in pieces[doc_id])
    for r in pack_documents(docs, sequence_tokens=64).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0
    assert pack_documents(no_docs).count() == 0


def test_a_very_long_run_of_spaces_is_packed(spark):
    text = "a" + " " * 1_200_000 + "b"
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).orderBy("start").collect()
    assert np.frombuffer(b"".join(r.ids for r in rows), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [0]


def test_toxic_words_are_learned_from_positives_alone(spark, docs, no_docs):
    rng = random.Random(2)
    rows = []
    for i in range(1800):  # made-up insults for the test
        words = sentence(rng, rng.randint(30, 200)).split()
        if i % 6 == 0:
            for _ in range(1 + len(words) // 30):
                words[rng.randrange(len(words))] = rng.choice(["dolt", "oaf"])
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    corpus = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(corpus.where("doc_id < 1200"), corpus.where("doc_id < 900").select("doc_id", "toxic"))
    held_out = score_toxicity(corpus.where("doc_id >= 1200"), model).collect()
    assert np.mean([r.predicted == r.toxic for r in held_out]) > 0.95
    assert all(0 <= r.score <= 1 for r in score_toxicity(docs, model).collect())
    untrained = train(no_docs, corpus.select("doc_id", "toxic"))
    assert score_toxicity(docs, untrained).where("predicted = 1").count() == 0


def test_an_id_on_many_rows_is_one_example(spark, monkeypatch):
    rows = spark.range(3000).selectExpr("id % 3 as doc_id", "concat('text ', id) as text")
    seen = []
    monkeypatch.setattr(toxicity, "fit_positive_unlabelled", lambda owner, feature, rate, positive: seen.append(sorted(positive.tolist())))
    train(rows, spark.createDataFrame([(1, 1)], "doc_id long, toxic int"))
    assert seen == [[False, False, True]]


def edit_table(pattern: list[int], words: list[int]) -> int:
    row = [0] * (len(words) + 1)
    for i, p in enumerate(pattern, 1):
        above, row[0] = row[:], i
        for j, w in enumerate(words, 1):
            row[j] = min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (p != w))
    return min(row)


def test_bit_parallel_distance_matches_the_edit_table():
    rng = random.Random(3)
    for _ in range(500):
        pattern = [rng.randrange(4) for _ in range(rng.randint(1, 12))]
        words = [rng.randrange(4) for _ in range(rng.randint(0, 20))]
        assert infix_distance(pattern, words)[0] == edit_table(pattern, words)


def test_edited_benchmark_items_are_found(spark, docs, no_docs):
    rng = random.Random(4)
    items = [(i, sentence(rng, rng.randint(10, 40))) for i in range(20)]
    rows, expected = [], set()
    for i in range(100):
        words = items[i % 20][1].split()
        edits = rng.randint(0, 8)
        for _ in range(edits):
            place = rng.randrange(len(words))
            words[place : place + 1] = rng.choice([[], ["other"], [words[place], "more"]])
        rows.append((i, f"{sentence(rng, 50)} {' '.join(words).upper()}, {sentence(rng, 50)}"))
        text = re.findall(r"\w+", rows[-1][1].lower())
        expected |= {(i, n) for n, item in items if edit_table(item.split(), text) <= len(item.split()) // 5}
    benchmark = spark.createDataFrame([*items, (None, None), (50, ""), (51, "?!")], "item_id long, text string")
    found = with_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).selectExpr("doc_id", "inline(leaks)").collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert with_leaks(docs, benchmark).where("size(leaks) > 0").count() == 0
    assert with_leaks(docs, benchmark.limit(0)).where("size(leaks) > 0").count() == with_leaks(no_docs, benchmark).count() == 0


def test_target_texts_score_lower(spark, docs, no_docs):
    rng = random.Random(6)
    rows = [(i, sentence(rng, 80, "ba ke li" if i % 2 else "mo nu ra"), i % 2 == 1 and i < 150) for i in range(200)]
    found = score_against_target(spark.createDataFrame(rows, "doc_id long, text string, good boolean"), "good").collect()
    assert max(r.score for r in found if r.doc_id % 2) < min(r.score for r in found if not r.doc_id % 2)
    odd = score_against_target(docs.selectExpr("*", "doc_id = 1 as good"), "good").collect()
    assert len(odd) == docs.count() and all(np.isfinite(r.score) and r.n_tokens > 0 for r in odd)
    assert score_against_target(no_docs.selectExpr("*", "true as good"), "good").count() == 0


def test_scores_match_plain_counts_of_many_distinct_words(spark):
    rng = random.Random(10)
    texts = [" ".join(f"w{rng.randrange(10**6)}" if rng.random() < 0.9 else "the" for _ in range(400)) for _ in range(400)]
    good = [i % 4 == 0 for i in range(400)]
    pairs = [list(zip(["", *t.split()], [*t.split(), ""])) for t in texts]
    size = 1 + UNSEEN_WORDS + len({w for t in texts for w in t.split()})
    counts = {kind: (Counter(p for own, g in zip(pairs, good) if g or not kind for p in own), Counter(p[0] for own, g in zip(pairs, good) if g or not kind for p in own)) for kind in (True, False)}

    def loss(i, kind):
        (both, first), own = counts[kind], good[i] or not kind
        mine, starts = Counter(pairs[i]), Counter(p[0] for p in pairs[i])
        return np.mean([np.log(first[p[0]] - own * starts[p[0]] + 0.01 * size) - np.log(both[p] - own * mine[p] + 0.01) for p in pairs[i]])

    for r in score_against_target(spark.createDataFrame([*zip(range(400), texts, good)], "doc_id long, text string, good boolean"), "good").collect():
        assert np.allclose([r.target_loss, r.background_loss], [loss(r.doc_id, True), loss(r.doc_id, False)], atol=1e-4)


def test_licence_phrases_match_a_plain_search(spark, docs, no_docs):
    rng = random.Random(7)
    parts = ["MIT", "license", "apache", "general", "public", "the", "Licensed under CC BY-NC 4.0.", "under", "x", ",", "é"]
    rows = [(i, " ".join(rng.choice(parts) for _ in range(rng.randint(0, 60)))) for i in range(300)]
    for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", r.text.translate(LOWER))
        places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(places), ",".join(sorted({p[1] for p in places})))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert ("CC BY-NC" in r.text) <= ("cc-by-nc-4.0" in r.labels)
    assert scan_licences(docs).where("labels != ''").count() == scan_licences(no_docs).count() == 0


@pytest.mark.parametrize("copies", [1, 3])
def test_languages_are_told_apart(spark, docs, no_docs, copies):
    rng = random.Random(8)
    sounds = {"aa": "ba ke li mo", "bb": "str ung ich zu", "cc": "ña ción os él"}
    rows = [(i, sentence(rng, rng.randint(5, 80), sounds[lang]), lang) for i in range(100) for lang in sounds] * copies
    corpus = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    prototypes = train_prototypes(corpus.where("doc_id < 50"))
    found = identify_language(corpus.where("doc_id >= 50"), prototypes).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    odd = {r.text: r.lang_pred for r in identify_language(docs, prototypes).collect()}
    assert {t for t, lang in odd.items() if lang == "und"} == {"", None, "   \n", "...", "\x00"}
    assert train_prototypes(no_docs) == {} and identify_language(docs, {}).where("lang_pred != 'und'").count() == 0
