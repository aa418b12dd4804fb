"""Cross-entropy difference: how much better a target model predicts a text than a background model."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowpair.llm.packed import run_starts, unpack
from rowpair.llm.words import ALPHANUMERIC, slices, word_hashes

FRAGMENT_BYTES = 16 << 20  # bytes of text for each fragment of the bigram counts
UNSEEN_WORDS = 1 << 16  # words of the language that a corpus is taken not to show
SMOOTHING = 0.01  # added to the count of each bigram
_SLICE_TEXTS = 1 << 15  # texts numbered together; the bit above marks the target's
_LOW = np.uint64(0xFFFFFFFF)


def score_against_target(docs: DataFrame, is_target: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by two word-bigram models with one vocabulary.

    The background model counts all of `docs`, the target model the rows where
    the boolean column `is_target` is true. Words (runs of letters and digits, A-Z
    lower-cased) are known by wide hashes, and smoothing uses the number of distinct
    words in `docs` and UNSEEN_WORDS more. A text's end is a token too, so null and empty texts have one token.

    Returns the id column, n_tokens, target_loss and background_loss (nats for
    each token) and score, their difference: the lower, the more the text is
    like the target. A text's own counts are left out of both models when it is
    scored, so the texts of the target have no advantage. Repeated rows and rows
    without an id are scored like any other.

    The bigrams of all texts are packed by their first word into fragments. A
    fragment holds every bigram of its first words, so it knows their counts
    in both models and returns each text's part of the two sums. Within a fragment,
    32 bits tell first words apart, and the words after each of them; the
    fragments grow in number with the texts, so they stay apart in any corpus.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(F.col(is_target), F.lit(False)).alias("target"))
    fragments = 1 + (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // FRAGMENT_BYTES

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, _ = word_hashes(batch.column("text"), ALPHANUMERIC)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(hashes).view(np.int64))], names=["word"])

    distinct = rows.select("text").mapInArrow(words, "word long").distinct().count()
    vocabulary = distinct + UNSEEN_WORDS + 1  # with the end of a text

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text"):
            for start in range(0, batch.num_rows, _SLICE_TEXTS):
                yield _bigrams(batch.slice(start, _SLICE_TEXTS), number, fragments)
                number += 1

    parts = (
        rows.mapInArrow(split, "part int, slice long, bigrams binary, texts binary, ids array<long>")
        .groupBy("part").applyInArrow(_losses(vocabulary), "slice long, texts binary, tokens binary, target binary, background binary, ids array<long>")
        .groupBy("slice").applyInArrow(_means, "doc_id long, tokens long, target_loss double, background_loss double")
    )
    return parts.select(
        F.col("doc_id").alias(doc_id), F.col("tokens").alias("n_tokens"), "target_loss", "background_loss",
        (F.col("target_loss") - F.col("background_loss")).alias("score"),
    )


def _bigrams(batch: pa.RecordBatch, number: int, fragments: int) -> pa.RecordBatch:
    """The bigrams of one slice of texts by fragment, each with the number of its text.

    The first row also carries the ids of the slice's texts.
    """
    hashes, bounds = word_hashes(batch.column("text"), ALPHANUMERIC)
    first = np.insert(hashes, bounds[:-1], 0)  # each text's start, then its words
    ids = np.maximum(hashes & _LOW, np.uint64(1))  # 0 marks the ends of a text
    after, before = np.insert(ids, bounds[1:], 0), np.insert(ids, bounds[:-1], 0)
    target = batch.column("target").to_numpy(zero_copy_only=False).astype(np.uint16) * np.uint16(_SLICE_TEXTS)
    text = np.repeat(np.arange(batch.num_rows, dtype=np.uint16) + target, np.diff(bounds) + 1)
    bigrams = before << np.uint64(32) | after
    # Sorted within each text, so that a fragment sees what a text repeats.
    order = np.argsort(bigrams)
    order = order[np.argsort(text[order], kind="stable")]
    bigrams, text = bigrams[order], text[order]
    fragment = ((first[order] >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(fragment, kind="stable")
    present, cuts = np.unique(fragment[order], return_index=True)
    cut = lambda values: pa.array([part.tobytes() for part in np.split(values[order], cuts[1:])], pa.binary())
    owners = pa.array([batch.column("doc_id").to_pylist()] + [None] * (len(present) - 1), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays(
        [pa.array(present.astype(np.int32)), pa.array(np.full(len(present), number)), cut(bigrams), cut(text), owners],
        names=["part", "slice", "bigrams", "texts", "ids"],
    )


def _losses(vocabulary: int) -> Callable[[pa.Table], pa.Table]:
    """What the bigrams of one fragment add to each text's losses under both models, which know `vocabulary` words."""

    def losses(rows: pa.Table) -> pa.Table:
        bigrams, texts = unpack(rows, "bigrams", np.uint64), unpack(rows, "texts", np.uint16)
        sizes = np.array([len(b) // 8 for b in rows.column("bigrams").to_pylist()])
        row = np.repeat(np.arange(len(sizes)), sizes)
        kinds, where = np.unique(bigrams, return_inverse=True)
        first, context = np.unique(kinds >> np.uint64(32), return_inverse=True)
        own_count, own_total = _repeats(row, texts, bigrams), _repeats(row, texts, bigrams >> np.uint64(32))
        starts = run_starts(row, texts)
        sums = []
        for weights in ((texts >= _SLICE_TEXTS).astype(np.int64), None):
            count = np.bincount(where, weights, len(kinds))
            total = np.bincount(context, count, len(first))[context]
            own = 1 if weights is None else weights
            loss = np.log(total[where] - own * own_total + SMOOTHING * vocabulary) - np.log(count[where] - own * own_count + SMOOTHING)
            sums.append(np.add.reduceat(loss, starts).astype(np.float32))
        cuts = np.searchsorted(row[starts], np.arange(1, len(sizes)))
        cut = lambda values: pa.array([part.tobytes() for part in np.split(values, cuts)], pa.binary())
        tokens = np.diff(np.append(starts, len(row))).astype(np.uint32)
        return pa.table({
            "slice": rows.column("slice"), "texts": cut(texts[starts] % _SLICE_TEXTS), "tokens": cut(tokens),
            "target": cut(sums[0]), "background": cut(sums[1]), "ids": rows.column("ids"),
        })

    return losses


def _repeats(*keys: np.ndarray) -> np.ndarray:
    """For each element, how often its keys occur in a row; equal ones stand together."""
    lengths = np.diff(np.append(run_starts(*keys), len(keys[0])))
    return np.repeat(lengths, lengths)


def _means(rows: pa.Table) -> pa.Table:
    """The mean losses of each text of one slice."""
    ids = next(i for i in rows.column("ids").to_pylist() if i is not None)
    texts = unpack(rows, "texts", np.uint16)
    tokens, target, background = (np.bincount(texts, unpack(rows, name, kind), len(ids)) for name, kind in (("tokens", np.uint32), ("target", np.float32), ("background", np.float32)))
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "tokens": tokens.astype(np.int64), "target_loss": target / tokens, "background_loss": background / tokens})
