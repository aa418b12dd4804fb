"""Toxicity by non-negative positive-unlabelled learning on the words of a text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowpair.llm.words import ALPHANUMERIC, with_text_columns, word_hashes

MAX_POSITIVE = 2_000  # confirmed examples to learn from
MAX_UNLABELLED = 6_000  # other texts to learn from
_STEMS = (None, 4, 6)  # features: whole words, and words that begin with the same bytes
_MIN_SHARE = 0.02  # share of the confirmed examples that must have a feature,
_MIN_TEXTS = 5  # and their number
_MAX_FEATURES = 1_024
_LEAST_WORDS = 20  # a shorter text counts as this long, so that one word isn't everything
_SMALL = 1e-3


def feature_rates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, feature, occurrences in 100 words) for the distinct features of each text."""
    owners, features = [], []
    for salt, stem in enumerate(_STEMS):
        hashes, bounds = word_hashes(texts, ALPHANUMERIC, stem)
        owners.append(np.repeat(np.arange(len(texts)), np.diff(bounds)))
        features.append(hashes ^ np.uint64(salt * 0x5851F42D4C957F2D))
    words = np.maximum(_LEAST_WORDS, np.diff(bounds))
    owner, feature = np.concatenate(owners), np.concatenate(features)
    order = np.lexsort((feature, owner))
    owner, feature = owner[order], feature[order]
    new = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (feature[1:] != feature[:-1])))) if len(owner) else np.zeros(0, int)
    counts = np.diff(np.append(new, len(owner)))
    return owner[new], feature[new], 100 * counts / words[owner[new]]


@dataclass(frozen=True)
class RateClassifier:
    """A logistic model on how often a text has certain features."""

    features: np.ndarray  # sorted
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of the positive class for each text."""
        total = np.full(len(texts), self.bias)
        for salt, stem in enumerate(_STEMS if len(self.features) else ()):
            hashes, bounds = word_hashes(texts, ALPHANUMERIC, stem)
            hashes = hashes ^ np.uint64(salt * 0x5851F42D4C957F2D)
            at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
            known = np.flatnonzero(self.features[at] == hashes)
            owner = np.searchsorted(bounds, known, "right") - 1
            total += np.bincount(owner, self.weights[at[known]], len(texts)) * 100 / np.maximum(_LEAST_WORDS, np.diff(bounds))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_positive_unlabelled(owner: np.ndarray, feature: np.ndarray, rate: np.ndarray, positive: np.ndarray, steps: int = 250) -> RateClassifier:
    """Fit on feature rates of texts, of which `positive` marks the confirmed ones.

    The risk is prior * loss(positive as positive) + max(0, loss(unlabelled as
    negative) - prior * loss(positive as negative)): the unlabelled texts stand
    for the negatives once the share `prior` of hidden positives is taken out.
    Whenever that difference turns negative, the step goes back up instead, so
    the model cannot profit from overfitting the positives.

    The prior comes from a plain sum of typical features: at any threshold,
    unlabelled texts above it are at least as many as the hidden positives there.
    """
    texts, confirmed = len(positive), int(positive.sum())
    if not confirmed:
        return RateClassifier(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    # Most features are too rare among the positives; they go first, to save memory.
    features, texts_with = np.unique(feature[positive[owner]], return_counts=True)
    features = features[texts_with >= max(_MIN_SHARE * confirmed, min(_MIN_TEXTS, confirmed))]
    if not len(features):
        return RateClassifier(features, np.zeros(0), -30.0)
    column = np.minimum(np.searchsorted(features, feature), len(features) - 1).astype(np.int32)
    kept = features[column] == feature
    owner, column, rate = owner[kept], column[kept], rate[kept]
    weight = np.where(positive, 1 / confirmed, 0)[owner]
    spread = np.bincount(column, weight, len(features))
    mean_positive = np.bincount(column, weight * rate, len(features))
    mean_other = np.bincount(column, (~positive / max(1, texts - confirmed))[owner] * rate, len(features))
    lift = np.log(mean_positive + _SMALL) - np.log(mean_other + _SMALL)
    usable = np.flatnonzero(lift > 0.5)
    usable = np.sort(usable[np.argsort(-(lift * np.sqrt(spread))[usable], kind="stable")[:_MAX_FEATURES]])
    if not len(usable):
        return RateClassifier(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    place = np.full(len(features), -1)
    place[usable] = np.arange(len(usable))
    kept = place[column] >= 0
    row, column, rate = owner[kept], place[column[kept]], rate[kept]

    typical = np.bincount(row, (lift * (lift > 2))[usable][column] * rate, texts)
    thresholds = np.quantile(typical[positive], np.linspace(0.2, 0.8, 7))
    above = lambda group: np.array([(1 + (typical[group] >= t).sum()) / (1 + group.sum()) for t in thresholds])
    prior = float(np.clip((above(~positive) / above(positive)).min(), 0.01, 0.9))

    share_p, share_u = 1 / confirmed, 1 / max(1, texts - confirmed)
    theta = np.zeros(len(usable) + 1)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        margin = np.bincount(row, theta[column] * rate, texts) + theta[-1]
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_negative = np.logaddexp(0, margin)
        hidden = share_u * as_negative[~positive].sum() - prior * share_p * as_negative[positive].sum()
        slope = np.where(positive, -prior * share_p * chance, share_u * chance)
        slope = slope + np.where(positive, -prior * share_p * (1 - chance), 0) if hidden >= 0 else -slope
        gradient = np.append(np.bincount(column, slope[row] * rate, len(usable)), slope.sum())
        gradient[:-1] += 2e-5 * theta[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        theta -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return RateClassifier(features[usable], theta[:-1], float(theta[-1]))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> RateClassifier:
    """Train on up to MAX_POSITIVE texts with `label` 1 and MAX_UNLABELLED of the other `docs`.

    `labels` holds doc_id and `label`; only confirmed positives are used. The
    texts are chosen by a hash of their id, so a rerun learns from the same ones. An
    id with several texts gives the first of them in order.
    """
    labels = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("label")).where("doc_id is not null")
    confirmed = labels.where("label = 1").select("doc_id").distinct()
    order = F.xxhash64("doc_id")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    ids = rows.select("doc_id")
    positive = ids.join(confirmed, "doc_id", "left_semi").distinct().orderBy(order, "doc_id").limit(MAX_POSITIVE)
    unlabelled = ids.join(confirmed, "doc_id", "left_anti").distinct().orderBy(order, "doc_id").limit(MAX_UNLABELLED)
    chosen = positive.withColumn("confirmed", F.lit(True)).union(unlabelled.withColumn("confirmed", F.lit(False)))
    # At most MAX_POSITIVE + MAX_UNLABELLED ids, each with one text, however many rows it has.
    texts = rows.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "confirmed").agg(F.min("text").alias("text")).select("confirmed", "text")

    def packed(array: pa.Array) -> list:
        owner, feature, rate = feature_rates(array)
        cuts = np.searchsorted(owner, np.arange(len(array) + 1))
        pack = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
        return [pack(feature), pack(rate.astype(np.float32))]

    found = with_text_columns(texts, "text", "features binary, rates binary", packed).select("confirmed", "features", "rates").toArrow()
    values = lambda name, kind: np.frombuffer(found.column(name).combine_chunks().cast(pa.large_binary()).buffers()[2] or b"", kind)
    sizes = pc.binary_length(found.column("features")).to_numpy() // 8
    positive = np.array(found.column("confirmed").to_pylist(), bool)
    return fit_positive_unlabelled(np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), values("features", np.uint64), values("rates", np.float32), positive)


def score_toxicity(docs: DataFrame, model: RateClassifier, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """`docs` with score (0 to 1, higher: likelier toxic) and predicted (1 if score >= threshold).

    Whole texts are scored. Null and empty texts get the score of a text without
    any typical word. Columns of `docs` named score or predicted are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        scores = shared.value.scores(texts)
        return [scores, (scores >= threshold).astype(np.int32)]

    return with_text_columns(docs, text, "score double, predicted int", compute)
