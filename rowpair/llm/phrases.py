"""Phrases whose words stand together more often than their parts would suggest.

1. Words are counted for each language. A phrase can only be as frequent as its rarest word,
   so words below the threshold end phrases like punctuation does. The others get numbers.
2. Tasks turn texts into word numbers and count all runs of two to four in counting
   quotient filters (quotient_filter.py). The filters of all tasks are cut by quotient,
   and each piece is merged from all tasks; frequent runs are read back from it.
3. Scores, the test against longer phrases and the ranking are joins of the frequent phrases.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowpair.llm.quotient_filter import LENGTH, QUOTIENT_BITS, Filter
from rowpair.llm.storage import checkpointed
from rowpair.llm.words import slices
from rowpair.operators.joins import join_unique

UNKNOWN = "und"  # the language of texts without one
_END = b"\xff"  # stands for punctuation and line ends; no UTF-8 text holds this byte
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + b"\t.,;:!?\n\x0b\x0c\r", bytes(range(97, 123)) + b" " + _END * 10)
_CUT = re.compile(rb"[ \xff]")
_BLOCK = 1 << 22  # bytes of text split at once
_COUNTED_WORDS = 1 << 19  # distinct words a task holds before it hands their counts on
_SENT_WORDS = 1 << 20  # words whose numbers tasks hold at once
_STEP = 1 << 17  # words whose phrases are counted at once
_HELD_PHRASES = 1 << 20  # distinct phrases a task holds before it hands its filter on
_PIECE_PHRASES = 1 << 20  # phrases, repeats included, that one piece of the merged filter may get
_RANK_BUCKETS = 64


def split_words(text: str | None) -> Iterator[list[bytes]]:
    """The lower-cased words of a text, block by block, with _END where a phrase cannot run on."""
    data = (text or "").encode().translate(_PLAIN)
    at = 0
    while at < len(data):
        cut = _CUT.search(data, at + _BLOCK)
        end = cut.start() if cut else len(data)
        yield data[at:end].replace(_END, b" " + _END + b" ").split()
        at = end


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, word, n), and for each language a row with a null word and the number of all words."""

    def rows(counts: dict[str, Counter]) -> pa.RecordBatch:
        found = [(lang, word, n) for lang, own in counts.items() for word, n in own.items()]
        columns = zip(*found) if found else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, (pa.string(), pa.binary(), pa.int64()))], names=["lang", "word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(Counter)
        for batch in slices(batches, "text"):
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                own = counts[lang]
                for words in split_words(text):
                    own.update(words)
                    ends = own.pop(_END, 0)
                    own[None] += len(words) - ends
            if sum(map(len, counts.values())) > _COUNTED_WORDS:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    return texts.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def numbered(words: DataFrame, count: int) -> DataFrame:
    """`words` with gapless numbers from 1 in the column id; no task numbers more than a share of them."""
    buckets = 1 + count // _SENT_WORDS * 16
    placed = words.withColumn("bucket", F.pmod(F.xxhash64("lang", "word"), F.lit(buckets)))
    sizes = placed.groupBy("bucket").count()
    before = sizes.select("bucket", (F.sum("count").over(Window.orderBy("bucket")) - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("lang", "word"))
    return placed.withColumn("place", place).join(F.broadcast(before), "bucket").select("lang", "word", "n", (F.col("before") + F.col("place")).alias("id"))


def _with_ids(known: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add to each text the numbers of the words in `known`; zero stands for other words and ends."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            for lang, text, before in zip(*(batch.column(c).to_pylist() for c in ("lang", "text", "ids"))):
                ids = known.value.get(lang, {})
                parts = [np.fromiter(map(ids.get, words, repeat(0)), "<u4", len(words)) for words in split_words(text)]
                found = np.concatenate(parts) if parts else np.zeros(0, "<u4")
                out.append((found if before is None else found | np.frombuffer(before, "<u4")).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("text"), pa.array(out, pa.binary())], names=["lang", "text", "ids"])

    return encode


def encoded(texts: DataFrame, words: DataFrame, count: int) -> tuple[DataFrame, Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]]:
    """The texts, and what adds their word numbers as bytes in the column ids to batches of them.

    Tasks hold a bounded part of the dictionary. A larger one takes more passes over the texts.
    """
    coded = texts.withColumn("ids", F.lit(None).cast("binary"))
    for first in range(1, count + 1, _SENT_WORDS):
        part = defaultdict(dict)
        for row in words.where(F.col("id").between(first, first + _SENT_WORDS - 1)).toLocalIterator():
            part[row.lang][bytes(row.word)] = row.id
        encode = _with_ids(texts.sparkSession.sparkContext.broadcast(dict(part)))
        if first + _SENT_WORDS > count:
            return coded, encode
        coded = checkpointed(coded.mapInArrow(encode, "lang string, text string, ids binary"))
    return coded.limit(0), iter


def phrase_runs(ids: np.ndarray, longest: int = LENGTH) -> Iterator[np.ndarray]:
    """All runs of two to `longest` numbers above zero, a step at a time, as rows that end in zeros."""
    for at in range(0, len(ids), _STEP):
        part = ids[at : at + _STEP + longest - 1].astype(np.uint64)
        starts, out = np.flatnonzero(part[:_STEP]), []
        for n in range(2, longest + 1):
            starts = starts[starts + n <= len(part)]
            starts = starts[part[starts + n - 1] > 0]
            runs = np.zeros((len(starts), LENGTH), np.uint64)
            runs[:, :n] = part[starts[:, None] + np.arange(n)]
            out.append(runs)
        yield np.concatenate(out)


def count_phrases(texts: DataFrame, encode: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], bits: int, split_bits: int, least: int) -> DataFrame:
    """(ids, a) of all phrases of word numbers that occur at least `least` times; `encode` adds the numbers to the texts."""
    kinds = [pa.int32(), *[pa.binary()] * 4]
    names = ["piece", "sizes", "remainders", "repeated", "counts"]

    def sent(filters: list[Filter]) -> pa.RecordBatch:
        pieces = Filter.merged(filters).pieces(split_bits)
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*pieces) if pieces else [[]] * 5, kinds)], names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in encode(batches):
            ids = np.frombuffer(bytes(4).join(batch.column("ids").to_pylist()), "<u4")
            for runs in phrase_runs(ids):
                held.append(Filter.of(bits, runs))
                if sum(len(f.counts) for f in held) > _HELD_PHRASES:
                    yield sent(held)
                    held = []
        if held:
            yield sent(held)

    def merge(rows: pa.Table) -> pa.Table:
        total = Filter.merged([Filter.from_piece(bits, split_bits, *(row[n] for n in names)) for row in rows.to_pylist()])
        frequent = total.counts >= least
        runs = Filter(bits, total.high[frequent], total.low[frequent], total.counts[frequent]).runs().astype(np.int64)
        lengths = (runs > 0).sum(1)
        ids = pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), pa.array(runs[runs > 0]))
        return pa.table({"ids": ids, "a": total.counts[frequent]})

    pieces = texts.mapInArrow(count, "piece int, sizes binary, remainders binary, repeated binary, counts binary")
    return pieces.groupBy("piece").applyInArrow(merge, "ids array<long>, a long")


def _exact(value: str | Column) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(20,0)")


def _without_parts(phrases: DataFrame, percent: int) -> DataFrame:
    """Drop phrases within a longer one that is at least `percent` percent as frequent."""
    inner = F.expr(
        "flatten(transform(sequence(2, size(ids) - 1), n -> transform(sequence(1, size(ids) - n + 1), i -> slice(ids, i, n))))"
    )
    longer = phrases.where(F.size("ids") > 2).select(F.explode(inner).alias("ids"), "a").groupBy("ids").agg(F.max("a").alias("longer"))
    part = 100 * _exact("longer") >= percent * _exact("a")
    return phrases.join(longer, "ids", "left").where(F.col("longer").isNull() | ~part).drop("longer")


def _with_scores(phrases: DataFrame, frequent: DataFrame) -> DataFrame:
    """Each phrase with its weakest cut in two: l, r and score."""
    cuts = phrases.select("ids", "a", F.explode(F.expr("sequence(1, size(ids) - 1)")).alias("k"))
    cuts = cuts.select("*", F.expr("slice(ids, 1, k)").alias("first"), F.expr("slice(ids, k + 1, size(ids) - k)").alias("rest"))
    cuts = join_unique(cuts, frequent.select(F.col("ids").alias("first"), F.col("a").alias("l")), "first")
    cuts = join_unique(cuts, frequent.select(F.col("ids").alias("rest"), F.col("a").alias("r")), "rest")
    cuts = cuts.withColumn("score", F.expr("(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + r)"))
    return cuts.groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("ids", "a", "cut.score", "cut.l", "cut.r")


def _with_words(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Each phrase's language and text in place of its word numbers."""
    spelled = join_unique(phrases.select("*", F.posexplode("ids").alias("place", "id")), words.select("id", "lang", F.decode("word", "UTF-8").alias("word")), "id")
    kept = [c for c in phrases.columns if c != "ids"]
    parts = F.array_sort(F.collect_list(F.struct("place", "word")))
    return spelled.groupBy("ids", *kept, "lang").agg(F.array_join(parts["word"], " ").alias("phrase")).drop("ids")


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, percent: int = 80, best: int = 2000) -> DataFrame:
    """The `best` phrases of two to four words of each language.

    A-Z are lower-cased. Phrases do not cross any of . , ; : ! ? or a line end, and words are what
    spaces and tabs separate. A null text is empty, a null language is 'und'. Repeated rows count as often as they occur.

    A phrase that occurs a >= `least` times can be cut in two parts that occur l and r times;
    its score is the lowest floor(2000000 * a / (l + r)) of all cuts, the first of equal ones.
    Phrases within a longer one that is at least `percent` percent as frequent are left out.

    Returns lang, rank (from 1, by falling score and a, then by phrase), phrase, a, l,
    r, n (all words of the language) and score. A language without such phrases has no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    counts = checkpointed(count_words(texts).where(F.col("word").isNull() | (F.col("n") >= least)))
    totals = counts.where("word is null").select("lang", F.col("n"))
    words = counts.where("word is not null")
    count = words.count()
    words = checkpointed(numbered(words, count))
    bits = max(QUOTIENT_BITS // 2, count.bit_length())
    pieces = (LENGTH - 1) * (totals.agg(F.sum("n")).first()[0] or 0) // _PIECE_PHRASES

    phrases = checkpointed(count_phrases(*encoded(texts, words, count), bits, min(QUOTIENT_BITS, pieces.bit_length()), least))
    frequent = phrases.union(words.select(F.array("id"), "n"))
    found = _with_words(_with_scores(_without_parts(phrases, percent), frequent), words)

    order = [F.desc("score"), F.desc("a"), "phrase"]
    bucket = F.pmod(F.xxhash64("phrase"), F.lit(_RANK_BUCKETS))
    for group in (["lang", bucket], ["lang"]):  # the best of each bucket first, so that no task sorts a whole language
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return found.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
