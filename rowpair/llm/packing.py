"""Packing tokenised documents into training sequences of balanced attention cost."""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowpair.llm.words import slices

CHUNK_TOKENS = 2_000_000  # tokens packed together within a task
_TRIES = 8  # sequences looked at before a document is cut to fit
# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(ranks: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(i) for t, i in pairs}, special_tokens={})


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str, special: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = not special
    return tokenizer


def _encode(text: str, ranks: str, vocabulary: Broadcast[str], special: list[str]) -> np.ndarray:
    """The text's tokens, where each of `special` is one.

    tiktoken is fast, but refuses texts with about a million white-space characters in a row.
    """
    if not any(token in text for token in special):
        try:
            return _encoding(ranks).encode_to_numpy(text, disallowed_special=())
        except ValueError:
            pass
    return np.array(_tokenizer(vocabulary.value, bool(special)).encode(text, add_special_tokens=False).ids, np.uint32)


def balance(lengths: list[int], sequence_tokens: int, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill sequences completely.

    A document's whole multiples of `sequence_tokens` take sequences of their
    own. What remains of each document is assigned in descending length to the
    sequence with the lowest cost so far, tokens + quadratic * tokens^2 summed
    over its pieces, that has room. A document is cut only when none of the
    cheapest sequences holds it whole. The last tokens fill sequences of
    power-of-two lengths, so nothing needs padding.
    """
    pieces, rest = [], []
    sequence = 0
    for doc, length in enumerate(lengths):
        whole = length // sequence_tokens
        for i in range(whole):
            pieces.append((doc, i * sequence_tokens, sequence_tokens, sequence, 0))
            sequence += 1
        if length % sequence_tokens:
            rest.append((length % sequence_tokens, doc, whole * sequence_tokens))
    total = sum(r[0] for r in rest)
    room = [sequence_tokens] * (total // sequence_tokens)
    room += [1 << b for b in range(sequence_tokens.bit_length() - 1, -1, -1) if total % sequence_tokens >> b & 1]
    used = [0] * len(room)
    heap = [(0.0, i) for i in range(len(room))]
    for length, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while length:
            seen = []
            while heap and len(seen) < _TRIES:
                seen.append(heapq.heappop(heap))
                if room[seen[-1][1]] - used[seen[-1][1]] >= length:
                    break
            cost, i = seen[-1]
            if room[i] - used[i] < length:  # none holds it whole: cut it for the cheapest
                cost, i = seen[0]
            part = min(length, room[i] - used[i])
            pieces.append((doc, start, part, sequence + i, used[i]))
            used[i] += part
            start, length = start + part, length - part
            for other in seen:
                if other[1] != i:
                    heapq.heappush(heap, other)
            if used[i] < room[i]:
                heapq.heappush(heap, (cost + part + quadratic * part * part, i))
    return pieces


def pack_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *, ranks_path: str | None = None,
    end_id: int = 0, sequence_tokens: int = 1024, quadratic: float = 1 / 4096, special_tokens: bool = False,
) -> DataFrame:
    """Tokenise all documents and pack them into sequences of at most `sequence_tokens` tokens.

    `ranks_path` is a file of byte-pair ranks (default: byte_bpe_50k.tiktoken in
    the folder that TOKENIZER_DIR names). Beside it lies the same vocabulary for
    tokenizers, with the ending .json. Each document ends with `end_id`. A
    null or empty text has only that token. Special tokens of the vocabulary that a text
    spells out are ordinary characters, so no text can forge them; with `special_tokens` they count as such.

    Returns one row for each piece of a document: the id column, start (the document's
    tokens before it), length, ids (the tokens, little-endian unsigned 32-bit),
    doc_tokens, sequence_id and offset (its place in the sequence). Every token
    lies in exactly one piece, and every sequence is full or as long as a power
    of two. Repeated rows and rows without an id are packed like any other;
    other columns are ignored. Tasks pack their own rows, so nothing is shuffled.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks_path) as file, open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as same:
        ranks, vocabulary = (docs.sparkSession.sparkContext.broadcast(f.read()) for f in (file, same))
    special = [t["content"] for t in json.loads(vocabulary.value)["added_tokens"]] if special_tokens else []
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def packed(owners: list, tokens: list[np.ndarray], base: int) -> tuple[pa.RecordBatch, int]:
        pieces = balance([len(t) for t in tokens], sequence_tokens, quadratic)
        doc, start, length, sequence, offset = zip(*pieces)
        columns = [
            pa.array([owners[d] for d in doc], pa.int64()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
            pa.array([tokens[d][s : s + n].tobytes() for d, s, n in zip(doc, start, length)], pa.binary()),
            pa.array([len(tokens[d]) for d in doc], pa.int64()), pa.array(np.array(sequence, np.int64) + base), pa.array(offset, pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=names), base + max(sequence) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, tokens, held = [], [], 0
        next_id = TaskContext.get().partitionId() << 40
        for batch in slices(batches, "text"):
            for owner, value in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                tokens.append(np.append(_encode(value or "", ranks.value, vocabulary, special), end_id).astype("<u4"))
                owners.append(owner)
                held += len(tokens[-1])
            if held >= CHUNK_TOKENS:
                result, next_id = packed(owners, tokens, next_id)
                yield result
                owners, tokens, held = [], [], 0
        if tokens:
            yield packed(owners, tokens, next_id)[0]

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    out = rows.mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return out.withColumnRenamed("doc_id", doc_id)
