"""Licence notices in texts, found with a suffix automaton over the words of known notices."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowpair.llm.words import ALPHANUMERIC, with_text_columns, word_hashes

# Phrases that name a licence, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices as their licences word them, by label.
NOTICES = {
    "mit-notice": "Released under the MIT License",
    "mit-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "gpl-3.0": "licensed under the GNU General Public License, version 3",
    "gpl-text": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation"
    ),
    "bsd-text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "isc-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-4.0": "Licensed under CC BY 4.0",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
}
MIN_MATCH = 3  # words of a match that can be chained
MAX_GAP = 5  # words between the matches of a chain
MIN_COVER = 0.75  # share of a notice that its chain must cover


class SuffixAutomaton:
    """All runs of tokens that occur in any of several sequences."""

    def __init__(self, sequences: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            last = 0
            for token in sequence:
                last = self._extend(last, token)
        # For each state: where its run first ends in each sequence.
        self.ends: list[dict[int, int]] = [{} for _ in self.next]
        for i, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self.next[state][token]
                above = state
                while above > 0 and i not in self.ends[above]:
                    self.ends[above][i] = end
                    above = self.link[above]

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _extend(self, last: int, token: int) -> int:
        target = self.next[last].get(token)
        if target is not None and self.length[target] == self.length[last] + 1:
            return target
        if target is not None:
            return self._split(last, token, target)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and token not in self.next[last]:
            self.next[last][token] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][token]
            self.link[new] = target if self.length[target] == self.length[last] + 1 else self._split(last, token, target)
        return new

    def _split(self, last: int, token: int, target: int) -> int:
        """Give the shorter runs of `target` a state of their own."""
        copy = self._state(dict(self.next[target]), self.link[target], self.length[last] + 1)
        self.link[target] = copy
        while last >= 0 and self.next[last].get(token) == target:
            self.next[last][token] = copy
            last = self.link[last]
        return copy


@dataclass(frozen=True)
class Notices:
    """The automaton of all phrases and notices, and the words it knows."""

    words: np.ndarray
    automaton: SuffixAutomaton
    phrases: list[list[tuple[int, str]]]  # by state: (length, label) of the phrases that end a match there
    labels: list[str]
    lengths: list[int]

    @staticmethod
    def of(phrases: dict[str, str], notices: dict[str, str]) -> Notices:
        hashes, bounds = word_hashes(pa.array([*notices.values(), *phrases], pa.string()), ALPHANUMERIC)
        words, tokens = np.unique(hashes, return_inverse=True)
        sequences = [tokens[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
        automaton = SuffixAutomaton(sequences)
        ending: list[list[tuple[int, str]]] = [[] for _ in automaton.next]
        for sequence, label in zip(sequences[len(notices):], phrases.values()):
            state = 0
            for token in sequence:
                state = automaton.next[state][token]
            ending[state].append((len(sequence), label))
        for state in sorted(range(1, len(ending)), key=lambda s: automaton.length[s]):
            ending[state] = ending[state] + ending[automaton.link[state]]
        return Notices(words, automaton, ending, list(notices), [len(s) for s in sequences[: len(notices)]])

    def scan(self, tokens: list[int], offset: int, places: list[tuple[int, str]], matches: list[tuple[int, int, int]]) -> None:
        """Stream known words: add phrase places (start, label) and maximal matches (start, end, state)."""
        following, link, lengths = self.automaton.next, self.automaton.link, self.automaton.length
        state = length = 0
        for i, token in enumerate(tokens, offset):
            if token not in following[state]:
                if length >= MIN_MATCH:
                    matches.append((i - length, i, state))
                while state and token not in following[state]:
                    state = link[state]
                    length = lengths[state]
            state = following[state].get(token, 0)
            length = length + 1 if state else 0
            for size, label in self.phrases[state]:
                if size <= length:
                    places.append((i - size + 1, label))
        if length >= MIN_MATCH:
            end = offset + len(tokens)
            matches.append((end - length, end, state))

    def covered(self, matches: list[tuple[int, int, int]]) -> dict[str, tuple[float, int, int]]:
        """The best covered span of each notice: (share, first word, number of words).

        Matches that follow each other in both the text and the notice, with at
        most MAX_GAP words between them, chain into one span.
        """
        best: dict[int, tuple[float, int, int]] = {}
        chains: dict[int, tuple[int, int, int, int]] = {}  # first word, end in the text, end in the notice, words covered
        for start, end, state in matches:
            for notice, position in self.automaton.ends[state].items():
                if notice >= len(self.labels):
                    continue
                chain = chains.get(notice)
                if chain and 0 <= start - chain[1] <= MAX_GAP and position - (end - start) >= chain[2]:
                    chain = chain[0], end, position, chain[3] + end - start
                else:
                    chain = start, end, position, end - start
                chains[notice] = chain
                share = chain[3] / self.lengths[notice]
                if share > best.get(notice, (0,))[0]:
                    best[notice] = share, chain[0], end - chain[0]
        return {self.labels[n]: span for n, span in best.items()}


def scan_licences(docs: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """`docs` with the licences that each whole text names or quotes.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    Appended: n_words; n_base, how often the words of a phrase stand together;
    first_word and last_word, the smallest and largest start of these places (null
    without any); base_labels, their labels; spans, the notices covered by at
    least MIN_COVER with label, share, first_word and n_words; labels, those of
    both; score, 1 with a phrase, else the largest share of a notice that is
    covered. Labels are distinct, sorted and joined by commas. Null and empty texts
    have no words and no labels.

    Matching statistics come from one pass of the automaton; runs of fewer than two
    known words cannot match and are skipped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Notices.of(phrases, notices))

    def compute(texts: pa.Array) -> list:
        known = shared.value
        hashes, bounds = word_hashes(texts, ALPHANUMERIC)
        at = np.minimum(np.searchsorted(known.words, hashes), len(known.words) - 1)
        inside = known.words[at] == hashes
        edge = np.diff(np.concatenate(([0], inside.astype(np.int8), [0])))
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        # A run of known words may cross into the next text.
        borders = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(hashes))]
        borders = np.unique(borders[inside[borders - 1] & inside[borders]]) if len(borders) else borders
        starts, ends = np.sort(np.concatenate((starts, borders))), np.sort(np.concatenate((ends, borders)))
        long = ends - starts > 1
        starts, ends = starts[long], ends[long]
        found = [([], []) for _ in range(len(texts))]
        for start, end, doc in zip(starts.tolist(), ends.tolist(), (np.searchsorted(bounds, starts, "right") - 1).tolist()):
            known.scan(at[start:end].tolist(), start - int(bounds[doc]), *found[doc])
        columns = [[] for _ in range(7)]
        for places, matches in found:
            spans = known.covered(matches)
            base = sorted({label for _, label in places})
            quoted = {label: span for label, span in spans.items() if span[0] >= MIN_COVER}
            row = (
                len(places), min(places)[0] if places else None, max(places)[0] if places else None, ",".join(base),
                [{"label": n, "share": s, "first_word": f, "n_words": w} for n, (s, f, w) in sorted(quoted.items())],
                ",".join(sorted({*base, *quoted})), 1.0 if places else max((s[0] for s in spans.values()), default=0.0),
            )
            for column, value in zip(columns, row):
                column.append(value)
        span = pa.struct([("label", pa.string()), ("share", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())])
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(span), pa.string(), pa.float64()]
        return [pa.array(np.diff(bounds)), *(pa.array(c, k) for c, k in zip(columns, kinds))]

    schema = (
        "n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "spans array<struct<label:string,share:double,first_word:long,n_words:long>>, labels string, score double"
    )
    return with_text_columns(docs, text, schema, compute)
