"""Find license wording in whole texts by matching license templates.

A template is the wording of a license or notice, with regions that may differ: words in square
brackets are optional, and ``{8}`` stands for up to eight words of any kind, such as a name or a
year.  Everything else is mandatory and must occur word for word.  Each template is compiled into
an automaton over words, which runs only from places where one of its first words stands.

Words are runs of ASCII letters, digits and non-ASCII characters, compared without regard to the
case of A-Z.  Defined cases: a null or empty text has no words, no labels and a score of 0; rows are
scanned on their own, so repeated rows and ids get equal results; other columns are not read.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirkit.llm.words import ALNUM, buffers, hash_words

#: Phrases that name a license family: wording -> label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices that say which license holds, and opening grants of common licenses: (label, template).
TEMPLATES = (
    ("gpl-3.0", "[gnu] general public license [as published by the free software foundation] [either] version 3"),
    ("gpl-2.0", "[gnu] general public license [as published by the free software foundation] [either] version 2"),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("cc-by-nc-4.0", "licensed under [a] [the] [creative commons] cc by nc 4 0"),
    ("cc-by-4.0", "licensed under [a] [the] [creative commons] cc by 4 0"),
    ("mit-notice", "[licensed] [released] [distributed] under the [terms of the] mit license"),
    ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of {8} and associated "
                 "documentation files [the software] to deal in {4} without restriction"),
    ("bsd-text", "redistribution and use {6} in source and binary forms with or without modification are permitted "
                 "provided that the following conditions are met"),
)

_ANY = None


class TokenAutomaton:
    """A nondeterministic automaton over word hashes, compiled from template markup."""

    def __init__(self, markup: str):
        self.edges: list[list[tuple]] = [[]]
        self.free: list[list[int]] = [[]]  # moves that take no word
        opened, at = [], 0
        for token in re.findall(r"[\[\]]|\{\d+\}|[^\s\[\]{}]+", markup.lower()):
            if token == "[":
                opened.append(at)
            elif token == "]":
                self.free[opened.pop()].append(at)
            elif token[0] == "{":
                start = at
                for _ in range(int(token[1:-1])):
                    at = self._step(at, _ANY)
                    self.free[start].append(at)
            else:
                at = self._step(at, int(hash_words([token.encode()], ALNUM)[0][0]))
        self.final = at
        self.start = self._closure({0})
        self.first = {word for s in self.start for word, _ in self.edges[s]}

    def _step(self, at: int, word) -> int:
        self.edges.append([])
        self.free.append([])
        self.edges[at].append((word, len(self.edges) - 1))
        return len(self.edges) - 1

    def _closure(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for target in self.free[todo.pop()]:
                if target not in states:
                    states.add(target)
                    todo.append(target)
        return states

    def match(self, words: np.ndarray, at: int) -> int | None:
        """The end of the longest match that starts at word ``at``."""
        states, end = self.start, None
        while states:
            if self.final in states:
                end = at
            if at == len(words):
                break
            word = int(words[at])
            states = self._closure({t for s in states for w, t in self.edges[s] if w is _ANY or w == word})
            at += 1
        return end


@lru_cache(maxsize=4)
def _compiled(phrases: tuple, templates: tuple):
    automata = [(label, wording in dict(phrases), TokenAutomaton(wording))
                for wording, label in [*phrases, *((t, l) for l, t in templates)]]
    firsts = np.array(sorted({w for *_, a in automata for w in a.first}), np.uint64)
    return automata, firsts


def scan_licenses(documents: DataFrame, templates=TEMPLATES, phrases=PHRASES) -> DataFrame:
    """Per document: doc_id, n_words, n_base (places where a phrase stands), first_word and last_word (smallest and
    largest such place), base_labels, labels (of phrases and templates) and score, the share of words that
    belong to license wording."""
    wording = tuple(phrases.items()), tuple(templates)

    def scan(frames):
        automata, firsts = _compiled(*wording)
        for frame in frames:
            ids, rows = frame["doc_id"].tolist(), []
            for first, raw in buffers(frame["text"].tolist()):
                hashes, bounds = hash_words(raw, ALNUM)
                starts = np.flatnonzero(np.isin(hashes, firsts))
                cuts = np.searchsorted(starts, bounds)
                for i in range(len(raw)):
                    words = hashes[bounds[i]:bounds[i + 1]]
                    places, base, labels, spans = [], set(), set(), []
                    for at in (starts[cuts[i]:cuts[i + 1]] - bounds[i]).tolist():
                        word = int(words[at])
                        for label, is_base, automaton in automata:
                            end = automaton.match(words, at) if word in automaton.first else None
                            if end is not None:
                                labels.add(label)
                                spans.append((at, end))
                                if is_base:
                                    base.add(label)
                                    places.append(at)
                    covered, last = 0, 0
                    for at, end in spans:
                        covered += max(0, end - max(at, last))
                        last = max(last, end)
                    rows.append((ids[first + i], len(words), len(places), min(places, default=None),
                                 max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels)),
                                 covered / max(1, len(words))))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
                                              "labels", "score"]).astype(
                {"doc_id": "Int64", "first_word": "Int64", "last_word": "Int64"})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License wording of every document."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
