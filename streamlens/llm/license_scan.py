"""License scan by matching licence templates as token automata.

A template is licence wording with two kinds of markup: ``[[ ... ]]`` is an
optional region and ``{n}`` a replaceable region of up to n words.  Each template
compiles into an automaton over words.  A text is accepted where some run of its
words takes the automaton from start to end, so all mandatory wording has to
match exactly, word for word.  Words are ASCII-lower-cased runs of letters and
digits (and anything outside ASCII), so punctuation and case never matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.session import ship_package

# On the UTF-8 bytes of a text; all bytes of characters beyond ASCII belong to words.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MARKUP = re.compile(r"\[\[|\]\]|\{\d+\}|[^\[\]{}]+")

# A licence named in passing.
NAMES = [
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
]
# Notices and full licence texts.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of {12} to deal
        in the {3} without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the {3}, and to permit persons to whom the
        {3} is furnished to do so, subject to the following conditions [[The above copyright notice and this
        permission notice {6} shall be included in all copies or substantial portions of the {3}]]"""),
    ("apache", """Licensed under the Apache License, Version {2} [[the "License"; you may not use
        this file except in compliance with the License]]"""),
    ("gpl", """Licensed under the GNU [[Lesser]] [[Affero]] General Public License
        [[version {2}]]"""),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU [[Lesser]] [[Affero]] General Public License as published by the Free Software Foundation"""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: [[1]] Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer"""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies"""),
    ("cc-by-nc", "Licensed under [[a]] CC BY NC [[{2}]]"),
    ("cc-by-nc", "Creative Commons Attribution NonCommercial [[{2} International]] [[Public]] License"),
]


class TokenAutomaton:
    """States are numbered from 0; a state has word edges, free edges (any word) and empty edges."""

    def __init__(self, template: str):
        self.edges: list[dict[bytes, int]] = [{}]
        self.free: list[int | None] = [None]
        self.empty: list[list[int]] = [[]]
        opened: list[int] = []
        at = 0
        for piece in MARKUP.findall(template):
            if piece == "[[":
                opened.append(at)
            elif piece == "]]":
                self.empty[opened.pop()].append(at)
            elif piece[0] == "{":
                states = [at]
                for _ in range(int(piece[1:-1])):
                    self.free[states[-1]] = self._state()
                    states.append(len(self.edges) - 1)
                at = self._state()
                for s in states:
                    self.empty[s].append(at)
            else:
                for word in WORD.findall(piece.encode().lower()):
                    nxt = self._state()
                    self.edges[at][word] = nxt
                    at = nxt
            # An optional region starts at a state of its own, so that leaving it out cannot re-enter it.
            if piece == "[[" or piece == "]]":
                nxt = self._state()
                self.empty[at].append(nxt)
                if piece == "[[":
                    opened[-1] = at
                at = nxt
        self.final = at
        self.start = self._closed({0})
        self.first_words = {w for s in self.start for w in self.edges[s]}

    def _state(self) -> int:
        self.edges.append({})
        self.free.append(None)
        self.empty.append([])
        return len(self.edges) - 1

    def _closed(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in self.empty[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)

    def match(self, words: list[bytes], begin: int) -> int | None:
        """The end of the longest accepted run of words from ``begin``, or None."""
        states, end = self.start, None
        for i in range(begin, len(words)):
            word, moved = words[i], set()
            for s in states:
                if (nxt := self.edges[s].get(word)) is not None:
                    moved.add(nxt)
                if (nxt := self.free[s]) is not None:
                    moved.add(nxt)
            if not moved:
                break
            states = self._closed(moved)
            if self.final in states:
                end = i + 1
        return end


RESULT = pa.schema([("n_words", pa.int64()), ("matches", pa.list_(pa.struct([
    ("label", pa.string()), ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))])
MATCHES = "array<struct<label:string,kind:string,start:bigint,end:bigint>>"


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *,
                  names: list[tuple[str, str]] = NAMES,
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per input row: doc_id, n_words and ``matches``.

    A match has its template's label, its kind (``name`` or ``notice``) and its
    first word and end (exclusive), counted in words from 0.  Every place where a
    template is accepted gives one match, the longest from there; a place inside
    an accepted notice of the same template gives none.  Null texts are empty,
    null ids and repeated rows stay as they are, other columns are ignored, and
    an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    kind = dict(docs.select(F.col(doc_id)).dtypes)[doc_id]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [(label, k, TokenAutomaton(t)) for k, group in (("name", names), ("notice", notices))
                    for label, t in group]
        by_first: dict[bytes, list[int]] = {}
        for n, (_, _, automaton) in enumerate(automata):
            for w in automaton.first_words:
                by_first.setdefault(w, []).append(n)
        for batch in batches:
            counts, found = [], []
            for value in batch.column(1).cast(pa.binary()):
                words = WORD.findall((value.as_py() or b"").lower())
                hits, done = [], [0] * len(automata)
                for i in [i for i, w in enumerate(words) if w in by_first]:
                    for n in by_first[words[i]]:
                        label, k, automaton = automata[n]
                        if i >= done[n] and (end := automaton.match(words, i)):
                            hits.append({"label": label, "kind": k, "start": i, "end": end})
                            done[n] = end if k == "notice" else 0
                counts.append(len(words))
                found.append(hits)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, RESULT.field("matches").type)],
                names=["doc_id", "n_words", "matches"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        scan, f"doc_id {kind}, n_words bigint, matches {MATCHES}")


def label_documents(scanned: DataFrame) -> DataFrame:
    """Labels and places per document: what is named, what is granted, and a score.

    The score is 1 with an accepted notice or licence text, 0.5 where a licence
    is only named and 0 otherwise.
    """
    named = F.filter("matches", lambda m: m["kind"] == "name")

    def joined(matches) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    places = F.transform(named, lambda m: m["start"])
    return scanned.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(named).alias("base_labels"), joined(F.col("matches")).alias("labels"),
        F.when(F.exists("matches", lambda m: m["kind"] == "notice"), 1.0)
        .when(F.size("matches") > 0, 0.5).otherwise(0.0).alias("score"))


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every stored document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return label_documents(scan_licenses(docs))
