"""Licence notices in texts, found by rare words that stand in the right places.

Licence phrases are matched word by word.  Longer notices are found through an index of
their rarest words, by how few documents of the corpus have them: hits that agree on where
the notice would start name a candidate, which counts if its key phrase is there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tokens import NOT_ALPHANUMERIC, hash_of, text_slices, word_hashes

#: Phrases that name a licence family wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label, notice and key phrase of common licences, in lower-case words.
NOTICES = [
    ("agpl-3.0", "licensed under the gnu affero general public license version 3", "gnu affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("cc-by-4.0", "this work is licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-nc-4.0", "this work is licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-sa-4.0", "this work is licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("cc0-1.0", "released under the creative commons cc0 1 0 universal public domain dedication", "cc0 1 0"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "distribute this software for any purpose"),
    ("lgpl-2.1", "licensed under the gnu lesser general public license version 2 1", "gnu lesser general public license version 2 1"),
    ("lgpl-3.0", "licensed under the gnu lesser general public license version 3", "gnu lesser general public license version 3"),
    ("mit", "released under the mit license", "the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]

#: Label, name and version of the licences that share the Free Software Foundation's file header.
_HEADER_LICENCES = [
    ("agpl-3.0", "affero general public license", "3"),
    ("gpl-1.0", "general public license", "1"),
    ("gpl-2.0", "general public license", "2"),
    ("gpl-3.0", "general public license", "3"),
    ("lgpl-2.0", "library general public license", "2"),
    ("lgpl-2.0", "lesser general public license", "2"),
    ("lgpl-2.1", "lesser general public license", "2 1"),
    ("lgpl-3.0", "lesser general public license", "3"),
]
for _label, _name, _version in _HEADER_LICENCES:
    for _rest in ("of the license", "or at your option"):
        _key = f"gnu {_name} as published by the free software foundation either version {_version} {_rest}"
        NOTICES.append((_label, f"free software you can redistribute it and or modify it under the terms of the {_key}", _key))

#: How the licence texts themselves begin.
NOTICES += [
    ("agpl-3.0", "gnu affero general public license version 3 19 november 2007", "version 3 19 november 2007"),
    ("apache-2.0", "apache license version 2 0 january 2004", "apache license version 2 0 january 2004"),
    ("cc0-1.0", "creative commons legal code cc0 1 0 universal", "cc0 1 0 universal"),
    ("gpl-1.0", "gnu general public license version 1 february 1989", "general public license version 1 february 1989"),
    ("gpl-2.0", "gnu general public license version 2 june 1991", "gnu general public license version 2 june 1991"),
    ("gpl-3.0", "gnu general public license version 3 29 june 2007", "gnu general public license version 3 29 june 2007"),
    ("lgpl-2.0", "gnu library general public license version 2 june 1991", "library general public license version 2 june 1991"),
    ("lgpl-2.1", "gnu lesser general public license version 2 1 february 1999", "lesser general public license version 2 1 february 1999"),
    ("lgpl-3.0", "gnu lesser general public license version 3 29 june 2007", "lesser general public license version 3 29 june 2007"),
    ("mpl-2.0", "mozilla public license version 2 0 1 definitions", "mozilla public license version 2 0"),
]

#: Index words per notice, and how many of them must agree on its place.
RARE_WORDS = 4
AGREEING = 2

_VOCABULARY = sorted({word for _, notice, _ in NOTICES for word in notice.split()})
_FILTER_BITS = 16


def _hashes(text: str) -> np.ndarray:
    return np.array([hash_of(word) for word in text.split()], dtype=np.uint64)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = np.array([hash_of(word) for word in _VOCABULARY], dtype=np.uint64)
    order = np.argsort(known)
    totals = np.zeros(len(known) + 1, dtype=np.int64)
    for batch in batches:
        for texts in text_slices(batch.column(0)):
            words = word_hashes(texts, NOT_ALPHANUMERIC)
            places = np.minimum(np.searchsorted(known[order], words.hashes), len(known) - 1)
            hit = known[order][places] == words.hashes
            pairs = np.unique(words.docs[hit] * len(known) + order[places[hit]])
            totals[:-1] += np.bincount(pairs % len(known), minlength=len(known))
            totals[-1] += len(texts.bounds) - 1
    yield pa.RecordBatch.from_arrays([pa.array([*_VOCABULARY, ""]), pa.array(totals)], names=["word", "n"])


def word_rarity(docs: DataFrame, text_column: str = "text") -> dict[str, float]:
    """Inverse document frequency of every word of the notices, over all rows.

    Tasks count; the driver receives one number per word of NOTICES.
    """
    counted = docs.select(text_column).mapInArrow(_document_counts, "word string, n long")
    counts = {row["word"]: row["n"] for row in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = counts.pop("", 0)
    return {word: float(np.log((total + 1) / (counts.get(word, 0) + 1))) for word in _VOCABULARY}


class NoticeIndex:
    """Postings of the rarest words of each notice: word to (notice, place in it)."""

    def __init__(self, rarity: dict[str, float]):
        self.phrases = [(_hashes(phrase), label) for phrase, label in sorted(PHRASES.items())]
        self.notices = [(label, _hashes(notice), _hashes(key)) for label, notice, key in NOTICES]
        self.postings: dict[int, list[tuple[int, int]]] = {}
        for number, (_, notice, _) in enumerate(NOTICES):
            words = notice.split()
            rarest = sorted(range(len(words)), key=lambda i: (-rarity[words[i]], i))[:RARE_WORDS]
            for place in rarest:
                self.postings.setdefault(hash_of(words[place]), []).append((number, place))
        indexed = np.array([*self.postings, *(p[0] for p, _ in self.phrases)], dtype=np.uint64)
        self.present = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.present[indexed >> np.uint64(64 - _FILTER_BITS)] = True

    def labels(self, words: np.ndarray, likely: np.ndarray) -> tuple[list[int], set[str], set[str], float]:
        """Phrase places, their labels, labels of notices, and the best notice's share of words in place."""
        places, base = [], set()
        for phrase, label in self.phrases:
            for i in likely[words[likely] == phrase[0]]:
                if np.array_equal(words[i:i + len(phrase)], phrase):
                    places.append(int(i))
                    base.add(label)
        agreed: Counter = Counter()
        for i in likely:
            for number, place in self.postings.get(int(words[i]), ()):
                agreed[number, int(i) - place] += 1
        found, best = set(), 0.0
        for (number, start), n in agreed.items():
            label, notice, key = self.notices[number]
            if n < AGREEING:
                continue
            around = words[max(0, start):start + len(notice) + 1]
            if not any(np.array_equal(around[i:i + len(key)], key) for i in np.flatnonzero(around == key[0])):
                continue
            inside = words[max(0, start):max(0, start + len(notice))]
            same = float((inside == notice[max(0, -start):max(0, -start) + len(inside)]).sum() / len(notice))
            found.add(label)
            best = max(best, same)
        return places, base, found, best


def licences_of(index: NoticeIndex, text: Column) -> Column:
    """Struct of what a text says about its licence.

    `n_words`; `phrases`, the word numbers at which a phrase of PHRASES starts, ascending;
    `families`, the labels of those phrases; `notices`, the labels of recognised notices; and
    `score`, the largest share of a notice's words found in place (1 where only a phrase is).
    A null text is an empty one and gives empty lists and a score of 0.
    """
    @F.arrow_udf("n_words long, phrases array<long>, families array<string>, notices array<string>, score double")
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for part in text_slices(texts):
            words = word_hashes(part, NOT_ALPHANUMERIC)
            likely = np.flatnonzero(index.present[words.hashes >> np.uint64(64 - _FILTER_BITS)])
            n = len(part.bounds)
            bounds, hits = np.searchsorted(words.docs, np.arange(n)), np.searchsorted(words.docs[likely], np.arange(n))
            for a, b, c, d in zip(bounds[:-1], bounds[1:], hits[:-1], hits[1:]):
                places, base, found, best = index.labels(words.hashes[a:b], likely[c:d] - a) if d > c else ([], set(), set(), 0.0)
                rows.append((int(b - a), sorted(places), sorted(base), sorted(found), best or float(bool(base))))
        n_words, places, families, notices, scores = zip(*rows) if rows else ((),) * 5
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(places, pa.list_(pa.int64())), pa.array(families, pa.list_(pa.string())),
             pa.array(notices, pa.list_(pa.string())), pa.array(scores, pa.float64())],
            names=["n_words", "phrases", "families", "notices", "score"])

    return scan(text)


def scan_licences(docs: DataFrame, text_column: str = "text", result_column: str = "licence") -> DataFrame:
    """`docs` with the struct of `licences_of` as one more column, replacing one of that name."""
    index = NoticeIndex(word_rarity(docs, text_column))
    return docs.withColumn(result_column, licences_of(index, F.col(text_column)))
