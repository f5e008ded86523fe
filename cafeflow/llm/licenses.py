"""Licence statements in texts, found through a positional index of rare words.

Every notice is filed under its rarest words, as counted over the whole corpus,
with their place in the notice. A text looks up only those words; each hit says
where the notice would have to begin, and only where enough hits agree are its
key phrases compared. Texts without such a word are left after one look.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cafeflow.llm.common import as_batch, text_slices

# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
# Bytes of a text that are split into words at a time.
CHUNK = 4 << 20
RARE_WORDS = 6
# How far apart the beginnings may lie that the words of one notice point to.
SLACK = 3
# Score of a text that names a licence without granting it in the words of a notice.
NAMED = 0.5

# Names of licences, which count wherever they stand.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Label, notice, and the phrase that must stand in it word for word.
NOTICES = [
    ("mit", "released under the MIT license", "under the mit license"),
    ("mit", "licensed under the MIT license", "under the mit license"),
    ("mit", "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
     "to any person obtaining a copy of this software"),
    ("apache", "licensed under the Apache License, Version 2.0", "apache license version 2"),
    ("gpl", "licensed under the GNU General Public License, version 3", "gnu general public license"),
    ("gpl", "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
     "gnu general public license as published by"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", "lesser general public license"),
    ("mpl", "this source code form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
     "redistribution and use in source and binary forms"),
    ("isc", "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
     "for any purpose with or without fee is hereby granted"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("cc-by", "licensed under CC BY 4.0", "cc by 4"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0", "cc by sa 4"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0", "cc by nc 4"),
]


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORDS).split()


def stands_at(words: list[bytes], phrase: list[bytes], start: int) -> bool:
    return start >= 0 and words[start:start + len(phrase)] == phrase


def _windows(text: bytes, overlap: int):
    """Words of a text in stretches: number of the first word, words, and how many of them the next stretch does not repeat."""
    base, held, at = 0, [], 0
    while True:
        end = at + CHUNK
        while end < len(text) and WORDS[text[end]] != 32:
            end += 1
        words = held + words_of(text[at:end])
        own = len(words) if end >= len(text) else max(0, len(words) - overlap)
        yield base, words, own
        if end >= len(text):
            return
        base, held, at = base + own, words[own:], end


@dataclass
class Index:
    """Rare words with the names and notices they occur in, and their place in each."""
    names: dict[bytes, list[tuple[int, list[bytes], str]]]
    notices: dict[bytes, list[tuple[int, int]]]
    texts: list[tuple[str, list[bytes], list[bytes], int]]  # label, words, key phrase, hits needed

    @property
    def overlap(self) -> int:
        return 2 * max(len(words) for _, words, _, _ in self.texts)

    def find(self, text: bytes) -> tuple[int, list[tuple[int, str]], dict[str, float]]:
        """Number of words, places of licence names, and by label the greatest share of a notice's words found."""
        rare, places, shares, count = self.names.keys() | self.notices.keys(), [], {}, 0
        for base, words, own in _windows(text, self.overlap):
            count = base + len(words)
            if rare.isdisjoint(words):
                continue
            begins: dict[int, list[tuple[int, int]]] = {}
            for i, word in enumerate(words):
                if word in rare:
                    for offset, phrase, label in self.names.get(word, ()):
                        if i - offset < own and stands_at(words, phrase, i - offset):
                            places.append((base + i - offset, label))
                    for notice, offset in self.notices.get(word, ()):
                        begins.setdefault(notice, []).append((i - offset, offset))
            for notice, hits in begins.items():
                label, _, key, needed = self.texts[notice]
                for start in self._agreed(sorted(hits), needed):
                    share = self._share(words, notice, start)
                    if share and share > shares.get(label, 0):
                        shares[label] = share
        return count, places, shares

    @staticmethod
    def _agreed(hits: list[tuple[int, int]], needed: int):
        """Beginnings that enough different words of a notice point to."""
        first = 0
        for last, (start, _) in enumerate(hits):
            while hits[first][0] < start - SLACK:
                first += 1
            if len({offset for _, offset in hits[first:last + 1]}) >= needed:
                yield hits[first][0]

    def _share(self, words: list[bytes], notice: int, start: int) -> float:
        """Share of the notice's words that stand around ``start``; 0 without its key phrase."""
        _, wanted, key, _ = self.texts[notice]
        near = words[max(0, start - SLACK):max(0, start) + len(wanted) + 2 * SLACK]
        if not any(stands_at(near, key, i) for i, word in enumerate(near) if word == key[0]):
            return 0.0
        return (Counter(wanted) & Counter(near)).total() / len(wanted)


def build_index(docs: DataFrame, names: dict[str, str] = NAMES, notices: list[tuple[str, str, str]] = NOTICES) -> Index:
    """Index of licence names and notices under the words that fewest rows of ``docs`` hold."""
    phrases = [(words_of(text.encode()), label) for text, label in names.items()]
    texts = [(label, words_of(text.encode()), words_of(key.encode())) for label, text, key in notices]
    vocabulary = frozenset(w for words in [*(p for p, _ in phrases), *(t for _, t, _ in texts)] for w in words)
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def count(batches):
        total: Counter = Counter()
        for batch in text_slices(batches):
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                if text:
                    total.update(frozenset().union(*(vocabulary.intersection(words) for _, words, _ in _windows(text, 0))))
        yield as_batch(schema, list(total), list(total.values()))

    # At most one row for each word of the notices.
    held = dict(map(tuple, docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n")).collect()))
    held = {bytes(word): n for word, n in held.items()}

    def rarest(words: list[bytes], n: int) -> list[int]:
        """Places of the ``n`` words of highest inverse document frequency."""
        return sorted(range(len(words)), key=lambda i: (math.log1p(held.get(words[i], 0)), i))[:n]

    named: dict[bytes, list] = {}
    for phrase, label in phrases:
        at = rarest(phrase, 1)[0]
        named.setdefault(phrase[at], []).append((at, phrase, label))
    filed: dict[bytes, list] = {}
    for number, (_, words, _) in enumerate(texts):
        for at in rarest(words, RARE_WORDS):
            filed.setdefault(words[at], []).append((number, at))
    return Index(named, filed, [(label, words, key, max(2, min(len(words), RARE_WORDS) // 2)) for label, words, key in texts])


def scan(docs: DataFrame, index: Index) -> DataFrame:
    """Licences of every row of ``docs``, found in its whole ``text``.

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.
    Returns ``doc_id``, ``n_words``, ``n_base`` (places of licence names),
    ``first_word`` and ``last_word`` (where the first and the last of them begin,
    from 0; else null), ``base_labels`` (of the names), ``labels`` (of notices as
    well; both sorted and joined by commas) and ``score``: the greatest share of
    a notice's words that stands together, NAMED if a licence is only named, 0
    without any. Null texts are empty. An empty table gives no rows; repeated
    rows are scanned each, further columns ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])

    def run(batches):
        for batch in text_slices(batches):
            rows = []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                count, places, shares = index.find(text or b"")
                base = {label for _, label in places}
                starts = [start for start, _ in places]
                rows.append((count, len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                             ",".join(sorted(base | shares.keys())), max([*shares.values(), NAMED * bool(base)])))
            yield as_batch(schema, batch.column("doc_id"), *map(list, zip(*rows)))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
