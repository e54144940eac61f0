"""Finding licence notices by their rarest words and where these stand to each other.

The words of all notices are indexed with their places. Of these words, those
that a text has and the corpus holds least often are looked up: where two of
them stand as far apart as in a notice, the whole notice is compared there,
and its key phrase must stand word for word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.tokens import text_bytes
from barflow.sources.tables import read_table

#: Phrases that name a licence wherever they stand.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Common licence notices: label, wording, and the phrase that must be there.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction",
     "permission is hereby granted free of charge to any person obtaining a copy"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
               "with the License", "apache license version 2 0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation", "gnu general public license"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation",
     "lesser general public license"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted", "for any purpose with or without fee is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     "mozilla public license"),
    ("unlicense", "This is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related rights under CC0 1.0",
     "waived all copyright and related"),
    ("cc-by", "Licensed under CC BY 4.0", "cc by 4 0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa 4 0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc 4 0"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0", "cc by nd 4 0"),
)

#: Rarest words of a text by which each notice is looked for.
ANCHORS = 6
#: Words that may be missing or added between two anchors.
SLACK = 2

# Folds A-Z and turns every ASCII character but letters and digits into a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def license_words(text: bytes) -> list[bytes]:
    """Words of ASCII letters, digits and other characters beyond ASCII, in lower case."""
    return text.translate(_FOLD).split()


class Notice(NamedTuple):
    label: str
    words: list[bytes]
    key: list[bytes]
    places: dict[bytes, list[int]]


def _places(words: list[bytes], phrase: list[bytes], start: int = 0, stop: int | None = None) -> list[int]:
    """Where the phrase's words stand one after the other."""
    found, stop = [], len(words) if stop is None else stop
    try:
        while True:
            start = words.index(phrase[0], start, stop)
            if words[start:start + len(phrase)] == phrase:
                found.append(start)
            start += 1
    except ValueError:
        return found


def word_frequencies(docs: DataFrame) -> dict[bytes, int]:
    """In how many documents each word of the notices stands; a short list, as the notices are given."""
    vocabulary = frozenset(w for _, text, _ in NOTICES for w in license_words(text.encode()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = defaultdict(int)
        for batch in batches:
            for text in text_bytes(batch.column("text")):
                for word in vocabulary.intersection(license_words(text)):
                    counts[word] += 1
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.binary()),
                                          "docs": pa.array(counts.values(), pa.int64())})

    rows = (docs.select("text").mapInArrow(count, "word binary, docs long")
            .groupBy("word").agg(F.sum("docs").alias("docs")).collect())
    return {bytes(row["word"]): row["docs"] for row in rows}


def notice_index() -> list[Notice]:
    """The notices with the places of all their words."""
    out = []
    for label, text, key in NOTICES:
        words, places = license_words(text.encode()), defaultdict(list)
        for place, word in enumerate(words):
            places[word].append(place)
        out.append(Notice(label, words, key.encode().split(), dict(places)))
    return out


def find_notices(words: list[bytes], notices: list[Notice], frequencies: dict[bytes, int]) -> dict[str, float]:
    """Labels of the notices in a text, each with the share of its words found in place."""
    present, found = set(words), {}
    for label, wording, key, places in notices:
        # Without all words of its key phrase a notice can't be there.
        if not present.issuperset(key):
            continue
        rarest = sorted(places.keys() & present, key=lambda word: (frequencies.get(word, 0), word))[:ANCHORS]
        anchors = {word: places[word] for word in rarest}
        starts = sorted((at - place, place) for at, word in enumerate(words) if word in anchors for place in anchors[word])
        for (start, place), (other, another) in pairwise(starts):
            if found.get(label) == 1:
                break
            # Two rare words must agree on where the notice would start.
            if other - start > SLACK or another == place:
                continue
            first, last = max(0, start - SLACK), start + len(wording) + 2 * SLACK
            if _places(words, key, first, min(last, len(words))):
                near = words[first:last]
                share = sum(w in near[max(0, j - SLACK):j + 2 * SLACK + 1] for j, w in enumerate(wording)) / len(wording)
                found[label] = max(share, found.get(label, 0.0))
    return found


def scan_licenses(docs: DataFrame, frequencies: dict[bytes, int]) -> DataFrame:
    """Licence names and notices in each text, one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    or empty text has no words and no labels. ``n_base``, ``first_word`` and
    ``last_word`` tell where the licence names of ``NAMES`` stand;
    ``labels`` adds what the notices show. ``score`` is 1 where a name
    stands, else the best notice's share of words found in place.
    """
    notices = notice_index()
    names = [(phrase.encode().split(), label) for phrase, label in NAMES.items()]
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()),
                        ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()),
                        ("labels", pa.string()), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text"))):
                words = license_words(text)
                at, base = [], set()
                if b"license" in words:
                    for phrase, label in names:
                        if places := _places(words, phrase):
                            at += places
                            base.add(label)
                found = find_notices(words, notices, frequencies)
                rows.append((doc_id, len(words), len(at), min(at, default=None), max(at, default=None),
                             ",".join(sorted(base)), ",".join(sorted(base | found.keys())),
                             1.0 if base else max(found.values(), default=0.0)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                                 schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")


def license_scan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scans all documents for licences."""
    docs = read_table(spark, tables_dir, "documents")
    return scan_licenses(docs, word_frequencies(docs))
