"""License notices in texts, by an exact set-similarity join with templates.

A template's blocks in a text are all runs of as many words as it has. A block matches if
it holds a given share of the template's distinct words, in any order. Words of templates
are ordered by how many documents hold them, and three filters leave few blocks to count:

* prefix: a matching block holds one of the template's rarest words, for all others
  together are too few;
* length: a text with fewer words than must be shared has no matching block;
* position: where the rarest word shared has some place in the order, only words from
  there on can be shared, and enough of them must stand around it.

Templates are few, so every task has them all and documents are neither moved nor split.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that name a license outright.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
#: Further notices, of which texts may hold a variant.
NOTICES = (
    ("all-rights-reserved", "all rights reserved"),
    ("apache-2", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("gpl", "free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl-3", "gnu general public license version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2", "subject to the terms of the mozilla public license"),
)
#: Least share of a template's distinct words in a matching block.
SHARE = 0.8
#: Lower-cases A-Z and turns all other ASCII characters but digits and a-z into spaces.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
SCHEMA = "doc_id long, n_words long, blocks array<struct<template: int, start: long, share: double, verbatim: boolean>>"


def plain_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, in lower case; none for null."""
    return (text or "").encode("utf-8", "replace").translate(FOLDED).split()


class Templates:
    """An index of templates by their rarest words."""

    def __init__(self, texts: list[str], frequencies: dict[bytes, int], share: float):
        self.phrases = [plain_words(t) for t in texts]
        self.needed: list[int] = []
        #: For each of the rarest words: template, and the template's words from that one on.
        self.index: dict[bytes, list[tuple[int, frozenset[bytes]]]] = {}
        for no, phrase in enumerate(self.phrases):
            ordered = sorted(set(phrase), key=lambda w: (frequencies.get(w, 0), w))
            # Rounded first, so that a product like 0.8 * 5 does not come out above 4.
            self.needed.append(max(1, ceil(round(share * len(ordered), 9))))
            for place in range(len(ordered) - self.needed[no] + 1):
                self.index.setdefault(ordered[place], []).append((no, frozenset(ordered[place:])))

    def matches(self, words: list[bytes]) -> dict[tuple[int, int], float]:
        """The share of each matching block, by start and template."""
        found: dict[tuple[int, int], float] = {}
        index, n = self.index, len(words)
        for at in [i for i, w in enumerate(words) if w in index]:
            for no, rest in index[words[at]]:
                needed, size = self.needed[no], len(self.phrases[no])
                if n < needed or len(rest.intersection(words[max(0, at - size + 1) : at + size])) < needed:
                    continue
                whole = set(self.phrases[no])
                for start in range(max(0, at - size + 1), min(at, max(0, n - size)) + 1):
                    shared = len(whole.intersection(words[start : start + size]))
                    if shared >= needed:
                        found[start, no] = shared / len(whole)
        return found


def document_frequencies(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """How many texts hold each of these words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.text:
                found.update(words.intersection(plain_words(text)))
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    counts = docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counts.collect()}


def find_templates(docs: DataFrame, texts: list[str], share: float = SHARE) -> DataFrame:
    """doc_id, n_words and blocks: every block of every text that matches one of the templates `texts`.

    A block has its template's number, the number of its first word, the share of the
    template's words that it holds, and whether it is the template word for word. Blocks
    come by start, then template. Null texts have no words; repeated rows are each searched.
    """
    templates = Templates(texts, document_frequencies(docs, {w for t in texts for w in plain_words(t)}), share)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, blocks = [], []
            for text in batch.text:
                words = plain_words(text)
                sizes.append(len(words))
                blocks.append([
                    {"template": no, "start": start, "share": part, "verbatim": words[start : start + len(templates.phrases[no])] == templates.phrases[no]}
                    for (start, no), part in sorted(templates.matches(words).items())
                ])
            yield pd.DataFrame({"doc_id": batch.doc_id, "n_words": sizes, "blocks": blocks})

    return docs.select("doc_id", "text").mapInPandas(search, SCHEMA)


def label_licenses(docs: DataFrame) -> DataFrame:
    """Licenses that each document names: phrases word for word, and variants of notices.

    n_base counts the places of the phrases; first_word and last_word are the smallest and
    largest number of their first words, null if there are none. `labels` adds to
    `base_labels` those of all matching blocks; score is the largest share of a block, or 0.
    """
    templates = PHRASES + NOTICES
    label = F.array(*[F.lit(name) for name, _ in templates])
    places = F.filter("blocks", lambda b: b.verbatim & (b.template < len(PHRASES)))
    names = lambda blocks: F.array_join(F.array_sort(F.array_distinct(F.transform(blocks, lambda b: F.get(label, b.template)))), ",")
    starts = F.transform(places, lambda b: b.start)
    return find_templates(docs, [text for _, text in templates]).select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        names(places).alias("base_labels"),
        names(F.col("blocks")).alias("labels"),
        F.coalesce(F.array_max(F.transform("blocks", lambda b: b.share)), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses that all documents name."""
    return label_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
