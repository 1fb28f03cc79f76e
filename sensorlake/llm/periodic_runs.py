"""Runs of words that repeat themselves, found through a dictionary of basic factors.

A run is a stretch of words that equal the words one period later, four periods long or
more. The dictionary numbers the factors of 1, 2, 4, 8... words of each text, equal ones
alike. In a run some factor of at least half a period occurs once in every period, so its
occurrences form an arithmetic progression whose step, at most twice the factor's length,
is the period. Each step so found is proposed, extended to the stretches of the text that
keep it, and counted once where shorter periods give the same stretch.

A factor can only be repeated if both its halves are, so the dictionary of ordinary text
is soon empty. Many texts are worked on at a time, as one array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.hashing import words_of

#: A run has this many words and this many periods at least.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Texts are worked on together until they have so many characters.
CHARACTERS = 1 << 22
SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def proposed_periods(names: np.ndarray) -> pd.DataFrame:
    """at and period of every progression of three equal factors; `names` has one number for each word of each text."""
    found = []
    at, size = np.arange(len(names)), 1
    while len(at):
        order = np.argsort(names, kind="stable")
        at, names = at[order], names[order]
        same = names[1:] == names[:-1]
        steps = np.diff(at) * same
        steady = (steps[1:] == steps[:-1]) & (steps[1:] <= 2 * size) & (steps[1:] > (size if size > 1 else 0))
        found.append(pd.DataFrame({"at": at[:-2][steady], "period": steps[1:][steady]}))
        repeated = np.concatenate(([False], same)) | np.concatenate((same, [False]))
        number = np.cumsum(np.concatenate(([1], ~same)))
        factors = np.zeros(at.max() + size + 1, "i8")
        factors[at[repeated]] = number[repeated]
        at = np.flatnonzero((factors[:-size] > 0) & (factors[size:] > 0))
        names = factors[at] * (len(number) + 1) + factors[at + size]
        size *= 2
    return pd.concat(found) if found else pd.DataFrame({"at": [], "period": []}, "i8")


def stretches(words: np.ndarray, periods: list[int]) -> list[tuple[int, int, int]]:
    """start, length and smallest period of the runs in one text that have one of these periods, in order."""
    found: dict[tuple[int, int], int] = {}
    for period in sorted(periods):
        kept = np.concatenate(([False], words[:-period] == words[period:], [False]))
        edges = np.flatnonzero(kept[1:] != kept[:-1])
        for start, end in edges.reshape(-1, 2):
            length = end - start + period
            if length >= max(LEAST_WORDS, LEAST_PERIODS * period):
                found.setdefault((int(start), int(length)), period)
    return sorted((start, length, period) for (start, length), period in found.items())


def runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given its words."""
    ends = np.cumsum([len(t) for t in texts])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not len(texts) or not ends[-1]:
        return runs
    words, distinct = pd.factorize(np.array([w for t in texts for w in t], object))
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    proposed = proposed_periods(text * len(distinct) + words)
    proposed["text"] = text[proposed["at"]]
    for i, periods in proposed.drop_duplicates(["text", "period"]).groupby("text").period:
        runs[i] = stretches(words[ends[i] - len(texts[i]) : ends[i]], periods.tolist())
    return runs


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, without those that repeat an earlier period of a run."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join([w for w, k in zip(words, kept) if k] if runs else words).decode()


def find_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, runs and collapsed of every row of `docs` (doc_id, text).

    Words are what stands between ASCII white space, numbered from 0. Runs come by start,
    then period, each with its smallest period and as long as it goes. `collapsed` keeps the
    first period of each. A null text has no words; repeated rows are each returned.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            before = batch.text.str.len().fillna(0).cumsum() // CHARACTERS
            for _, part in batch.groupby(before.to_numpy()):
                texts = [words_of(t) for t in part.text]
                runs = runs_of(texts)
                yield pd.DataFrame({
                    "doc_id": part.doc_id,
                    "n_words": [len(t) for t in texts],
                    "runs": [[{"start": s, "length": n, "period": p} for s, n, p in r] for r in runs],
                    "collapsed": [collapsed(t, r) for t, r in zip(texts, runs)],
                })

    return docs.select("doc_id", "text").mapInPandas(find, SCHEMA)


def summarised_runs(docs: DataFrame) -> DataFrame:
    """One row for each document: how many runs it has, the one with most periods, and digests of all.

    The leading run is the one with the greatest quotient of length and period, then the
    smallest start, then the smallest period; a document without runs has nulls there.
    """
    ranked = F.transform("runs", lambda r: F.struct((r.length / r.period).alias("periods"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    top = F.col("top")
    return find_runs(docs).withColumn("top", F.array_max(ranked)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-top.start).alias("start"),
        top.length.alias("length"),
        (-top.period).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )
