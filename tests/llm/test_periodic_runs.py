"""Runs of repeated words against a search of every period, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from sensorlake.llm.periodic_runs import find_runs, runs_of, summarised_runs


def every_run(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(6, 4 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def made_text(rng: random.Random) -> list[str]:
    letters = "ab" if rng.random() < 0.5 else "abcdefgh"
    words = []
    while len(words) < rng.choice((0, 5, 30, 200)):
        part = [rng.choice(letters) for _ in range(rng.randint(1, 14))]
        words += (part * 9)[: rng.randint(1, 6 * len(part))]
    return words


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(8)
    texts = [made_text(rng) for _ in range(1500)] + [["x"] * n for n in range(9)] + [["x", "y"] * 4000]
    assert runs_of([[w.encode() for w in t] for t in texts]) == [every_run(t) for t in texts[:-1]] + [[(0, 8000, 2)]]


def test_documents(spark):
    texts = ["é é  " * 2 + "a b  a\nb a b a b a", None, "", " \t", "w " * 7, "w " * 7, "one two", "v w x " * 30000]
    rows = [(i, t, "extra", -1) for i, t in enumerate(texts)] + [(4, texts[4], "extra", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, period int")
    found = {r.doc_id: r for r in find_runs(docs).collect()}
    assert [tuple(r) for r in found[0].runs] == [(4, 9, 2)] and found[0].collapsed == "é é  é é  a b"
    assert [tuple(r) for r in found[7].runs] == [(0, 90000, 3)] and found[7].collapsed == "v w x"
    assert all(not found[i].runs and found[i].collapsed == "" for i in (1, 2, 3)) and found[6].collapsed == "one two"
    digests = summarised_runs(docs).collect()
    assert sum(r.doc_id == 4 for r in digests) == 2
    top = {r.doc_id: r for r in digests}
    assert top[4][:6] == (4, 1, 0, 7, 1, 7000) and top[1][:6] == (1, 0, None, None, None, None)
    assert top[4].runs_sha256 == hashlib.sha256(b"0,7,1\n").hexdigest() and top[1].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert top[0].exponent_milli == 4500 and top[4].collapsed_sha256 == hashlib.sha256(b"w").hexdigest()
    assert summarised_runs(docs.limit(0)).count() == 0


def test_leading_run(spark):
    """Of runs that hold equally many periods, the first leads."""
    text = "a b c d " * 5 + "x " + "p q " * 5 + "y " + "r " * 4
    row = summarised_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 20, 4, 5000)


@pytest.mark.parametrize("size", [1, 1 << 30])
def test_texts_may_be_worked_on_alone_or_together(spark, monkeypatch, size):
    monkeypatch.setattr("sensorlake.llm.periodic_runs.CHARACTERS", size)
    rng = random.Random(2)
    texts = [made_text(rng) for _ in range(60)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: [tuple(x) for x in r.runs] for r in find_runs(docs).collect()} == {i: every_run(t) for i, t in enumerate(texts)}
