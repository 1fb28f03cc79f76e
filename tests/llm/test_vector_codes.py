"""Codes of vectors against a full search in plain integers, on vectors made up for the tests."""

from __future__ import annotations

from math import floor

import numpy as np
import pytest

from sensorlake.llm.vector_codes import Codebook, encode_vectors

ROWS = "vec_id long, label int, embedding array<float>, grid string, code int, error int"


def searched(vectors: list[list[float]], parts: int, entries: int, rounds: int):
    grid = [[floor(1024 * x) for x in v] for v in vectors]
    width = len(grid[0]) // parts
    cut = lambda v: [v[i * width : (i + 1) * width] for i in range(parts)]
    books = [[cut(v)[p] for v in grid[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min((far(part, e), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            own = {}
            for v in grid:
                own.setdefault(nearest(cut(v)[p], book)[1], []).append(cut(v)[p])
            for i, members in own.items():
                book[i] = [sum(c) // len(members) for c in zip(*members)]
    found = [[nearest(part, book) for part, book in zip(cut(v), books)] for v in grid]
    return [([i for _, i in f], sum(d for d, _ in f)) for f in found], books


@pytest.mark.parametrize(("spread", "entries"), [(0.003, 16), (0.3, 7), (3.0, 500)])
def test_codes_equal_a_full_search(spark, spread, entries):
    """Narrow spreads give many ties and equal entries; the last case has more entries than rows."""
    rng = np.random.default_rng(1)
    vectors = (rng.integers(0, 3, (220, 8)) * 0.5 * (spread > 0.01) + rng.normal(0, spread, (220, 8))).astype("f4").tolist()
    vectors[30] = vectors[2]
    broken = [None, [1.0] * 7 + [None], [float("nan")] * 8, [float("-inf")] * 8, [2.0**17] * 8]
    rows = [(i, None, v, "g", 1, 2) for i, v in enumerate(vectors)] + [(-1 - i, 3, v, "g", 1, 2) for i, v in enumerate(broken)]
    coded, books = encode_vectors(spark.createDataFrame(rows[::-1], ROWS).repartition(5), parts=2, entries=entries, rounds=3)
    codes, expected = searched(vectors, 2, entries, 3)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == dict(enumerate(codes))
    assert [b.tolist() for b in books] == expected


def test_no_vectors(spark):
    coded, books = encode_vectors(spark.createDataFrame([(1, 2, None, "g", 1, 2)], ROWS), carried=("vec_id", "label"))
    assert coded.columns == ["vec_id", "label", "code", "error"] and coded.count() == 0 and books == []


def test_any_earlier_entry_leads_to_the_nearest():
    rng = np.random.default_rng(2)
    parts, entries = rng.integers(-9, 9, (3000, 3)), rng.integers(-9, 9, (40, 3))
    full = ((parts[:, None] - entries) ** 2).sum(2)
    for balls in (np.zeros(3000, "i8"), rng.integers(0, 40, 3000), full.argmin(1)):
        nearest, distance = Codebook(entries).assign(parts, balls)
        assert (nearest == full.argmin(1)).all() and (distance == full.min(1)).all()
