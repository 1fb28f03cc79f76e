"""License notices against a count of every block, on texts made up for the tests."""

from __future__ import annotations

import random
import re

from sensorlake.llm.licenses import NOTICES, PHRASES, find_templates, label_licenses

DOCS = "doc_id long, text string, n_words string, blocks int"


def every_block(text: str | None, templates: list[str], share: float) -> list[tuple[int, int, float, bool]]:
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, found = split(text), []
    for no, template in enumerate(templates):
        phrase = split(template)
        for start in range(max(1, len(words) - len(phrase) + 1) if words else 0):
            block = words[start : start + len(phrase)]
            part = len(set(block) & set(phrase)) / len(set(phrase))
            if part >= share - 1e-9:
                found.append((no, start, part, block == phrase))
    return sorted(found, key=lambda b: (b[1], b[0]))


def test_all_matching_blocks_are_found(spark):
    rng = random.Random(4)
    letters = "abcdefghij"
    templates = ["a b c d e", "j i h", "a a b a", "c", "d e f g h i j a b c"]
    texts = [" ".join(rng.choice(letters[: rng.randint(2, 10)]) for _ in range(rng.choice((0, 1, 4, 40)))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, None, i) for i, t in enumerate(texts)], DOCS)
    for share in (0.5, 0.8, 1.0):
        found = {r.doc_id: [tuple(b) for b in r.blocks] for r in find_templates(docs, templates, share).collect()}
        assert found == {i: every_block(t, templates, share) for i, t in enumerate(texts)}


def test_labels(spark):
    texts = {
        1: "Released UNDER the MIT-License. Ünder the MIT license. Under the MIT license",
        2: "Licensed under the Apache License, Version 2.0.",
        3: "Licensed under CC BY-NC 4.0. All rights reserved.",
        4: "This work is licensed under the GNU General Public License, version 3.",
        5: "the license of the general public is under review",
        6: None,
        7: "",
        8: "mit license, under the",
        9: "filler " * 50000 + "cc by nc",
        10: "under the mitlicense; apache license version 21",
    }
    docs = spark.createDataFrame([(i, t, None, i) for i, t in texts.items()] + [(3, texts[3], "x", 0)], DOCS)
    rows = label_licenses(docs).collect()
    found = {r.doc_id: r[2:8] for r in rows}
    assert len(rows) == 11
    assert found[1] == (2, 1, 9, "mit", "mit", 1.0)
    assert found[2][:4] == (1, 3, 3, "apache-2") and found[3] == (1, 2, 2, "cc-by-nc", "all-rights-reserved,cc-by-nc", 1.0)
    assert found[4] == (0, None, None, "", "gpl-3", 1.0)
    assert all(found[i] == (0, None, None, "", "", 0.0) for i in (5, 6, 7, 10))
    assert found[8] == (0, None, None, "", "mit", 1.0) and found[9][:3] == (1, 50000, 50000)
    assert label_licenses(docs.limit(0)).count() == 0


def test_templates_name_themselves(spark):
    """Every template is found in its own text, and a changed word is not enough to miss a long one."""
    templates = PHRASES + NOTICES
    docs = spark.createDataFrame([(i, t.replace(" public ", " publick "), None, 0) for i, (_, t) in enumerate(templates)], DOCS)
    for r in label_licenses(docs).collect():
        assert templates[r.doc_id][0] in r.labels.split(",")
