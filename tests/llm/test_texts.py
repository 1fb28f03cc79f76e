"""Operators on texts against brute force, on small documents made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sensorlake.llm import fingerprints, language, mixing, near_duplicates, packing, repeated_passages, token_files, toxicity
from sensorlake.llm.sampling import held_out, labelled_sample
from sensorlake.llm.tokens import WordEncoder, vocabulary_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Copies, near copies, shared passages, a text that repeats itself, a very long one, and empty ones."""
    rng = random.Random(3)
    shared, base = words(rng, 45), words(rng, 300)
    near = [base[:i] + ["x"] + base[i + 1 :] for i in (20, 150, 280)]
    found = [base, base, *near, words(rng, 30) + shared, shared[:30] + words(rng, 9), shared * 3, ["a"] * 70, words(rng, 20000), words(rng, 19), ["one"]]
    return [" ".join(x) for x in found] + [" ".join(shared).replace(" ", "\n\t"), "", " \n ", None, None, " "]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(7 * i, t, None, None if i % 3 else f"s{i % 2}", 0) for i, t in enumerate(texts)], DOCS).withColumn("source_no", F.lit("extra"))


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_passages(docs, texts, nothing):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        found = (text or "").encode().split()
        gone = [False] * len(found)
        for a in range(len(found) - 19):
            window = tuple(found[a : a + 20])
            if window in seen:
                gone[a : a + 20] = [True] * 20
            seen.add(window)
        expected[7 * i] = (len(found), sum(gone), b" ".join(w for w, g in zip(found, gone) if not g).decode())
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_passages.without_repeats(docs).collect()} == expected
    assert repeated_passages.without_repeats(nothing).count() == 0


def test_texts_of_a_batch_are_cleaned_a_few_at_a_time():
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1000)), "text": ["made up"] * 1000, "passages": [None] * 1000})
    sizes = []

    def clean(parts):
        for part in parts:
            sizes.append(len(part))
            yield from repeated_passages.remove(True)(iter([part]))

    columns = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string()}
    found = repeated_passages.few_at_a_time(clean, **columns)(iter([batch]))
    assert next(found).num_rows == sizes[0] == repeated_passages.TEXTS_AT_ONCE and len(sizes) == 1
    assert sum(part.num_rows for part in found) == 1000 - sizes[0]


def test_near_duplicates(docs, texts, nothing):
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().encode().split()) else set() for t in texts]
    alike = lambda a, b: bool(a) and len(a & b) >= 0.8 * len(a | b)
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if i == j or alike(sets[i], sets[j])) for i in range(len(texts))]
    links = [len({frozenset(s) for s in sets if s != sets[i] and alike(sets[i], s)}) for i in range(len(texts))]
    assert {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()} == {7 * i: (7 * group[i], links[i]) for i in range(len(texts))}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_large_clusters_are_compared_in_tiles(spark, monkeypatch):
    rng = random.Random(5)
    base = words(rng, 200)
    rows = [(i, " ".join(base[:i] + ["y"] + base[i + 1 :])) for i in range(60)]
    monkeypatch.setattr(near_duplicates, "TILE", 16)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 59)}


def test_only_texts_that_may_be_in_clusters_are_joined_to_them(spark):
    rows = spark.range(-5000, 5000)
    ids = rows.where("id % 50 = 0")
    left = {r.id for r in near_duplicates.likely_among(rows, ids).collect()}
    assert left >= set(range(-5000, 5000, 50))
    assert len(left) < 2000
    assert near_duplicates.likely_among(rows, ids.where("false")).count() == 0


def test_tokens_and_their_files(spark, docs, texts, nothing, workdir):
    encoder = WordEncoder(vocabulary_path(), kept_words=50)
    odd = ["Don't <|endoftext|>, İ Σς ﬁ 12ab.,; ́x", "a. B, <|ENDOFTEXT|> It's!!", *[t for t in texts if t]]
    for text in odd:
        assert encoder.encode(text).tolist() == encoder.words.tokenizer.encode(text, add_special_tokens=False).ids
    token_files.write_token_files(docs, f"{workdir}/tokens")
    at = 0
    for row, text in zip(sorted(token_files.read_documents(spark, f"{workdir}/tokens").collect()), texts):
        assert (row.start, row.n_tokens) == (at, len(encoder.encode(text)) + 1)
        at += row.n_tokens
    token_files.write_token_files(nothing, f"{workdir}/none")
    assert token_files.read_documents(spark, f"{workdir}/none").count() == 0


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 3000])
def test_packed_ids_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (np.zeros(n, "u8"), rng.integers(0, 2**64, n, dtype="u8"), (rng.pareto(0.5, n) * 3).clip(0, 5e4).astype("u8")):
        assert (token_files.unpack(*token_files.pack(ids), n) == ids).all()


def test_packing_leaves_no_gap(docs, texts, nothing):
    rows = sorted(packing.pack_documents(docs, sequence=256).collect(), key=lambda r: (r.sequence_id, r.offset))
    ends: dict[int, int] = {}
    for r in rows:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256
    assert len(ends) <= 1.05 * sum(ends.values()) / 256 + 1
    assert {r.doc_id for r in rows} == {7 * i for i in range(len(texts))}
    assert packing.pack_documents(nothing).count() == 0


@pytest.mark.parametrize("counts", [{410: 1_000_000, 400: 1_000_000}, {3000: 300_000, 500: 600_000, 90: 300_000}])
def test_gaps_of_long_runs_are_filled(counts):
    plan = packing.Plan(counts)
    assert plan.ranks == counts
    assert plan.used <= 1.02 * sum(length * n for length, n in counts.items()) / 4096


def test_mix_meets_its_targets(docs, texts, nothing):
    rows = mixing.mix_documents(docs, cycle=(5, 2, 1), total=1.5).collect()
    assert len(rows) == len(texts)
    taken: dict = {}
    for r in rows:
        assert r.taken <= 2 * r.size
        key = (r.source_size, r.target)
        taken[key] = taken.get(key, 0) + r.taken
    assert all(abs(n - target) <= 1 for (_, target), n in taken.items())
    assert sum(t for _, t in taken) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert mixing.mix_documents(nothing).count() == 0


def test_mixed_documents_hold_the_words_taken(spark, docs, texts):
    taken = {r.doc_id: r.taken for r in mixing.mix_documents(docs).collect() if r.taken}
    found: dict = {}
    for r in corpus_pipeline.mix_sources(spark, docs, "").collect():
        assert texts[r.doc_id // 7].startswith(r.text)
        found[r.doc_id] = found.get(r.doc_id, 0) + len(r.text.encode().split())
    assert found == taken


def test_fingerprints(spark):
    rng = random.Random(8)
    a, b = words(rng, 2000), words(rng, 1000)
    rows = spark.createDataFrame([(" ".join(a), " ".join(a[:1000] + b)), ("", None), ("one two", "ONE  two")], "a string, b string")
    one, other = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    found = rows.select(one.alias("a"), other.alias("b")).select(
        fingerprints.resemblance(F.col("a"), F.col("b")), fingerprints.containment(F.col("a"), F.col("b")), fingerprints.distinct_shingles(F.col("a"))).collect()
    assert found[0][0] == pytest.approx(1 / 3, abs=0.15)
    assert found[0][1] == pytest.approx(1 / 2, abs=0.2)
    assert found[0][2] == pytest.approx(1996, rel=0.3)
    assert [tuple(r) for r in found[1:]] == [(1.0, 1.0, 0.0), (1.0, 1.0, 1.0)]


def test_languages_of_mixed_texts(spark):
    rng = random.Random(2)
    speak = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))
    rows = [(i, speak(*("abcd", 60) if i % 2 else ("wxyz", 60)), "ab" if i % 2 else "wx") for i in range(80)]
    rows += [(100, speak("abcd", 90) + " " + speak("wxyz", 30), None), (101, None, "ab"), (102, "12 !", "wx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = language.labelled_sample(docs, docs, "lang", 20)
    found = {r.doc_id: r for r in language.identify(docs, sample).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:80])
    assert found[100].shares["ab"] == pytest.approx(0.75, abs=0.05)
    assert (found[101].lang_pred, found[102].lang_pred) == ("und", "und")


def test_disguised_words_are_restored_and_scored(spark):
    """The toxic word is a made-up one."""
    rng = random.Random(4)
    rows = [(i, " ".join(words(rng, 40) + ["blorgit"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    rows += [(1001, "you bl0rg1t", None), (1002, "a b l o r g i t here", None), (1003, "blorrrgit!", None), (1004, None, None), (1005, "fine", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")).collect()}
    assert all(found[i] == label for i, _, label in rows[:400])
    assert [found[i] for i in range(1001, 1006)] == [1, 1, 1, 0, 0]


def test_short_and_slight_disguises_are_restored(spark):
    """The toxic words, "vob" and "sorg", are made-up ones."""
    rng = random.Random(6)
    rows = [(i, " ".join(words(rng, 40) + [("vob", "sorg")[i % 8 == 0]] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    disguised = ["s o r g.", "s o r g, you", "(s o r g)", "v o b", "v o b!", "vvob", "sorrg", "v08", "$0rg", "5org!", "$0|2g sorgg"]
    rows += [(1000 + i, f"abc {t}", None) for i, t in enumerate(disguised)] + [(2000 + i, t, None) for i, t in enumerate(["108 in 2024", "a b c", "(abba) (bee)!"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")).collect()}
    assert {t: found[1000 + i] for i, t in enumerate(disguised)} == dict.fromkeys(disguised, 1)
    assert [found[2000 + i] for i in range(3)] == [0, 0, 0]


def test_samples_of_labels(spark):
    """A common label gives as many documents as asked for, a rare one all it has; null labels and held-out documents give none."""
    rows = [(i, f"text {i}", None if i % 50 == 1 else "rare" if i % 50 == 0 else "common") for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = labelled_sample(docs, docs, "lang", 200)
    learned = {r.doc_id for r in docs.where(~held_out(F.col("doc_id"))).collect()}
    assert set(sample.doc_id) <= learned
    assert sample.lang.value_counts().to_dict() == {"common": 200, "rare": len([i for i in learned if i % 50 == 0])}
    assert labelled_sample(docs.limit(0), docs.limit(0), "lang", 200).empty
