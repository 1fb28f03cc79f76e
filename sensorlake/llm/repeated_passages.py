"""Removing passages that repeat earlier ones, word for word.

Runs of 20 words that occur more than once are found by their hashes, which meet in
buckets. Runs in a row that repeat one earlier place make up a passage, whose words are
fetched from that place. They confirm the find: each document is streamed through an
Aho-Corasick automaton of the passages that may occur in it, and only what the automaton
locates is removed. So a chance match of hashes never removes a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.hashing import PhraseHasher, words_of

WINDOW = 20
#: Windows are dealt by the smallest hash of so many words within them, which neighbours mostly share.
ANCHOR = 8
#: Words that are sorted at a time, and about the words that a bucket gets.
CHUNK_WORDS, BUCKET_WORDS = 1 << 19, 1 << 19
CHARS_PER_WORD = 6
#: Texts that a task turns into Python objects at a time; Spark hands over thousands.
TEXTS_AT_ONCE = 256
REPEATS = "doc_id long, at int, n int, source long, source_at int"


def few_at_a_time(work: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], **columns: pa.DataType):
    """A function for `mapInArrow` that gives `work` a few texts at a time, and passes on the given columns."""
    schema = pa.schema(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(i, TEXTS_AT_ONCE).to_pandas() for batch in batches for i in range(0, batch.num_rows, TEXTS_AT_ONCE))
        for found in work(parts):
            yield pa.RecordBatch.from_pandas(found, schema, preserve_index=False)

    return run


def runs(doc: np.ndarray, at: np.ndarray, source: np.ndarray, source_at: np.ndarray) -> pd.DataFrame:
    """Repeated windows, by document and place, as runs that repeat one place after another."""
    order = np.lexsort((at, doc))
    doc, at, source, source_at = doc[order], at[order], source[order], source_at[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (source[1:] != source[:-1]) | (at[1:] != at[:-1] + 1) | (source_at[1:] != source_at[:-1] + 1)
    first = np.flatnonzero(new)
    return pd.DataFrame({"doc_id": doc[first], "at": at[first], "n": np.diff(np.append(first, len(doc))), "source": source[first], "source_at": source_at[first]})


def first_places(hashes: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each window the index of the earliest one with its hash."""
    order = np.lexsort((at, doc, hashes))
    new = np.ones(len(order), bool)
    new[1:] = hashes[order][1:] != hashes[order][:-1]
    first = np.empty(len(order), int)
    first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else order
    return first


def deal_windows(buckets: int):
    """Rows for each bucket: the first windows of a chunk of documents, and what repeats within the chunk."""

    def chunk(held: list[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[pd.DataFrame]:
        doc = np.repeat(np.array([d for d, _, _ in held], "i8"), [len(h) for _, h, _ in held])
        at = np.concatenate([np.arange(len(h), dtype="i4") for _, h, _ in held])
        hashes, bucket = np.concatenate([h for _, h, _ in held]), np.concatenate([b for _, _, b in held])
        first = first_places(hashes, doc, at)
        later = first != np.arange(len(first))
        local = runs(doc[later], at[later], doc[first[later]], at[first[later]])
        local["bucket"] = local.doc_id % buckets
        yield local.assign(hashes=None)
        keep = np.flatnonzero(~later)
        keep = keep[np.argsort(bucket[keep], kind="stable")]
        doc, at, bucket, hashes = doc[keep], at[keep], bucket[keep], hashes[keep]
        new = np.ones(len(keep), bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1)
        starts = np.flatnonzero(new)
        counts = np.diff(np.append(starts, len(keep)))
        cuts = np.flatnonzero(np.diff(bucket[starts], prepend=-1))
        ends = np.append(cuts[1:], len(starts))
        yield pd.DataFrame([
            (int(bucket[starts[a]]), hashes[starts[a] : starts[b - 1] + counts[b - 1]].tobytes() + doc[starts[a:b]].tobytes() + at[starts[a:b]].tobytes() + counts[a:b].astype("i4").tobytes(), b - a)
            for a, b in zip(cuts, ends)], columns=["bucket", "hashes", "n"]).assign(doc_id=0, at=0, source=0, source_at=0)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, held, size = PhraseHasher(), [], 0
        for batch in batches:
            for doc_id, text in zip(batch.doc_id, batch.text):
                words = words_of(text)
                if len(words) < WINDOW:
                    continue
                anchors = sliding_window_view(hasher.phrases(words, ANCHOR), WINDOW - ANCHOR + 1).min(1)
                held.append((doc_id, hasher.phrases(words, WINDOW), (anchors >> np.uint64(20)) % np.uint64(buckets)))
                size += len(words)
                if size >= CHUNK_WORDS:
                    yield from chunk(held)
                    held, size = [], 0
        if held:
            yield from chunk(held)

    return deal


def repeats_in_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """What repeats among the windows of a bucket, and what is known to repeat already."""
    known = rows[rows.hashes.isna()][["doc_id", "at", "n", "source", "source_at"]]
    packed = rows[rows.hashes.notna()]
    hashes, doc, at = [np.empty(0, "u8")], [np.empty(0, "i8")], [np.empty(0, "i4")]
    for data, n in zip(packed.hashes, packed.n):
        tail = len(data) - 16 * n
        counts = np.frombuffer(data, "i4", n, tail + 12 * n)
        hashes.append(np.frombuffer(data, "u8", tail // 8))
        doc.append(np.repeat(np.frombuffer(data, "i8", n, tail), counts))
        at.append(np.repeat(np.frombuffer(data, "i4", n, tail + 8 * n) - np.cumsum(counts) + counts, counts) + np.arange(counts.sum()))
    hashes, doc, at = map(np.concatenate, (hashes, doc, at))
    first = first_places(hashes, doc, at)
    later = first != np.arange(len(first))
    return pd.concat([known, runs(doc[later], at[later], doc[first[later]], at[first[later]])])


def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The words of each passage, read where it first occurs."""
    for batch in batches:
        rows = []
        for doc_id, source, text, found in zip(batch.doc_id, batch.source, batch.text, batch.runs):
            words = words_of(text)
            starts, ends = np.array([(r["source_at"], r["source_at"] + r["n"]) for r in found]).T
            order = np.argsort(starts, kind="stable")
            starts, ends = starts[order], np.maximum.accumulate(ends[order])
            new = np.append(True, starts[1:] > ends[:-1])
            for a, b in zip(starts[new], ends[np.append(new[1:], True)]):
                rows.append((doc_id, source, int(a), b" ".join(words[a : b + WINDOW - 1]).decode()))
        yield pd.DataFrame(rows, columns=["doc_id", "source", "source_at", "passage"])


def removed_words(doc_id: int, words: list[bytes], found: list) -> np.ndarray:
    """Which words lie in a passage that starts earlier, in a smaller doc_id or before in this one."""
    text = b" ".join([b"", *words, b""]).decode()
    automaton, first = ahocorasick.Automaton(), {}
    for p in found:
        place = (p["source"], p["source_at"])
        first[p["passage"]] = min(place, first.get(p["passage"], place))
    for passage, place in first.items():
        automaton.add_word(f" {passage} ", (place, len(passage) + 2, passage.count(" ") + 1))
    automaton.make_automaton()
    spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "u4") == 32)
    change = np.zeros(len(words) + 1, int)
    for end, (place, length, n) in automaton.iter(text):
        at = int(np.searchsorted(spaces, end - length + 1))
        if place < (doc_id, at):
            change[at] += 1
            change[at + n] -= 1
    return np.cumsum(change)[:-1] > 0


def remove(keep_spacing: bool):
    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch.doc_id, batch.text, batch.passages):
                words = words_of(text)
                gone = removed_words(doc_id, words, found) if found is not None and len(found) else np.zeros(len(words), bool)
                kept = text if keep_spacing and not gone.any() else b" ".join(w for w, g in zip(words, gone.tolist()) if not g).decode()
                rows.append((doc_id, len(words), int(gone.sum()), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"])

    return clean


def without_repeats(docs: DataFrame, keep_spacing: bool = False) -> DataFrame:
    """doc_id, n_words, n_removed and kept, the words that stay, joined by single spaces.

    Words lie between ASCII white space. A word goes if 20 words in a row that hold it
    also start earlier: in a document with a smaller id, or before in the same one.
    With `keep_spacing`, texts that lose nothing stay as they are. A null or blank text
    has no words. doc_ids are unique; rows without one are left out.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(1, chars // (CHARS_PER_WORD * BUCKET_WORDS))
    place = {"doc_id": pa.int64(), "at": pa.int32(), "n": pa.int32(), "source": pa.int64(), "source_at": pa.int32()}
    dealt = texts.mapInArrow(few_at_a_time(deal_windows(buckets), bucket=pa.int32(), hashes=pa.binary(), **place), f"bucket int, hashes binary, {REPEATS}")
    repeats = dealt.groupBy("bucket").applyInPandas(repeats_in_bucket, REPEATS)
    places = repeats.groupBy(F.col("source").alias("doc_id"), F.col("doc_id").alias("for"), (F.col("at") - F.col("source_at")).alias("shift")).agg(F.collect_list(F.struct("source_at", "n")).alias("runs"))
    # Both joins take the texts by doc_id, so that Spark shuffles them once.
    found = texts.join(places, "doc_id").select(F.col("for").alias("doc_id"), F.col("doc_id").alias("source"), "text", "runs").mapInArrow(
        few_at_a_time(passages, doc_id=pa.int64(), source=pa.int64(), source_at=pa.int32(), passage=pa.string()), "doc_id long, source long, source_at int, passage string")
    of_each = found.groupBy("doc_id").agg(F.collect_list(F.struct("source", "source_at", "passage")).alias("passages"))
    return texts.join(of_each, "doc_id", "left").select("doc_id", "text", "passages").mapInArrow(
        few_at_a_time(remove(keep_spacing), doc_id=pa.int64(), n_words=pa.int64(), n_removed=pa.int64(), kept=pa.string()), "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the passages that repeat earlier ones."""
    kept = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
