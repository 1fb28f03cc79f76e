"""Token ids in files of Simple-8b words.

Each 64-bit word holds as many ids as fit: four bits name one of the LAYOUTS, the
others hold its ids at an equal number of bits each. An id too wide for any layout is
an escape: its word is 0 and the id stands in a list of its own. Ids are cut into
blocks, and each block starts a new word whose place is kept, so any block can be
read alone. Packing and reading work on all blocks at once.

The files are Parquet, so Spark's commit keeps half-written ones out. A row is a chunk
of whole documents; rows, files and parts follow ascending doc_id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.storage import shared_folder
from sensorlake.llm.tokens import END_ID, encoder, vocabulary_path

#: Ids in a word by the word's first four bits, and the bits of each id.
LAYOUTS = ((1, 0), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
WIDEST = LAYOUTS[1][0]
BLOCK_IDS = 512
#: How many bits each small id takes.
BITS = np.frexp(np.arange(1 << 16, dtype="f8"))[1].astype("u1")
#: A chunk ends with the document that fills it.
CHUNK_IDS = 1 << 18
SCHEMA = "part int, before long, doc_ids array<long>, doc_tokens array<long>, words binary, escapes binary, block_words array<int>"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, escapes and the number of words in each block for unsigned ids below 2**64."""
    n = -(-len(ids) // BLOCK_IDS)
    values = np.zeros((n, BLOCK_IDS + WIDEST), "u8")
    filled = np.zeros((n, BLOCK_IDS), "u8")
    filled.ravel()[: len(ids)] = ids
    values[:, :BLOCK_IDS] = filled
    lengths = np.minimum(BLOCK_IDS, len(ids) - BLOCK_IDS * np.arange(n))
    # Bits of the next id of each place.
    bits = BITS[values] if not len(ids) or ids.max() < len(BITS) else np.frexp(values.astype("f8"))[1].astype("u1")
    layout = np.zeros((n, BLOCK_IDS), "u1")
    widest, span = bits, 1  # the most bits among `span` ids from each place on
    for code in range(len(LAYOUTS) - 1, 0, -1):
        count, most = LAYOUTS[code]
        while span * 2 <= count:
            widest, span = np.maximum(widest[:, :-span], widest[:, span:]), span * 2
        among = np.maximum(widest[:, :BLOCK_IDS], widest[:, count - span : count - span + BLOCK_IDS])
        np.putmask(layout, among <= most, code)
    counts = np.array([c for c, _ in LAYOUTS])
    at, place, first = np.arange(n), np.zeros(n, int), np.zeros((n, BLOCK_IDS), bool)
    while len(at):
        first[at, place] = True
        place = place + counts[layout[at, place]]
        more = place < lengths[at]
        at, place = at[more], place[more]
    block, place = np.nonzero(first)
    codes = layout[block, place]
    words = codes.astype("u8") << np.uint64(60)
    for code in np.unique(codes[codes > 0]):
        own = np.flatnonzero(codes == code)
        start, packed = block[own] * values.shape[1] + place[own], words[own]
        for k in range(LAYOUTS[code][0]):
            packed |= values.ravel()[start + k] << np.uint64(k * LAYOUTS[code][1])
        words[own] = packed
    return words, values[block, place][codes == 0], np.bincount(block, minlength=n)


def unpack(words: np.ndarray, escapes: np.ndarray, block_words: np.ndarray, length: int) -> np.ndarray:
    """The `length` ids that pack() took."""
    codes = (words >> np.uint64(60)).astype("u1")
    counts = np.array([c for c, _ in LAYOUTS])[codes]
    ends = np.cumsum(counts)
    firsts = np.concatenate(([0], np.cumsum(block_words)))[:-1]
    block = np.repeat(np.arange(len(block_words)), block_words)
    place = ends - counts - (ends - counts)[firsts][block] if len(words) else ends
    values = np.zeros((len(block_words), BLOCK_IDS + WIDEST), "u8")
    for code in np.unique(codes):
        own, (count, bits) = np.flatnonzero(codes == code), LAYOUTS[code]
        for k in range(count):
            values[block[own], place[own] + k] = words[own] >> np.uint64(k * bits) & np.uint64((1 << bits) - 1) if code else escapes
    return values[:, :BLOCK_IDS].ravel()[:length]


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None) -> None:
    """Writes the ids of every text, with the end id after each, in ascending doc_id order.

    A null text is empty. Repeated rows are written as often as they occur.
    """
    file = vocabulary_path(vocabulary)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, part = encoder(file), TaskContext.get().partitionId()
        before, held, found = 0, [], []

        def chunk() -> pd.DataFrame:
            nonlocal before, held, found
            ids = np.concatenate(found)
            packed, escapes, block_words = pack(ids)
            row = (part, before, held, [len(x) for x in found], packed.astype("<u8").tobytes(), escapes.astype("<u8").tobytes(), block_words)
            before, held, found = before + len(ids), [], []
            return pd.DataFrame([row], columns=["part", "before", "doc_ids", "doc_tokens", "words", "escapes", "block_words"])

        total = 0
        for batch in batches:
            for doc_id, text in zip(batch.doc_id, batch.text):
                found.append(np.append(words.encode(text), np.uint32(END_ID)))
                held.append(doc_id)
                total += len(found[-1])
                if total >= CHUNK_IDS:
                    yield chunk()
                    total = 0
        if held:
            yield chunk()

    docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInPandas(encode, SCHEMA).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of each document in the files."""
    chunks = spark.read.schema(SCHEMA).parquet(path)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = unpack(np.frombuffer(row.words, "<u8"), np.frombuffer(row.escapes, "<u8"), np.asarray(row.block_words), int(sum(row.doc_tokens))).astype("<u4")
                ends = np.cumsum(row.doc_tokens)
                starts = ends - row.doc_tokens
                yield pd.DataFrame({"part": row.part, "doc_id": row.doc_ids, "inside": row.before + starts, "n_tokens": row.doc_tokens,
                                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]})

    sizes = chunks.select("part", F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    found = chunks.mapInPandas(decode, "part int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return found.join(sizes.select("part", before.alias("before")), "part").select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def stored_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the token files of all documents hold, read back from them."""
    path = shared_folder(spark, "tokens")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return read_documents(spark, path)
