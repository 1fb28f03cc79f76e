"""Joining texts whose five-word shingles have a Jaccard similarity of 0.8 or more.

Texts with equal shingles are joined at once and go on as one. MinHash bands tie texts
that may be alike into clusters. Within a cluster, pairs compare their MinHash values a
few at a time and are dropped once the posterior probability of reaching the threshold
falls below a tolerance; the rest are verified on all their shingles. Large clusters are
cut into tiles, and only counts and one link for each text leave a tile, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.components import components
from sensorlake.llm.hashing import PhraseHasher, words_of
from sensorlake.llm.storage import stored

WORDS_PER_SHINGLE = 5
THRESHOLD = 0.8
#: A pair at the threshold agrees in one of the bands with a probability of 1 - (1 - 0.8**5)**24, over 0.9999.
BANDS, ROWS = 24, 5
#: MinHash values that a pair compares at a time.
STEP = 24
#: Posterior probability of reaching the threshold below which a pair is dropped.
TOLERANCE = 1e-6
#: Texts of a cluster that a task compares with as many others.
TILE = 256
#: Bits of a bitmap, as Spark builds them; the most bitmaps that are sent to all tasks, 4 KB each; and bits for each id.
BITMAP, BITMAPS, BITS_PER_ID = 1 << 15, 1 << 14, 16
#: Distinct shingles that are counted at a time.
COLUMNS = 1 << 12
MULTIPLIERS = np.random.default_rng(7).integers(0, 2**32, BANDS * ROWS, dtype="u4") | np.uint32(1)


def least_matches(n: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Matches among n MinHash values below which a pair is dropped.

    With all similarities equally likely beforehand, after m matches the chance of
    at least t is that of at most m successes in n + 1 trials of chance t.
    """
    chance = 0.0
    for m in range(n + 1):
        chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        if chance >= tolerance:
            return m
    return n


def shingles(hasher: PhraseHasher, text: str | None) -> np.ndarray:
    """Distinct hashes of a text's shingles in lower case; a shorter text is one shingle, a blank one none."""
    words = words_of((text or "").lower())
    return np.unique(hasher.phrases(words, min(len(words), WORDS_PER_SHINGLE))) if words else np.empty(0, "u8")


def minhashes(found: np.ndarray) -> np.ndarray:
    values = (found >> np.uint64(32)).astype("u4")
    return (values[:, None] * MULTIPLIERS).min(0)


def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Two hashes of each text's set of shingles, and its bands; no bands for a blank text."""
    hasher = PhraseHasher()
    mix = np.random.default_rng(9).integers(0, 2**63, ROWS, dtype="i8")
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.doc_id, batch.text):
            found = shingles(hasher, text)
            bands = minhashes(found).reshape(BANDS, ROWS).astype("i8") @ mix + np.arange(BANDS) if len(found) else []
            rows.append((doc_id, int(found.sum().view("i8")), int(np.bitwise_xor.reduce(found).view("i8")) if len(found) else 0, bands))
        yield pd.DataFrame(rows, columns=["doc_id", "sum", "xor", "bands"])


def compare(texts: pd.DataFrame) -> pd.DataFrame:
    """id, near and links of the texts of one tile that are alike to others; near is the smallest id of those it is tied to."""
    hasher = PhraseHasher()
    texts = texts.sort_values("id")
    ids, tile = texts.id.to_numpy(), texts.tile.to_numpy()
    sets = [shingles(hasher, t) for t in texts.text]
    signatures = np.stack([minhashes(s) for s in sets])
    one, other = np.triu_indices(len(ids), 1)
    if texts.i.iloc[0] != texts.j.iloc[0]:
        apart = tile[one] != tile[other]
        one, other = one[apart], other[apart]
    matches = np.zeros(len(one), int)
    for seen in range(0, BANDS * ROWS, STEP):
        matches += (signatures[one, seen : seen + STEP] == signatures[other, seen : seen + STEP]).sum(1)
        alive = matches >= least_matches(seen + STEP)
        one, other, matches = one[alive], other[alive], matches[alive]
    column = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = np.repeat(np.arange(len(ids)), [len(s) for s in sets])[order], column[order]
    shared = np.zeros((len(ids), len(ids)), "f4")
    for first in range(0, column[-1] + 1 if len(one) else 0, COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        has = np.zeros((len(ids), COLUMNS), "f4")
        has[row[a:b], column[a:b] - first] = 1
        shared += has @ has.T
    sizes = np.array([len(s) for s in sets])
    common = shared[one, other].astype(int)
    alike = common * 10 >= (sizes[one] + sizes[other] - common) * int(THRESHOLD * 10)
    one, other = one[alike], other[alike]
    links = np.bincount(one, minlength=len(ids)) + np.bincount(other, minlength=len(ids))
    near = np.arange(len(ids))
    while True:  # every text takes the smallest place among those it is linked to
        now = near.copy()
        np.minimum.at(now, one, near[other])
        np.minimum.at(now, other, near[one])
        if (now == near).all():
            break
        near = now
    return pd.DataFrame({"id": ids, "near": ids[near], "links": links})[links > 0]


def likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """All rows whose id is in `ids`, and one in sixteen of the others, without moving any row.

    Tasks get bitmaps of hashed ids. Their size is bounded: beyond it more of the others stay.
    """
    bitmaps = min(BITMAPS, ids.count() * BITS_PER_ID // BITMAP + 1)
    place = F.pmod(F.xxhash64("id"), F.lit(bitmaps * BITMAP))
    part, bit = F.floor(place / BITMAP).alias("part"), (place % BITMAP).alias("bit")
    known = ids.select(part, bit).groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    is_set = F.expr("getbit(cast(conv(hex(substring(bits, cast(bit div 8 AS int) + 1, 1)), 16, 10) AS bigint), cast(bit % 8 AS int)) = 1")
    return rows.select("*", part, bit).join(F.broadcast(known), "part").where(is_set).select(*rows.columns)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, class_id, n_links and n_equal for each row of doc_id and text.

    class_id is the smallest doc_id among all that links or equal shingles tie
    together. n_links counts the other texts, each with shingles of its own, that
    this one is alike to; n_equal counts the rows with the same shingles, itself
    included. A null or blank text is alone in its class.
    """
    sketches = stored(docs.select("doc_id", "text").mapInPandas(sketch, "doc_id long, sum long, xor long, bands array<long>"), "sketches")
    texts = stored(sketches.where(F.size("bands") > 0).groupBy("sum", "xor").agg(F.min(F.struct("doc_id", "bands")).alias("first"), F.count("*").alias("n_equal"))
                   .select("sum", "xor", "n_equal", F.col("first.doc_id").alias("id"), "first.bands"), "texts")
    bands = texts.select("id", F.posexplode("bands")).select("id", F.xxhash64("pos", "col").alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1")
    clusters = stored(components(bands.join(shared, "band").select(F.col("id").alias("a"), F.col("least").alias("b"))), "clusters")
    tiles = clusters.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    members = clusters.join(tiles, "component").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    tiled = (
        members.join(likely_among(docs.select(F.col("doc_id").alias("id"), "text"), clusters), "id")
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("component", F.least("tile", "with").alias("i"), F.greatest("tile", "with").alias("j"), "tile", "id", "text")
    )
    found = stored(tiled.groupBy("component", "i", "j").applyInPandas(compare, "id long, near long, links long"), "alike")
    classes = components(found.select(F.col("id").alias("a"), F.col("near").alias("b"))).withColumnRenamed("component", "class_id")
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    known = texts.select("sum", "xor", "n_equal", "id").join(classes, "id", "left").join(links, "id", "left")
    return (
        sketches.select("doc_id", F.when(F.size("bands") > 0, F.col("sum")).alias("sum"), "xor").join(known, ["sum", "xor"], "left")
        .select("doc_id", F.coalesce("class_id", "id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("n_equal", F.lit(1)).cast("long").alias("n_equal"))
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
