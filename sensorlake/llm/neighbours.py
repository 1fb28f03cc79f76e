"""Approximate nearest neighbours by multi-index hashing.

A learned rotation turns vectors into 64 bits, whose eight bytes are indexed one by one.
Codes within a Hamming radius of a query's are within a smaller radius of it in at least
one byte, so looking up the bytes around the query's own finds every one of them. Those
are then ranked by the vectors themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BITS, BYTES = 64, 8
#: Vectors that the rotation and the radius are learned from.
SAMPLE = 4096
#: Share of the sample's nearest neighbours that lie within the radius.
WITHIN = 0.97
#: Vectors, and queries, that a task holds.
BLOCK = 1 << 14
NEAREST = 20
FOUND = "query_id long, vec_id long, score double"


class Codes:
    """A rotation to bits, learned so that few vectors lie near a bit's edge, and the radius to search."""

    def __init__(self, sample: np.ndarray, share: float, rounds: int = 20):
        """`share` is the sample's share of all vectors."""
        self.mean = sample.mean(0)
        centred = sample - self.mean
        axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :BITS]
        turn = np.linalg.qr(np.random.default_rng(0).normal(size=(BITS, BITS)))[0][: axes.shape[1]]
        for _ in range(rounds):
            left, _, right = np.linalg.svd((centred @ axes).T @ np.sign(centred @ axes @ turn), full_matrices=False)
            turn = left @ right
        self.axes = axes @ turn
        near = max(1, round(NEAREST * share))
        codes, likeness = self.of(sample), sample[:512] @ sample.T
        likeness[np.arange(len(likeness)), np.arange(len(likeness))] = -np.inf
        top = np.argsort(-likeness, 1)[:, :near]
        self.radius = int(np.quantile(np.bitwise_count(codes[: len(top), None] ^ codes[top]), WITHIN, method="higher"))

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.mean) @ self.axes > 0, axis=1).view("u8").ravel()


class Index:
    """The vectors of a block, to be looked up by each byte of their codes."""

    def __init__(self, codes: Codes, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.model = ids[order], vectors[order], codes
        self.codes = codes.of(self.vectors)
        parts = self.codes.view("u1").reshape(-1, BYTES)
        self.order = [np.argsort(parts[:, b], kind="stable") for b in range(BYTES)]
        self.ends = [np.searchsorted(parts[self.order[b], b], np.arange(257)) for b in range(BYTES)]
        # A code within the radius has at most these many other bits in one byte, or else more than the radius in all.
        spare = codes.radius - BYTES + 1
        self.radii = [spare // BYTES + (b < spare % BYTES) for b in range(BYTES)]
        self.apart = np.bitwise_count(np.arange(256, dtype="u1")[:, None] ^ np.arange(256, dtype="u1"))

    def within(self, code: np.uint64) -> np.ndarray:
        """Places of all vectors whose codes lie within the radius."""
        found = np.zeros(len(self.ids), bool)
        for b, byte in enumerate(np.array([code]).view("u1")):
            order, ends = self.order[b], self.ends[b]
            for near in np.flatnonzero(self.apart[byte] <= self.radii[b]):
                found[order[ends[near] : ends[near + 1]]] = True
        places = np.flatnonzero(found)
        return places[np.bitwise_count(self.codes[places] ^ code) <= self.model.radius]

    def nearest(self, query_id: int, query: np.ndarray, code: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the k nearest, ties to smaller ids; if the radius holds fewer, of all vectors."""
        places = self.within(code)
        places = places[self.ids[places] != query_id]
        if len(places) < k:
            places = np.flatnonzero(self.ids != query_id)
        scores = self.vectors[places] @ query
        if len(places) > k:
            close = scores >= np.partition(scores, -k)[-k] - 1e-9
            places = places[close]
        scores = (self.vectors[places] * query).sum(1)  # in the same order for equal vectors
        top = np.lexsort((self.ids[places], -scores))[:k]
        return self.ids[places][top], scores[top]


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has only finite components."""
    wide = vector.cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(wide, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = NEAREST, block: int = BLOCK) -> DataFrame:
    """query_id, rank, vec_id and score of the k rows with the largest inner products with each query.

    `vectors` has vec_id and embedding, all of one length; `queries` says which rows
    ask. Every query meets every row once, in blocks of bounded size. Null, zero and
    non-finite vectors take no part.
    """
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), queries.alias("asks"))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    if not asking:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.stack([r.embedding for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").collect()])
    codes = Codes(sample, len(sample) / n)
    blocks, turns = -(-n // block), -(-asking // block)

    def search(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(stored) or not len(asked):
            return pd.DataFrame(columns=["query_id", "vec_id", "score"])
        index = Index(codes, stored.vec_id.to_numpy(), np.stack(stored.embedding))
        points = np.stack(asked.embedding)
        found = [index.nearest(i, q, c, k) for i, q, c in zip(asked.vec_id, points, codes.of(points))]
        return pd.DataFrame({"query_id": np.repeat(asked.vec_id, [len(i) for i, _ in found]), "vec_id": np.concatenate([i for i, _ in found]), "score": np.concatenate([s for _, s in found])})

    spread = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    stored = rows.select("vec_id", "embedding", own(blocks).alias("block"), spread(turns).alias("turn")).groupBy("block", "turn")
    asked = rows.where("asks").select("vec_id", "embedding", spread(blocks).alias("block"), own(turns).alias("turn")).groupBy("block", "turn")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return stored.cogroup(asked).applyInPandas(search, FOUND).select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
