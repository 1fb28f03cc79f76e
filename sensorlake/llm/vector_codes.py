"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned by ball k-means. Entries hold balls: the parts assigned to them so
far, with the farthest one's distance as radius. After entries have moved, only entries
within two radii are neighbours that a ball can lose parts to. Its parts are taken from the
core outwards, in rings. As long as a ring lies within half the gap to the closest neighbour,
it is in the stable core and its parts stay. Any other ring is compared with the neighbours
whose half gap it reaches. These are triangle inequalities, so results equal those of a full
search.

Vectors are rounded down to a grid of integers. All distances and sums are therefore exact,
and results do not depend on how rows are dealt to tasks. Each round writes the vectors
with their entries to the shared folder; only sums of entries come together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.storage import stored

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Grid steps in a component of 1.
STEPS = 1024
#: Components from here on are no use: squares of their grid steps would outgrow 64 bits.
LIMIT = 1 << 17
#: Parts of a ring, which are compared with the same entries.
SLICE = 1 << 6


class Codebook:
    """Entries of one part position, with what is needed to leave most of them out."""

    def __init__(self, entries: np.ndarray):
        self.entries, self.squares = entries, (entries**2).sum(1)
        gaps = np.stack([((entries - e) ** 2).sum(1) for e in entries])
        #: Squares of half the gaps between entries, rounded up: exact against squared distances, which are integers.
        self.halves = -(-gaps // 4)

    def assign(self, parts: np.ndarray, balls: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance of each part, given the entry it had; ties go to the lower number."""
        nearest = balls.copy()
        distance = ((parts - self.entries[balls]) ** 2).sum(1)
        order = np.lexsort((distance, balls))  # ball by ball, from the core outwards
        for ball in np.split(order, np.flatnonzero(np.diff(balls[order])) + 1):
            for rows in np.split(ball, range(SLICE, len(ball), SLICE)):
                if not len(rows):
                    continue
                # The ball's own entry has a half gap of 0, so it is always among these.
                near = np.flatnonzero(self.halves[balls[rows[0]]] <= distance[rows[-1]])
                if len(near) > 1:
                    found = self.squares[near] - 2 * parts[rows] @ self.entries[near].T
                    best = found.argmin(1)
                    nearest[rows] = near[best]
                    distance[rows] = found[np.arange(len(rows)), best] + (parts[rows] ** 2).sum(1)
        return nearest, distance


def assigned(rows: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """The rows with the nearest entries in `code`, and in `error` the sum of their squared distances."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        books = [Codebook(b) for b in codebooks]
        for batch in batches:
            if len(batch):
                parts = np.split(np.stack(batch.grid).astype("i8"), len(books), axis=1)
                codes = np.stack(batch.code).astype("i8")
                found = [b.assign(p, c) for b, p, c in zip(books, parts, codes.T)]
                yield batch.assign(code=list(np.stack([e for e, _ in found], 1)), error=sum(d for _, d in found))

    return rows.mapInPandas(assign, rows.schema)


def moved(rows: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks whose entries are the means of the parts assigned to them, rounded down; unused ones stay."""
    width = codebooks[0].shape[1]
    parts = F.transform(F.sequence(F.lit(0), F.lit(len(codebooks) - 1)), lambda p: F.struct(
        p.alias("part"), F.get("code", p).alias("entry"), F.slice("grid", p * width + 1, F.lit(width)).alias("own")))
    means = [F.expr(f"(sum(own[{i}]) - pmod(sum(own[{i}]), count(*))) div count(*)").alias(f"m{i}") for i in range(width)]
    codebooks = [b.copy() for b in codebooks]
    for part, entry, *mean in rows.select(F.inline(parts)).groupBy("part", "entry").agg(*means).collect():
        codebooks[part][entry] = mean
    return codebooks


def encode_vectors(
    vectors: DataFrame, vector: str = "embedding", carried: Sequence[str] = ("vec_id",), parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, list[np.ndarray]]:
    """The carried columns with code (an entry for each part) and error of every vector, and the codebooks.

    Rows are left out if the vector is null, or holds a component that is null, not finite
    or of 131072 or more in size. All vectors have the same length, a multiple of `parts`.
    Codebooks start from the first rows by the carried columns, in their order; repeated rows
    count as often as they occur. Without rows there are no codebooks.
    """
    whole = F.forall(vector, lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False)))  # NaN is above any number
    grid = F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS).cast("int"))
    start = F.array_repeat(F.lit(0), parts)
    rows = stored(vectors.where(whole).select(*carried, grid.alias("grid"), start.alias("code"), F.lit(0).cast("long").alias("error")), "grid")
    first = rows.orderBy(*carried, "grid").limit(entries).collect()
    if not first:
        return rows.drop("grid"), []
    codebooks = np.split(np.array([r.grid for r in first], "i8"), parts, axis=1)
    for _ in range(rounds):
        rows = stored(assigned(rows, codebooks), "grid")
        codebooks = moved(rows, codebooks)
    return stored(assigned(rows, codebooks).drop("grid"), "codes"), codebooks


def compressed_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings in two hexadecimal digits for each part, with the errors of their labels together."""
    coded, codebooks = encode_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), carried=("vec_id", "label"))
    numbers = ",".join(str(x) for b in codebooks for x in b.ravel().tolist())
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.array_join(F.transform("code", lambda e: F.lpad(F.lower(F.hex(e)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(numbers), 256).alias("codebooks_sha256"),
    )
