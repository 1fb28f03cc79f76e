"""Packing tokenised documents into sequences by linear grouping and best fit.

Lengths lie between 1 and a sequence's, so their counts are a small table however many
documents there are, and the whole packing is planned on it: large lengths are rounded
up within groups of equal cardinality, which leaves few sizes; configurations of these
that fill a sequence best are used as often as pieces last; the pieces' own lengths then
take the rounded ones' places, and small pieces go where they fit best. The plan places
runs of equal pieces in runs of equal sequences. Spark numbers the pieces of each length
and looks their places up.
"""

from __future__ import annotations

import zlib
from bisect import insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.numbering import numbered
from sensorlake.llm.storage import stored
from sensorlake.llm.tokens import END_ID, encoder, vocabulary_path

SEQUENCE = 4096
#: Pieces above this share of a sequence are grouped; smaller ones fill the gaps.
LARGE = 1 / 8
#: Sizes that are left of the large lengths.
SIZES = 32
#: Groups into which the pieces of one length are split while they are numbered.
GROUPS = 1 << 10
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(docs: DataFrame, vocabulary: str | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32: every text's ids with the end id, longer ones cut."""
    file = vocabulary_path(vocabulary)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = encoder(file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                ids = np.append(words.encode(text), np.uint32(END_ID)).astype("<u4")
                for start in range(0, len(ids), sequence):
                    part = ids[start : start + sequence]
                    rows.append((doc_id, start // sequence, start, len(part), zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(encode, PIECES)


class Plan:
    """Places for all pieces, given how many there are of each length.

    Each place is (length, first rank, count, first sequence, pieces in each, offset):
    that many pieces of the length, from that rank on, fill the sequences from the
    first on, so many in each, one after another from the offset.
    """

    def __init__(self, counts: dict[int, int], sequence: int = SEQUENCE, large: float = LARGE, sizes: int = SIZES):
        self.sequence, self.places, self.used = sequence, [], 0
        self.ranks: Counter[int] = Counter()
        #: (free tokens, first sequence, sequences), ascending
        self.gaps: list[tuple[int, int, int]] = []
        limit = int(sequence * large)
        self.fill_configurations({n: c for n, c in counts.items() if n > limit}, sizes)
        for length in sorted((n for n in counts if n <= limit), reverse=True):
            self.fit(length, counts[length])

    def put(self, length: int, count: int, first: int, each: int, offset: int) -> None:
        self.places.append((length, self.ranks[length], count, first, each, offset))
        self.ranks[length] += count

    def fill_configurations(self, counts: dict[int, int], sizes: int) -> None:
        """Packs the large lengths by configurations of rounded sizes."""
        share = -(-sum(counts.values()) // sizes)
        groups: list[list[list[int]]] = []  # of [length, count], longest first; the first is the group's size
        room = 0
        for length in sorted(counts, reverse=True):
            left = counts[length]
            while left:
                if not room:
                    groups.append([])
                    room = share
                take = min(left, room)
                groups[-1].append([length, take])
                left, room = left - take, room - take
        while groups := [g for g in groups if g]:
            chosen = self.best_configuration([g[0][0] for g in groups], [sum(c for _, c in g) for g in groups])
            times = min(sum(c for _, c in groups[g]) // n for g, n in Counter(chosen).items())
            while times:  # runs of sequences whose own pieces are alike, too
                together = Counter(chosen)
                run = min(times, *(max(1, groups[g][0][1] // n) for g, n in together.items()))
                offset = 0
                for g in chosen:
                    need = run
                    if groups[g][0][1] < run:
                        run = need = 1
                    length = groups[g][0][0]
                    groups[g][0][1] -= need
                    if not groups[g][0][1]:
                        groups[g].pop(0)
                    self.put(length, need, self.used, 1, offset)
                    offset += length
                if offset < self.sequence:
                    insort(self.gaps, (self.sequence - offset, self.used, run))
                self.used += run
                times -= run

    def best_configuration(self, sizes: list[int], left: list[int]) -> list[int]:
        """Groups whose sizes, the largest among them, fill a sequence as far as any can; one entry for each piece."""
        reached = [1 << sizes[0]]
        for g, size in enumerate(sizes):
            sums = more = reached[-1]
            for _ in range(min(left[g] - (g == 0), self.sequence // size)):
                more = more << size & (1 << self.sequence + 1) - 1
                sums |= more
            reached.append(sums)
        at, chosen = reached[-1].bit_length() - 1, [0]
        for g in range(len(sizes) - 1, -1, -1):
            while not reached[g] >> at & 1:
                at -= sizes[g]
                chosen.append(g)
        return sorted(chosen)

    def fit(self, length: int, count: int) -> None:
        """Puts pieces where they leave least free, in new sequences when they fit nowhere."""
        while count:
            at = next((i for i, gap in enumerate(self.gaps) if gap[0] >= length), None)
            if at is None:
                free, each = self.sequence, self.sequence // length
                first, sequences = self.used, -(-count // each)
                self.used += sequences
            else:
                free, first, sequences = self.gaps.pop(at)
                each = free // length
            full = min(sequences, count // each)
            rest = min(count - full * each, each - 1) if full < sequences else 0
            if full:
                self.put(length, full * each, first, each, self.sequence - free)
                if free - each * length:
                    insort(self.gaps, (free - each * length, first, full))
            if rest:
                self.put(length, rest, first + full, rest, self.sequence - free)
                if free - rest * length:
                    insort(self.gaps, (free - rest * length, first + full, 1))
            if (untouched := sequences - full - bool(rest)) > 0:
                insort(self.gaps, (free, first + full + bool(rest), untouched))
            count -= full * each + rest


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Adds sequence_id and offset to rows of doc_id, piece and length. Repeated rows each get a place."""
    counts = {int(r.length): r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = np.array(sorted(Plan(counts, sequence).places), "i8").reshape(-1, 6)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        firsts = places[:, 0] * 2**48 + places[:, 1]
        for batch in batches:
            length, first_rank, _, first, each, offset = places[np.searchsorted(firsts, batch.length * 2**48 + batch["rank"], "right") - 1].T
            nth = batch["rank"] - first_rank
            yield batch.drop(columns="rank").assign(sequence_id=first + nth // each, offset=offset + nth % each * length)

    order = F.xxhash64("doc_id", "piece")
    ranked = numbered(pieces, "length", F.pmod(order, F.lit(GROUPS)), [order], F.lit(1).cast("long"), "rank")
    ranked = ranked.select(*pieces.columns, "rank")
    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    return ranked.mapInPandas(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """Every piece of every document with its place in a sequence. A null text holds the end id alone."""
    return pack(stored(cut(docs, vocabulary, sequence), "pieces"), sequence)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
