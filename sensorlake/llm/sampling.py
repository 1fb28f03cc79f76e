"""Bounded samples of labelled documents to fit a classifier on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: One document in so many is never learned from.
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: crc32 of its id as text leaves no remainder."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> pd.DataFrame:
    """text and `label` of at most `most` documents of each label, picked by a hash of the id.

    `labels` has doc_id and `label`; null labels and held-out documents do not count.
    Hashes are even, so of a label's n rows only the 2 * most / n with the smallest
    are put in order: a label that most rows carry does not fill a task.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", label)
    small = F.lit(False)
    for r in known.groupBy(label).agg(F.count("*").alias("n")).collect():
        highest = min(2**63 - 1, -(2**63) + 2**65 * most // r.n)
        small |= (F.col(label) == r[label]) & (F.xxhash64("doc_id") <= highest)
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = known.where(small).withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= most)
    by_id = {r.doc_id: r[label] for r in picked.collect()}
    texts = docs.where(F.col("doc_id").isin(list(by_id))).select("doc_id", F.coalesce("text", F.lit("")).alias("text")).toPandas()
    texts[label] = texts.doc_id.map(by_id)
    return texts.sort_values("doc_id", ignore_index=True)
