"""From raw documents to packed training sequences.

Toxic documents go, one document of each class of near copies stays, passages that
repeat earlier ones are cut out, sources are mixed to their weights, and what is left
is packed into sequences. Each stage takes the documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import mixing, near_duplicates, packing, repeated_passages, toxicity
from sensorlake.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    scored = toxicity.score_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(scored.where("predicted = 1").select("doc_id"), "doc_id", "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near copies."""
    found = near_duplicates.near_duplicates(docs)
    return docs.join(found.where("doc_id != class_id").select("doc_id"), "doc_id", "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that repeat earlier ones; texts may end up empty."""
    kept = repeated_passages.without_repeats(docs, keep_spacing=True).select("doc_id", F.col("kept").alias("text"))
    return docs.drop("text").join(kept, "doc_id").withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; where it takes a part, the last copy ends after those words."""
    taken = mixing.mix_documents(docs).where("taken > 0").select("doc_id", "size", "taken")
    words = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{mixing.WORD}"), F.lit(0))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    part = F.array_join(F.slice(words, F.lit(1), left.cast("int")), "")
    return (
        docs.join(taken, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
        .withColumn("n_chars", F.when(left < F.col("size"), F.length(part).cast("long")).otherwise(F.col("n_chars")))
        .withColumn("text", F.when(left < F.col("size"), part).otherwise(F.col("text")))
        .select(docs.columns)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
