"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots of equal token counts. Slot i of m stands at the
golden-ratio lattice point i * g mod m, and its place among the sources' cumulative
slot counts names its source: so every source gets exactly its share, spread evenly
over the whole mix. The k-th slot of a source takes the k-th block of that source's
shuffled documents, laid end to end and repeated. Everything is SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.numbering import numbered
from sensorlake.llm.storage import stored

#: Tokens in a slot of the mix.
BLOCK_TOKENS = 1024
#: Times that a mix may repeat a source.
MOST_EPOCHS = 2
#: Slots are numbered in groups of so many, and a source's documents are shuffled into so many groups.
GROUP_SLOTS, GROUPS = 1 << 14, 1 << 12
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, cycle: tuple[float, ...], total: float, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """source, source_no, source_size and target: the tokens that the mix takes of each source.

    Sources, ordered by code point with null last, weigh the numbers of `cycle` in
    turn and share `total` times the size of all documents by weight. No target
    exceeds `most_epochs` times its source's size; what is cut off is shared by
    weight among the others. This is the level of a filling tank: with sources by
    rising limit per weight, it is the highest that any of them would give if all
    before it were full.
    """
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    everything = Window.partitionBy(F.lit(1))
    full = F.coalesce(F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("source_size").over(everything) * F.lit(float(total)) - full
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", number)
        .withColumn("weight", F.element_at(weights, F.col("source_no") % len(cycle) + 1))
        .withColumn("limit", F.col("source_size") * most_epochs)
        .withColumn("level", left / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("target", F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_no", "source_size", "target")
    )


def schedule(targets: DataFrame, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """slot, source_no and block: which block of which source each slot of the mix takes."""
    counts = targets.select("source_no", F.ceil(F.floor("target") / block_tokens).alias("slots"))
    slots = counts.agg(F.sum("slots")).first()[0] or 0
    step = max(1, round(slots / ((1 + math.sqrt(5)) / 2)))
    while slots and math.gcd(step, slots) > 1:
        step += 1
    back = pow(step, -1, slots) if slots > 1 else 0
    first = F.coalesce(F.sum("slots").over(Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    points = (
        counts.withColumn("first", first).where("slots > 0")
        .select("source_no", "first", "slots", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(GROUP_SLOTS).cast("long"))).alias("from"))
        .repartition("source_no", "from")
        .select("source_no", F.explode(F.sequence(F.col("first") + F.col("from"), F.col("first") + F.least(F.col("from") + GROUP_SLOTS, F.col("slots")) - 1)).alias("point"))
    )
    slot = (F.col("point").cast("decimal(19,0)") * F.lit(back).cast("decimal(19,0)") % F.lit(max(slots, 1)).cast("decimal(19,0)")).cast("long")
    return numbered(points.select("source_no", slot.alias("slot")), "source_no", F.floor(F.col("slot") / GROUP_SLOTS), [F.col("slot")], F.lit(1).cast("long"), "block")


def mix(sized: DataFrame, targets: DataFrame, block_tokens: int = BLOCK_TOKENS, seed: int = 0) -> DataFrame:
    """slot, doc_id, first_token and tokens: the pieces of documents that fill each slot.

    `sized` has doc_id, source and size. Each source gives floor(target) tokens; its
    last block may be shorter. A document is taken at most ceil(target / source_size)
    times. Reruns give the same mix.
    """
    shuffled = F.xxhash64("doc_id", F.lit(seed))
    rows = (
        sized.where("size > 0").withColumn("known", F.coalesce("source", F.lit(""))).withColumn("none", F.col("source").isNull())
        .join(targets.select(F.coalesce("source", F.lit("")).alias("known"), F.col("source").isNull().alias("none"), "source_no", "source_size", F.floor("target").alias("take")), ["known", "none"])
        .select("doc_id", "size", "source_no", "source_size", "take")
    )
    line = numbered(rows, "source_no", F.pmod(shuffled, F.lit(GROUPS)), [shuffled, F.col("doc_id")], F.col("size"), "at")
    end = F.least(F.col("start") + F.col("size"), F.col("take"))
    pieces = (
        line.withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("take") / F.col("source_size")))))
        .withColumn("start", F.col("at") + F.col("epoch") * F.col("source_size"))
        .where("start < take")
        .withColumn("end", end)
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_tokens), F.floor((F.col("end") - 1) / block_tokens))))
        .withColumn("from", F.greatest("start", F.col("block") * block_tokens))
        .select("source_no", "block", "doc_id", (F.col("from") - F.col("start")).alias("first_token"), (F.least("end", (F.col("block") + 1) * block_tokens) - F.col("from")).alias("tokens"))
    )
    return schedule(targets, block_tokens).join(pieces, ["source_no", "block"]).select("slot", "doc_id", "first_token", "tokens")


def mix_documents(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), total: float = 1.5) -> DataFrame:
    """doc_id, size, source_size, target and taken: the words that a mix takes of each document.

    Null and blank texts have size 0 and are never taken; null is a source of its own.
    Repeated rows of one doc_id each report what the mix takes of that id.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = stored(source_targets(sized, cycle, total), "mix-targets")
    taken = mix(sized, targets).groupBy("doc_id").agg(F.sum("tokens").alias("taken"))
    return (
        sized.join(targets, sized.source.eqNullSafe(targets.source)).join(taken, "doc_id", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def mixed_document_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that a mix of one and a half times the corpus takes of each document."""
    return mix_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
