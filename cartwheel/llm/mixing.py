"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a random but repeatable order, read again from the
start when it runs out. A document's virtual finish time is the number of words its source has
served by then, divided by the source's target. At virtual time 1 every source has served
exactly its target, which together are the budget, so the mix is the global order by finish
time, cut there; the one document that each source is serving at that moment is cut with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwheel.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_BINS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_passes: float) -> DataFrame:
    """Adds ``source_no`` and ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, get ``weights`` in turn. They divide ``share``
    times all words by weight; none gets more than ``max_passes`` times its size, and what
    it leaves goes to the others by weight (the level to which all can be filled).
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    rising = Window.orderBy("full_at", "source_no")
    before = F.coalesce(F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    whole = Window.partitionBy()
    level = (share * F.sum("source_size").over(whole) - before) / left
    return (
        sizes.withColumn("source_no", F.row_number().over(everything))
        .withColumn(
            "weight",
            F.element_at(
                F.array(*[F.lit(float(w)) for w in weights]), ((F.col("source_no") - 1) % len(weights) + 1).cast("int")
            ),
        )
        .withColumn("most", F.col("source_size") * F.lit(float(max_passes)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(whole))
        .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
        .select("source", "source_no", "source_size", "target")
    )


def fair_mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_passes: float = 2,
    seed: int = 0,
    text: str = "text",
) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target``, ``taken`` and ``finish`` to ``docs``.

    ``docs`` has ``doc_id``, ``source`` and either ``text`` or ``size`` (words, if the text is
    left out). ``taken`` counts the words of the document in the mix, repeats included;
    ``finish`` is the virtual time at which its first reading ends. Reruns give the same mix.

    Null texts and texts without words have size 0 and are never taken; a null source is a
    source; rows with equal ids are separate documents; no rows give no rows. A column of
    ``docs`` named like an added one is replaced (``size`` only where there is a text).

    No source is handled in one piece: each is dealt into bins by the random order, the bins'
    sums are added up per source, and running sums are taken inside each bin.
    """
    if text in docs.columns:
        docs = docs.withColumn("size", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"))
    own = ("source_no", "source_size", "target", "taken", "finish", "place", "bin", "ahead")
    docs = docs.drop(*own).withColumn("place", F.xxhash64("doc_id", "size", *([text] if text in docs.columns else []), F.lit(seed)))
    sources = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_passes)
    placed = (
        docs.join(sources.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
        .drop("named")
        .withColumn("bin", F.pmod(F.shiftright("place", 40), F.lit(SOURCE_BINS)))
    )
    in_order = Window.partitionBy("source_no").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (
        placed.groupBy("source_no", "bin")
        .agg(F.sum("size").alias("words"))
        .select("source_no", "bin", F.coalesce(F.sum("words").over(in_order), F.lit(0)).alias("ahead"))
    )
    inside = Window.partitionBy("source_no", "bin").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    whole = F.floor("target")
    passes = F.floor(whole / F.col("source_size"))
    rest = whole - passes * F.col("source_size") - (F.col("ahead") - F.col("size"))
    return (
        placed.join(bins, ["source_no", "bin"])
        .withColumn("ahead", F.col("ahead") + F.sum("size").over(inside))
        .withColumn(
            "taken",
            F.when(
                F.col("size") > 0, passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
            ).otherwise(0).cast("long"),
        )
        .withColumn("finish", F.when(F.col("target") > 0, F.col("ahead") / F.col("target")))
        .drop("source_no", "bin", "ahead", "place")
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes, in the order of the mix."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    sized = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    )
    return (
        fair_mix(sized)
        .select("doc_id", "size", "source_size", "target", "taken", "source", "finish")
        .orderBy(F.col("finish").asc_nulls_last(), "doc_id")
    )
