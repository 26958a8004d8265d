"""From raw documents to token files: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, with the columns
of ``docs``; the last one writes the token files and returns what they hold. ``run`` stores the
result of every stage as Parquet and starts the next one from it, so a stage that fails can be
run again alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import decontamination, language_id, mixing, near_duplicates, token_files
from cartwheel.llm.stages import stored
from cartwheel.sources.tables import read_table

#: Least probability of the predicted language for a document to stay.
LEAST_LANGUAGE_SCORE = 0.4
#: Largest share of a document's words that may lie in benchmark passages; of others only those go.
MOST_BENCHMARK_WORDS = 0.5


def _apart(docs: DataFrame, work: Callable[[DataFrame], DataFrame], *needed: str) -> DataFrame:
    """What ``work`` keeps of ``docs``, which it gets with only the ``needed`` columns under their names.

    So no other column can clash with one that ``work`` adds.
    """
    own = {c: c if c in needed else f"own column {i}" for i, c in enumerate(docs.columns)}
    found = work(docs.withColumnsRenamed(own))
    return found.select(*[F.col(f"`{name}`").alias(c) for c, name in own.items()])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters and texts that look like none of the languages.

    Without any label there is nothing to compare with, and every text with a letter stays. Null and
    empty texts go.
    """
    network = language_id.train_network(docs.select("text", "lang"))
    if network is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    sure = (F.col("lang_pred") != "und") & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return _apart(docs, lambda table: language_id.identify(table, network).filter(sure), "text")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Texts without words are no duplicates. A document without an id stays if none with an id is like it.
    """
    kept = near_duplicates.near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts benchmark passages out of the texts; texts that are mostly benchmark go.

    Null and empty texts stay as they are.
    """
    items = read_table(spark, sf_dir, "benchmark")
    return _apart(docs, lambda table: decontamination.remove_passages(decontamination.find_passages(table, items), MOST_BENCHMARK_WORDS), "doc_id", "text")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops documents so that the sources get their share of the words.

    A document is repeated as a whole; the last one of a source isn't cut. Texts without words go.
    The mix is worked out from ids and sizes; the texts are only joined to its result. Rows with equal
    id, source and text are repeated equally often.
    """
    key = [F.xxhash64("doc_id", "source", "text", F.isnull("source")).alias("key"), F.xxhash64("text", "source", "doc_id").alias("other_key")]
    size = F.coalesce(F.regexp_count("text", F.lit(mixing.WORD)), F.lit(0)).cast("long")
    mix = mixing.fair_mix(docs.select("doc_id", "source", size.alias("size"), *key))
    readings = F.when(F.col("taken") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0)
    times = mix.groupBy("key", "other_key").agg(F.ceil(F.avg(readings)).cast("int").alias("times")).filter("times > 0")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *key)
    return rows.join(times, ["key", "other_key"]).select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files and describes the documents in them; a null text is just its end."""
    return token_files.write_and_read(spark, docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", without_benchmarks),
    ("source mix", mixed_sources),
    ("token files", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
