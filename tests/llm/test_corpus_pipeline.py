"""All stages over the stored documents: what each drops, and that clean documents get through."""

import corpus_pipeline
from cartwheel.llm.near_duplicates import near_duplicates
from cartwheel.llm.stages import stored
from tests.conftest import data_dir


def test_stages(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(folder + "/documents.parquet")
    count, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, folder), "stage")
        if name == "token files":
            assert docs.count() == before.count()
            break
        assert docs.columns == columns
        if name == "language":
            assert docs.count() >= 0.97 * count
        if name == "near duplicates":
            assert docs.count() == near_duplicates(before).filter("kept").count()
        if name == "benchmark passages":
            assert docs.count() >= 0.9 * before.count()
    assert docs.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_odd_rows_in_every_stage(spark):
    folder = data_dir("sf0.001")
    # made-up documents: no labels, names that the stages use themselves, nulls and copies
    text = lambda i: " ".join(f"word{i}x{k}" for k in range(30))
    rows = [(i, text(i), None, "s") for i in range(6)] + [(7, text(1), None, None), (8, None, None, "s"), (None, text(2), None, "s"), (9, "", None, None), (None, text(99), None, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", *[f"99 AS {c}" for c in ("score", "items", "bin", "size", "row", "key", "taken")])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).collect() == []
        docs = stored(stage(spark, docs, folder), "stage")
        found = docs.collect()
        assert docs.columns[4:] == ["score", "items", "bin", "size", "row", "key", "taken"] and all(set(r[4:]) == {99} for r in found)
        ids = {r["doc_id"] for r in found}
        assert ids >= set(range(6)) if name != "source mix" else len(found) >= 6
        assert (7 in ids) == (name == "language")
    assert stored(corpus_pipeline.tokenised(spark, docs, folder), "stage").count() == len(found)
