"""The corpus pipeline's stages on small tables made up here, with repeated and missing ids."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = "the cat sat on a mat while dogs ran over green hills and old rivers sang to nobody at all".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string"


def prose(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: copies, a repeated row, two texts under one id, odd texts, a made-up key."""
    texts = [(1, prose(1)), (2, prose(1)), (3, prose(3)), (3, prose(3)), (4, prose(4)), (4, prose(5)), (5, None), (6, ""),
             (None, prose(6)), (7, prose(7) + " password = hunter2hunter2"), *((i, prose(i)) for i in range(10, 40))]
    rows = [(i, t, None, f"s{n % 2}", len(t or ""), "extra") for n, (i, t) in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(10, 40)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_one_document_of_each_group_stays(spark, folder):
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, folder), folder)
    assert kept.columns == documents(spark, folder).columns
    ids = Counter(row["doc_id"] for row in kept.collect())
    assert ids == Counter([1, 3, 4, 4, 5, None, 7, *range(10, 40)])


def test_mix_takes_repeated_and_missing_ids_as_other_documents(spark, folder):
    docs = documents(spark, folder)
    mixed = corpus_pipeline.mix_to_targets(spark, docs, folder)
    assert mixed.columns == docs.columns
    before, after = (Counter((r["doc_id"], r["text"]) for r in df.collect()) for df in (docs, mixed))
    assert set(after) <= set(before)
    assert all(after[row] <= 2 * n for row, n in before.items())
    assert after[5, None] == after[6, ""] == 1
    words = {side: sum(len((text or "").split()) * n for (_, text), n in rows.items()) for side, rows in (("in", before), ("out", after))}
    assert words["out"] == pytest.approx(1.5 * words["in"], rel=0.1)


def test_all_stages(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*documents(spark, folder).columns, "ids"]
    rows = result.collect()
    assert rows and not any("hunter2" in (row["text"] or "") for row in rows)
    assert {row["doc_id"] for row in rows}.isdisjoint({2, 6})


def test_empty_table(spark, folder):
    none = documents(spark, folder).where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
