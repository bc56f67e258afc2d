"""The stages of the corpus pipeline on small tables; all texts and labels are made up."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from recordline.llm import decontamination

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, document int"


@pytest.fixture
def folder(spark, tmp_path, prose):
    item = prose(700, 30)
    texts = [prose(k, 60) for k in range(40)] + [f"{prose(50 + k, 40)} idiot {prose(90 + k, 5)}" for k in range(20)]
    texts += [texts[0], texts[1] + " more", f"{prose(200, 20)} {item} {prose(201, 20)}", None, "", f"common {prose(300, 20)}"]
    rows = [(k, text, "en", "s", 1, "kept", 7) for k, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, 1, int(40 <= k < 60)) for k in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    items = spark.createDataFrame([(1, item), (2, "common"), (3, None)], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_drop_what_they_should_and_keep_all_columns(spark, folder):
    docs, dropped = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert {r.toxicity for r in kept.select("toxicity").collect()} == {"kept"}
        ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
        dropped.append(ids(docs) - ids(kept))
        docs = kept
    toxic, copies, near, leaked = dropped
    assert toxic == set(range(40, 60))
    assert (copies, near, leaked) == ({0, 63}, {61}, {62})
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).select("doc_id").distinct().count() == docs.count()


def test_stages_take_an_empty_table(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


def test_words_are_counted_as_they_are_searched_for(spark):
    texts = ["one, two  three's", "Ünï-code x1_y2", "", "...", "a—b c"]
    counts = spark.createDataFrame([(t,) for t in texts], "text string").select(
        F.size(F.regexp_extract_all("text", F.lit(decontamination.WORD), F.lit(0))).alias("n")
    )
    _, borders = decontamination.hash_words(decontamination.pa.array(texts), decontamination.ALPHANUMERIC)
    assert [r.n for r in counts.collect()] == (borders[1:] - borders[:-1]).tolist()
