"""The corpus pipeline on a small corpus."""

import random

import corpus_pipeline
from tests.llm.conftest import sentence


def test_pipeline_keeps_each_clean_text_once(spark, tmp_path):
    rng = random.Random(1)
    shared = "all of these documents carry the same long notice at their end"
    # Made-up insults stand for toxic language.
    texts = [sentence(rng, 40) for _ in range(120)]
    texts = [t + " grubwit mudbrain slugface" * (i % 10 == 0) for i, t in enumerate(texts)]
    texts = [t + f"\n{shared}" * (i % 3 == 0) for i, t in enumerate(texts)]
    texts += [texts[1]] * 3 + [None, "", " "]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)] + [(None, None, None, None, None)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, i % 2, int(i % 10 == 0)) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append(docs)
        if name != "encoding":
            assert docs.schema.simpleString() == f"struct<{columns.replace(' ', ':').replace(',:', ',').replace('long', 'bigint')}>"
    ids = [{r["doc_id"] for r in step.select("doc_id").collect()} for step in kept]
    assert ids[0] == {i for i, _, _, _, _ in rows if i is None or i >= 120 or i % 10}
    assert ids[1] == ids[0]
    assert kept[1].where(f"text like '%{shared}%'").count() == 1
    assert ids[2] & {1, 120, 121, 122} == {1}
    assert len(ids[2] & {123, 124, 125}) == 1
    assert ids[3] <= ids[2] and kept[3].groupBy("doc_id").count().where("count > 2").count() == 0
    assert kept[4].count() == kept[3].count()
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == kept[4].count()


def test_near_copies_go_by_row(spark, tmp_path):
    rng = random.Random(2)
    a, b, c = (sentence(rng, 40) for _ in range(3))
    rows = [(2, a), (2, a), (1, a), (None, a), (1, b), (None, c), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (1, b), (None, c)], key=str)
