"""The corpus pipeline, stage by stage, on the small tables."""

import corpus_pipeline


def test_each_stage_takes_effect(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns, name
        docs = docs.checkpoint()
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    ids = corpus_pipeline.encode(spark, docs, root)
    assert ids.count() == counts[-1]
    assert ids.where("n_tokens = 0").isEmpty()


def test_the_mix_takes_documents_without_an_id(spark):
    data = [(None if i % 2 else i, f"text {i} " + "word " * 200, "s") for i in range(20)]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    assert sorted(r["text"] for r in mixed.collect()) == sorted(text for _, text, _ in data)
