import corpus_pipeline


def test_every_stage_keeps_the_columns_and_the_last_adds_ids(spark, sf0001):
    docs = documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == documents.columns, name
        assert docs.count() <= before
    result = corpus_pipeline.run(spark, sf0001)
    assert result.where("not exact").count() == 0
    assert 0 < result.count() < before
    assert result.select("doc_id").distinct().count() == result.count()
