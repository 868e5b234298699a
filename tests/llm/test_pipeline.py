import corpus_pipeline


def test_each_stage_keeps_the_columns_and_works_on_what_is_left(spark, sf_small):
    docs = before = spark.read.parquet(f"{sf_small}/documents.parquet")
    left = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small).cache()
        assert docs.columns == before.columns
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[-1] > 0.5 * left[0]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert pieces.select("doc_id").distinct().count() == left[-1]
