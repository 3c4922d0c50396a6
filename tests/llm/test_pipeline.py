import corpus_pipeline


def test_stages_take_effect(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, root)
        assert left.columns == docs.columns
        kept = [r.doc_id for r in left.select("doc_id").collect()]
        assert len(kept) == len(set(kept)) and set(kept) <= ids
    mixed = corpus_pipeline.run(spark, root).collect()
    assert 0 < len(mixed) < len(ids) and all(r.taken <= 3 * r.size for r in mixed)
