import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "a benchmark question that no document of this test contains")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == [*docs.columns, "token_ids"]
    kept = {row.doc_id for row in got.select("doc_id").collect()}
    assert {101, 103, 105} <= kept and not kept & set(range(170, 180)) - {170, 171}
