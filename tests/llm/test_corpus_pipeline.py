import corpus_pipeline


def test_every_stage_on_odd_rows(spark, odd, scratch):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    given = {r["doc_id"]: r["text"] for r in docs.collect()}
    counts = []
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd).write.parquet(f"{scratch}/{i}")
        after = spark.read.parquet(f"{scratch}/{i}")
        if i < len(corpus_pipeline.STAGES) - 1:
            assert after.dtypes == docs.dtypes
        counts.append((after.count(), after.select("doc_id").distinct().count()))
        docs = after
    assert counts[0] == (sum(t is not None for t in given.values()),) * 2
    assert counts[0][0] > counts[1][0] >= counts[2][0] > 0.8 * counts[0][0]
    assert counts[3][0] > counts[3][1] and counts[4] == counts[3]
    assert docs.filter("n_tokens < 1").count() == 0


def test_no_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0


def test_unlabelled_documents_and_clashing_columns(spark, odd, scratch):
    docs = spark.read.parquet(f"{odd}/documents.parquet").filter("doc_id < 60")
    docs = docs.selectExpr("doc_id", "text", "string(null) lang", "source", "n_chars", "'x' lang_pred", "'y' n_removed", "'z' copies", "'k' kept")
    lettered = docs.filter(r"text rlike '\\p{L}'").count()
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, odd).write.parquet(f"{scratch}/{i}")
        after = spark.read.parquet(f"{scratch}/{i}")
        assert after.columns == docs.columns and after.filter("n_removed = 'y' and lang_pred = 'x' and kept = 'k'").count() == after.count()
        assert i or after.count() == lettered > 0
        docs = after
