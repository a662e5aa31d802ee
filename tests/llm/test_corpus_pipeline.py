import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_keep_the_documents_columns(spark, odd_documents, tmp_path):
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = odd_documents
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert out.count() > 0, name
        if name != "encoding":
            assert out.columns == odd_documents.columns, name
            docs = out
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == out.count()


def test_clean_documents_survive_the_filters(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, tables).select("doc_id").collect()}
    assert sum(i in kept for i, t in labels.items() if not t) >= 0.99 * sum(not t for t in labels.values())
