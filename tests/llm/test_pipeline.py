from __future__ import annotations

import corpus_pipeline
from millrace.llm import queries


def test_stages_keep_columns_and_clean_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = queries.documents(spark, folder)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, folder).checkpoint()
            assert kept.columns == docs.columns
            assert kept.count() > 0.75 * docs.count(), name
            docs = kept
        packed = corpus_pipeline.packed(spark, docs, folder)
        assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_no_documents_give_no_sequences(spark, sf001, tmp_path):
    queries.documents(spark, sf001).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert queries.document_languages(spark, str(tmp_path)).count() == 0
