from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import no_documents, odd_documents, written

LABELS = "doc_id long, quality int, toxic int"


def test_runs_over_odd_documents(spark, scratch):
    docs = written(odd_documents(spark), scratch, "documents")
    written(spark.createDataFrame([(i, i % 2, 0) for i in range(20)], LABELS), scratch, "labels")
    tokens = corpus_pipeline.run(spark, scratch)
    assert tokens.columns == [c if c != "text" else "token_ids" for c in docs.columns]
    ids = {r.doc_id for r in tokens.collect()}
    assert ids and ids <= set(range(60)) | {74, 75, 76}


def test_stages_leave_other_columns_alone(spark, scratch):
    names = ("spans", "repeats", "doc", "tag", "component", "_fp", "_component", "node", "root", "token_ids", "taken", "kept", "target")
    docs = odd_documents(spark).select("*", *(F.lit(i).alias(c) for i, c in enumerate(names)))
    written(spark.createDataFrame([(i, i % 2, 0) for i in range(20)], LABELS), scratch, "labels")
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, docs, scratch)
        assert len(set(left.columns)) == len(docs.columns), name
        rows = left.collect()
        assert rows and all(r[c] == i for r in rows for i, c in enumerate(names)), name


def test_runs_over_no_documents(spark, scratch):
    written(no_documents(spark), scratch, "documents")
    written(spark.createDataFrame([], LABELS), scratch, "labels")
    assert corpus_pipeline.run(spark, scratch).count() == 0
