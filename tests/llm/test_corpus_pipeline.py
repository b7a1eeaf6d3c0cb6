import os
from functools import reduce

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_the_run_packs_clean_documents(spark, tokenizer_dir, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    left = reduce(lambda held, stage: stage[1](spark, held, small_dir).persist(), corpus_pipeline.STAGES[:-1], docs)
    assert left.schema == docs.schema
    assert 0 < left.count() < docs.count()
    assert left.exceptAll(docs).count() == 0
    packed = corpus_pipeline.run(spark, small_dir)
    assert {r[0] for r in packed.select("doc_id").collect()} == {r[0] for r in left.select("doc_id").collect()}
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").isEmpty()
