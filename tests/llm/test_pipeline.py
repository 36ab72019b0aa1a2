import pytest
from cases import SCHEMA, corpus

import corpus_pipeline


@pytest.mark.parametrize("rows", [corpus(), []], ids=["odd rows", "no rows"])
def test_stages_take_odd_and_empty_tables(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "none of these words occur anywhere in it at all today")], "item_id long, text string"
                          ).write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (2, None, None), (None, 0, 0)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    docs = corpus_pipeline.table(spark, str(tmp_path), "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, str(tmp_path)), "test")
        if name != "packing":
            assert docs.columns == columns and docs.count() <= before
            before = docs.count()
    assert docs.select("doc_id").distinct().count() == before
