from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_root


def test_stages_on_odd_rows(spark):
    """Nulls, repeated rows and repeated keys pass through every stage."""
    docs = spark.read.parquet(data_root("odd") + "/documents.parquet")
    for name in ("id", "_text", "_key", "_hash", "_gone", "pieces", "others", "a.b"):  # names that operators use themselves
        docs = docs.withColumn(name, F.lit(7))
    schema = docs.schema
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_root("odd")).cache()
        assert [(f.name, f.dataType) for f in docs.schema] == [(f.name, f.dataType) for f in schema] and docs.count() > 0
        assert docs.where("id <> 7 or `a.b` <> 7").isEmpty()
    last = corpus_pipeline.sample_pieces(spark, docs, data_root("odd"))
    assert last.count() == docs.count() and last.where("not lossless").isEmpty()


def test_stages_on_an_empty_table(spark):
    docs = spark.read.parquet(data_root("odd") + "/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_root("odd")).isEmpty()


def test_run(spark):
    root = data_root("sf0.001")
    done = corpus_pipeline.run(spark, root)
    assert done.where("not lossless").count() == 0
    toxic = spark.read.parquet(root + "/labels.parquet").where("toxic = 1")
    assert done.count() > 100 and done.join(toxic, "doc_id").count() <= 0.2 * toxic.count()
