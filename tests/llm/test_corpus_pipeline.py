"""The corpus pipeline from end to end."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_drop_only_what_they_find(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    text = docs.orderBy("doc_id").first().text
    made_up = [(9001, None), (9002, ""), (9003, "12 34 !"), (9004, text), (9005, f"{item} and a few more words here")]
    rows = spark.createDataFrame([(i, t, "en", "test", len(t or "")) for i, t in made_up], docs.schema)
    kept = docs.union(rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf001)
        assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert not ids & {9001, 9002, 9003, 9004, 9005} and len(ids) > 0.7 * docs.count()


def test_one_row_of_each_group_stays(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    made_up = [(None, "a b c d e f"), (None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (5, "a b c d e f"), (None, "u v w x y z"), (None, "u v w x y z"), (9, "")]
    rows = spark.createDataFrame([(i, t, "en", "test", len(t)) for i, t in made_up], docs.schema)
    kept = corpus_pipeline.remove_near_duplicates(spark, rows, sf001)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [("", 9), ("a b c d e f", 5), ("u v w x y z", None)]


def test_run_encodes_what_is_kept(spark, sf001):
    rows = corpus_pipeline.run(spark, sf001).collect()
    assert len(rows) == len({r.doc_id for r in rows}) > 0 and all(r.token_ids for r in rows)


def test_stages_drop_rows_rather_than_ids_and_keep_other_columns(spark, sf001):
    """The rows are made up: bad and good texts share an id or have none."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(60)
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    made_up = [(1001, "12 34"), (1001, "the people of the town told the story of the river"), (None, "!!"), (None, "and the river was in the story of the people")]
    bad = [(1002, item), (1002, "there was a town and it had a river with the people"), (None, item)]
    rows = spark.createDataFrame([(i, t, "en", "test", len(t)) for i, t in made_up + bad], docs.schema)
    kept = docs.union(rows).withColumn("row", F.lit("mine"))
    good = {made_up[1][1], made_up[3][1], bad[1][1]}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf001)
    texts = {r.text for r in kept.where("row = 'mine' and source = 'test'").collect()}
    assert texts == good


def test_stages_of_an_empty_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs_or_ids = stage(spark, docs, sf001)
        assert docs_or_ids.isEmpty()
