"""All stages of the corpus pipeline on small made-up documents."""

import random

import corpus_pipeline


def test_repeated_and_unnamed_rows_go_through_all_stages_once(spark, scratch_dir):
    rng = random.Random(5)
    a, b, c, d, item = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(5))
    rows = [(1, a)] * 20 + [(2, b), (2, c), (3, a), (None, d), (None, d), (4, ""), (4, ""), (5, item), (None, item)]
    documents = spark.createDataFrame([(n, text, "x", len(text)) for n, text in rows],
                                      "doc_id long, text string, source string, n_chars int")
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    left = corpus_pipeline.queries.table(spark, scratch_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.written(stage(spark, left, scratch_dir), name)
        assert left.columns == documents.columns
    expected = [(1, a), (2, b), (2, c), (None, d), (4, "")]
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(str((n, text, "x", len(text))) for n, text in expected)
    placed = corpus_pipeline.run(spark, scratch_dir)
    assert sorted((r["doc_id"] for r in placed.select("doc_id").distinct().collect()), key=str) == [1, 2, 4, None]
    assert placed.groupBy("doc_id", "piece").count().where("count > 1").collect() == [(2, 0, 2)]
