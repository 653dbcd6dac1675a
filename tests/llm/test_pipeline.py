"""The corpus pipeline: each stage acts on what the one before kept."""

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet").localCheckpoint()
    good = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").collect()}
    sizes = [documents.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, documents = documents, stage(spark, documents, folder)
        assert documents.columns == before.columns, name
        sizes.append(documents.count())
        if name == "quality rules":
            kept = {r.doc_id for r in documents.collect()}
            assert len(good & kept) >= 0.95 * len(good)
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.7 * sizes[0]


def test_run_packs_the_rest(spark, data_dir):
    placed = corpus_pipeline.run(spark, f"{data_dir}/odd")
    assert placed.count() > 0 and {"doc_id", "piece", "sequence_id", "offset"} <= set(placed.columns)
