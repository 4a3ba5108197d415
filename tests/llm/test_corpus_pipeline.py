"""The corpus stages from documents to token ids."""

import os

import sentencepiece

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, sf001).toPandas(), docs.schema)
        assert docs.columns == corpus_pipeline.COLUMNS, name
        counts.append(docs.count())
    assert counts[0] >= counts[1] == counts[2] > counts[3] == counts[4] > 0.7 * counts[0]


def test_run_on_odd_documents(spark, tmp_path, documents):
    same = " ".join(f"word{i}" for i in range(40))
    rows = [(1, same, "en", "a"), (2, same, None, None), (3, None, None, None), (4, "", "en", "a"), (5, "123", "en", "b"), (6, "other words", "en", "b")]
    documents(rows).selectExpr("*", "lang AS bucket").write.parquet(f"{tmp_path}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r.doc_id: r.token_ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert got == {1: library.encode(same), 6: library.encode("other words")}
    documents([]).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_token_ids_keep_the_order_of_the_mix(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select(corpus_pipeline.COLUMNS)
    mixed = corpus_pipeline.mix_sources(spark, docs, sf001)
    want = [r.doc_id for r in mixed.collect()]
    mixed.repartition(7).write.parquet(f"{tmp_path}/mixed")
    corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/mixed"), sf001).repartition(5).write.parquet(f"{tmp_path}/ids")
    got = spark.read.parquet(f"{tmp_path}/ids").orderBy("mix_slot", "mix_row").collect()
    assert [r.doc_id for r in got] == want
    assert len({(r.mix_slot, r.mix_row) for r in got}) == len(want)
