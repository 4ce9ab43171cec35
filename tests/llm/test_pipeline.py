import corpus_pipeline


def test_pipeline_keeps_clean_documents_once(spark, data_root):
    data_dir = f"{data_root.rstrip('/')}/sf0.001"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    item = spark.read.parquet(f"{data_dir}/benchmark.parquet").first().text
    # The phone number is made up for this test.
    words = " ".join(f"word{i}" for i in range(60))
    rows = [(1, words), (2, words + " more"), (3, None), (4, "1234 !"), (5, f"before it {item} and after"), (6, "call +1 (988) 555-2485 now")]
    made = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], docs.schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        made = stage(spark, made, data_dir)
        assert made.columns == docs.columns, name
    texts = {r.doc_id: r.text for r in made.collect()}
    assert set(texts) == {1, 6}
    assert texts[1] == words and "555-2485" not in texts[6]
    assert corpus_pipeline.run(spark, data_dir).count() > 0


def test_texts_without_any_language_label_are_kept(spark):
    rows = [(1, "clean text"), (2, None), (3, ""), (4, "12 ?!"), (5, "Ünï")]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 5}
