import corpus_pipeline
from tidewater.session import read_table


def test_stages_keep_the_columns_of_documents(spark, small_folder):
    docs = read_table(spark, small_folder, "documents")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = docs.sparkSession.createDataFrame(stage(spark, docs, small_folder).toArrow())
        assert docs.columns == columns and 0 < docs.count() <= rows, name
        rows = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.collect()}


def test_runs_on_odd_and_empty_tables(spark, odd_folder, scratch):
    assert corpus_pipeline.run(spark, odd_folder).count() > 0
    for table in ("documents", "labels"):
        read_table(spark, odd_folder, table).limit(0).write.parquet(f"{scratch}/{table}.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_documents_without_an_id_or_with_a_shared_one(spark, small_folder):
    # Made-up documents: null and repeated ids, texts without letters and copies.
    clean = [" ".join(f"{word}{n}" for n in range(40)) for word in ("tide", "harbour", "anchor")]
    rows = [(None, clean[0]), (None, clean[0]), (None, "123 456"), (5, clean[1]), (5, clean[1]), (5, "789"), (5, clean[2]), (6, clean[2])]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = lambda stage: sorted(((r.doc_id, r.text) for r in stage(spark, docs, small_folder).collect()), key=str)
    lettered = sorted(((i, t) for i, t in rows if t[0].isalpha()), key=str)
    assert kept(corpus_pipeline.known_language) == lettered
    groups = kept(corpus_pipeline.one_of_each_group)
    assert groups == sorted([(None, clean[0]), (None, "123 456"), (5, clean[1]), (5, "789"), (5, clean[2])], key=str)


def test_toxic_documents_go_whatever_their_id(spark, scratch):
    # Made-up texts with a threat.
    bad, good = "i will kill you", "the ship has left the harbour"
    rows = [(None, bad), (None, good), (5, bad), (5, good)]
    spark.createDataFrame([(5, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    left = corpus_pipeline.not_toxic(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch).collect()
    assert sorted(((r.doc_id, r.text) for r in left), key=str) == [(5, good), (None, good)]


def test_passages_go_from_documents_without_an_id(spark, small_folder):
    passage = "\n".join(f"line {n} of a made-up passage that recurs" for n in range(4))
    docs = spark.createDataFrame([(None, f"{passage}\nown end", 1), (3, passage, 1), (None, "a text of its own", 17)], "doc_id long, text string, n_chars long")
    got = corpus_pipeline.own_lines(spark, docs, small_folder).collect()
    assert sorted((tuple(r) for r in got), key=str) == [(3, passage, 1), (None, "a text of its own", 17), (None, "own end", 7)]
