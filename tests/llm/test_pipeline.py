"""The corpus pipeline from documents to packed sequences."""

import corpus_pipeline

from tests.llm.test_operators import SCHEMA, make_texts, prose


def test_stages_keep_clean_documents_once(spark, tmp_path):
    made = [(i, t, "xx", "k", "b", 1, "n") for i, t in enumerate(make_texts())]
    leak = prose(77, 30)
    made += [(100, prose(78, 50) + " " + leak + " " + prose(79, 50), "xx", None, None, None, None)] + made[:1]
    made += [(None, prose(80, 60), None, None, None, None, None)]
    root = str(tmp_path)
    spark.createDataFrame(made, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, leak), (2, prose(80, 60).split()[3])], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, kept = docs.columns, []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, root).write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
        assert docs.columns == columns
        kept.append(sorted((r["doc_id"] for r in docs.collect()), key=lambda i: -1 if i is None else i))
    languages, exact, near, clean = kept
    assert not {9, 10, 11} & set(languages) and None in languages
    assert exact.count(0) <= 1 and len(set(exact) & {0, 1, 3}) == 1
    assert len(set(near) & {0, 1, 2, 3, 4, 5, 6}) == 1
    assert set(near) - set(clean) == {100} and None in clean
    assert corpus_pipeline.run(spark, root).select("doc_id").distinct().count() == len(set(clean))


def test_rows_without_their_own_id_are_judged_one_by_one(spark, tmp_path):
    root, leak = str(tmp_path), prose(90, 30)
    same, near = prose(91, 60), prose(92, 80)
    made = [(None, same), (None, same), (None, "12 % !"), (None, near), (7, near + " more"), (7, prose(93, 50)),
            (7, prose(94, 20) + " " + leak), (None, leak), (8, prose(95, 40))]
    spark.createDataFrame([(i, t, "xx", None, None, None, None) for i, t in made], SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, root).write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
    kept = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert len(kept) == 4 and {(None, same), (7, made[5][1]), made[8]} < set(kept)
    assert len({made[3], made[4]} & set(kept)) == 1


def test_empty_tables_give_an_empty_packing(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_only_chosen_languages_stay(spark, tmp_path):
    tongues = {"xx": "ba ke li mo nu", "yy": "shra pfo gli stru"}
    made = [(i, prose(i, 40, tongues[lang]), lang) for i, lang in enumerate(["xx", "yy"] * 20)]
    docs = spark.createDataFrame([(i, t, lang, None, None, None, None) for i, t, lang in made], SCHEMA)
    kept = corpus_pipeline.identify_languages(spark, docs, str(tmp_path), languages=("xx",))
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(0, 40, 2))


def test_documents_without_labels_stay(spark, tmp_path):
    made = [(1, prose(1, 40)), (2, "été"), (3, None), (4, ""), (5, "12 % !")]
    docs = spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in made], SCHEMA)
    kept = corpus_pipeline.identify_languages(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_texts_stay_in_place_when_rows_are_dropped(spark, tmp_path):
    root, leak = str(tmp_path), prose(96, 30)
    made = [(i, prose(i, 60), "xx", None, None, None, None) for i in range(20)]
    made += [(20, *made[0][1:]), (21, made[1][1] + " more", *made[1][2:]), (22, leak, *made[0][2:])]
    spark.createDataFrame(made, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), []
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, docs, root)
            assert "hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
            kept.append(left.count())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert kept == [23, 22, 21, 22]
