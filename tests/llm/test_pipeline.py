import corpus_pipeline as pipeline
from trafficlens.llm import lines, mixing, similar


def test_stages_run_in_order_and_keep_the_documents_columns(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.materialize(stage(spark, docs, root), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[3] > sizes[0] / 2 and sizes[2] <= sizes[1]
    packed = pipeline.pack(spark, docs, root)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == {r[0] for r in docs.select("doc_id").distinct().collect()}


def test_clean_documents_pass_the_filters_and_copies_do_not(spark, tmp_path):
    # made-up documents: distinct texts, one exact copy and one near copy
    texts = ["\n".join(" ".join(f"w{i}x{line}y{k}" for k in range(12)) for line in range(6)) for i in range(40)]
    texts += [texts[0], texts[1].replace("w1x0y0 ", "changed ").replace("\n", " ")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)] + [(99, None, None, None, None)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in docs.collect()) == [*range(40), 99]


def test_extra_columns_pass_all_stages_unchanged(spark):
    names = ["_id", "_text", "_copies", "_node", "_of", "row", "_cut", "salt"]
    text = lambda i: "\n".join(f"line {i} {k} of some text with words" for k in range(8))
    docs = spark.createDataFrame([(i, text(i), "en", "s", *[f"{c}{i}" for c in names]) for i in [*range(20), 3]] + [(30, text(5) + "\nmore", "en", "s", *names)],
                                 "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in names))
    for stage in (lines.remove_repeated_lines, mixing.repeat_documents, similar.drop_near_copies):
        got = stage(docs).collect()
        assert len(got) > 10
        for r in got:
            assert [r[c] for c in names] == (names if r.doc_id == 30 else [f"{c}{r.doc_id}" for c in names])
