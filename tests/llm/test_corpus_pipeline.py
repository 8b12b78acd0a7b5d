import random

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_texts_stay_when_no_row_names_a_language(spark):
    texts = {1: "water and house", 2: None, 3: "", 4: "12 ?!", 5: "ß", 6: "Вода"}
    docs = spark.createDataFrame([(i, text, None, "a", 0) for i, text in texts.items()], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.known_languages(spark, docs, "").collect()} == {1, 5, 6}


def test_documents_without_a_language_get_the_one_of_their_text(spark):
    draw = random.Random(6)
    words = {"a": ["the", "house", "with", "water"], "b": ["und", "schloss", "nicht", "zwei"]}
    rows = [(k, " ".join(draw.choices(words["ab"[k % 2]], k=30)), "ab"[k % 2] if k % 5 else None, "s", k) for k in range(100)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn(corpus_pipeline.KEY, F.lit("other"))
    found = corpus_pipeline.known_languages(spark, docs, "").collect()
    assert {r.doc_id: r.lang for r in found} == {k: "ab"[k % 2] for k in range(100)}
    assert len({r[corpus_pipeline.KEY] for r in found}) == 100


def test_rows_are_told_apart_without_unique_ids(spark, scratch):
    draw = random.Random(2)
    texts = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(60)) for _ in range(6)]
    a, b, c, d, e, item = texts
    near = a + " end"
    rows = [(None, a), (None, a), (None, near), (7, b), (7, b), (8, c), (8, d), (9, d), (None, f"{e} {' '.join(item.split()[:20])}"), (5, near)]
    docs = spark.createDataFrame([(i, text, "en", "a", len(text)) for i, text in rows], SCHEMA)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
    found = [(r.doc_id, r.text.strip(), r.n_chars == len(r.text)) for r in docs.collect()]
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(found, key=str) == sorted([(5, near, True), (7, b, True), (8, c, True), (9, d, True), (None, e, True)], key=str)
