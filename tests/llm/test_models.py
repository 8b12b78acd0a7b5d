import random

from pyspark.sql import functions as F

from tripyard.llm import language_id, toxicity
from tripyard.llm.samples import id_remainder

WORDS = {"en": "the of and house water think garden", "de": "der und nicht strasse wasser haus schön", "fr": "le des être maison jardin eau très"}


def rows(n, seed):
    draw = random.Random(seed)
    for k in range(n):
        lang = draw.choice(list(WORDS))
        words = [draw.choice(WORDS[lang].split()) for _ in range(draw.randint(5, 60))]
        toxic = k % 4 == 0
        if toxic:
            words.insert(draw.randint(0, len(words)), draw.choice(["rotten", "vermin"]))  # made-up insults for the test
        yield k, " ".join(words), lang, int(toxic)


def test_language_of_unseen_and_odd_texts(spark):
    frame = spark.createDataFrame(list(rows(600, 1)), "doc_id long, text string, lang string, toxic int")
    model = language_id.train_on(frame)
    unseen = spark.createDataFrame(list(rows(200, 2)), frame.schema)
    found = language_id.identify(unseen, model).join(unseen, "doc_id")
    assert found.filter("lang_pred = lang AND score BETWEEN 0.5 AND 1").count() >= 195
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ?!"), (4, "ß"), (5, "water\n" * 500)], "doc_id long, text string")
    languages = {r.doc_id: r.lang_pred for r in language_id.identify(odd, model).collect()}
    assert [languages[k] for k in (1, 2, 3)] == ["und"] * 3 and languages[4] != "und" and languages[5] == "en"
    assert {r.lang_pred for r in language_id.identify(odd, language_id.train_on(frame.limit(0))).collect()} == {"und"}


def test_toxicity_of_unseen_and_odd_texts(spark):
    schema = "doc_id long, text string, lang string, toxic int"
    model = toxicity.fit(spark.createDataFrame(list(rows(1500, 3)), schema).toPandas())
    unseen = spark.createDataFrame(list(rows(300, 4)) + [(1000, None, None, 0), (1001, "", None, 0)], schema)
    found = toxicity.score_texts(unseen, model).join(unseen, "doc_id")
    assert found.count() == 302 and found.filter("score BETWEEN 0 AND 1").count() == 302
    assert found.filter((F.col("score") >= toxicity.THRESHOLD) == (F.col("toxic") == 1)).count() >= 290
    assert toxicity.score_texts(unseen, toxicity.fit(unseen.limit(0).toPandas())).filter("score = 0").count() == 302


def test_folds_follow_the_text_of_the_id(spark):
    assert [r[0] for r in spark.range(3).select(id_remainder(F.col("id"), 4)).collect()] == [1, 3, 1]


def test_toxicity_reads_whole_words_and_single_characters(spark):
    schema = "text string, lang string, toxic int"
    draw = random.Random(5)
    plain, spaceless = "the garden house water river stone".split(), "山水木火土日月"
    texts = []
    for k in range(1600):
        words = [draw.choice(plain) for _ in range(12)]
        words[draw.randint(0, 11)] = "gardenrot" if k % 4 == 0 else "gardening"  # made-up insults for the test
        signs = [draw.choice(spaceless) for _ in range(25)]
        signs[draw.randint(0, 24)] = "蛆" if k % 4 == 0 else "花"
        texts.append((" ".join(words) if k % 8 < 4 else "".join(signs), "a" if k % 8 < 4 else "b", int(k % 4 == 0)))
    model = toxicity.fit(spark.createDataFrame(texts[:1200], schema).toPandas())
    rows = [(k, *row) for k, row in enumerate(texts[1200:])]
    unseen = spark.createDataFrame(rows + [(-k, *row) for k, *row in rows[:9]] + [(1000, "garden " * 300_000, "a", 0)], "doc_id long, " + schema)
    found = toxicity.score_texts(unseen, model)
    assert found.count() == 410
    right = found.distinct().join(unseen.filter("doc_id >= 0").dropDuplicates(["doc_id"]), "doc_id")
    assert right.filter((F.col("score") >= toxicity.THRESHOLD) == (F.col("toxic") == 1)).count() >= 390
